"""Streams reach the batch result whatever the arrival order, batching and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelcast.plans import monitoring, news, prices, signals
from panelcast.plans.common import price_history
from panelcast.schemas import NEWS, PRICES, RAW_TABLES, SIGNALS
from panelcast.sources.tables import read_raw
from panelcast.streaming import bars as bar_stream
from panelcast.streaming import forecasts as forecast_stream
from panelcast.streaming import news as news_stream
from panelcast.streaming import signals as signal_stream
from panelcast.streaming.maintained import file_stream, read_maintained
from tests.conftest import data_root

DATA = os.path.join(data_root(), "odd")


def pieces_of(df, pieces, seed=7):
    """Split a table into pieces by a hash of each row, so a row's piece never depends on evaluation order."""
    key = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(pieces))
    return [df.filter(key == i) for i in range(pieces)]


def land_in_pieces(spark, df, folder, pieces=4, seed=7):
    """Write a table as several files, each a hash-chosen mix of rows (so arrival order is mixed)."""
    parts = pieces_of(df, pieces, seed)
    for i, part in reversed(list(enumerate(parts))):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"piece={i}"))
    return parts


def same_rows(a, b, round_to=None):
    def norm(df):
        out = []
        for r in df.collect():
            out.append(tuple(round(x, round_to) if round_to and isinstance(x, float) else x for x in r))
        return sorted(out, key=str)
    return norm(a) == norm(b)


def test_bar_stream_with_restart_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="bars-stream-")
    landing_bars, landing_divs = os.path.join(base, "bars"), os.path.join(base, "divs")
    bar_parts = pieces_of(read_raw(spark, DATA, "daily_bars"), 4, 3)
    div_parts = pieces_of(read_raw(spark, DATA, "dividend_events"), 2, 5)
    tickers = read_raw(spark, DATA, "tickers")
    table, ckpt = os.path.join(base, "prices"), os.path.join(base, "ckpt")

    def land(part, folder, i):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"piece={i}"))

    def run():
        bar_stream.catch_up(spark, file_stream(spark, landing_bars, RAW_TABLES["daily_bars"], max_files=1),
                            file_stream(spark, landing_divs, RAW_TABLES["dividend_events"], max_files=1),
                            tickers, table, ckpt)

    # Half the pulls arrive, the job stops; the rest (earlier fetches included) arrive and it restarts.
    land(bar_parts[0], landing_bars, 0)
    land(bar_parts[1], landing_bars, 1)
    land(div_parts[1], landing_divs, 1)
    run()
    assert read_maintained(spark, table, PRICES, bar_stream.KEYS).count() > 0
    land(bar_parts[2], landing_bars, 2)
    land(bar_parts[3], landing_bars, 3)
    land(div_parts[0], landing_divs, 0)
    run()
    run()
    assert same_rows(read_maintained(spark, table, PRICES, bar_stream.KEYS), prices.ingest_prices(spark, DATA))


def test_news_stream_restart_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="news-stream-")
    land_in_pieces(spark, read_raw(spark, DATA, "news_responses"), os.path.join(base, "in"))
    table, ckpt = os.path.join(base, "news"), os.path.join(base, "ckpt")
    source = file_stream(spark, os.path.join(base, "in"), RAW_TABLES["news_responses"], max_files=1)
    news_stream.catch_up(source, table, ckpt)
    news_stream.catch_up(source, table, ckpt)  # a restart with nothing new changes nothing
    assert same_rows(read_maintained(spark, table, NEWS, news_stream.KEYS), news.ingest_news(spark, DATA))


def test_signal_stream_matches_batch_and_quarantine(spark):
    base = tempfile.mkdtemp(prefix="signal-stream-")
    land_in_pieces(spark, read_raw(spark, DATA, "signal_replies"), os.path.join(base, "in"))
    source = file_stream(spark, os.path.join(base, "in"), RAW_TABLES["signal_replies"], max_files=1)
    table, quarantine = os.path.join(base, "signals"), os.path.join(base, "quarantine")
    signal_stream.catch_up(source, table, quarantine, os.path.join(base, "ckpt"))
    signal_stream.catch_up(source, table, quarantine, os.path.join(base, "ckpt"))
    assert same_rows(read_maintained(spark, table, SIGNALS, signal_stream.KEYS), signals.latest_signals(spark, DATA))
    assert same_rows(spark.read.parquet(quarantine), signals.signal_reply_rejects(spark, DATA))


def test_forecast_stream_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="forecast-stream-")
    land_in_pieces(spark, read_raw(spark, DATA, "forecasts"), os.path.join(base, "in"))
    from panelcast.operators.indicators import forward_returns_only

    returns = forward_returns_only(price_history(spark, DATA)).cache()
    source = file_stream(spark, os.path.join(base, "in"), RAW_TABLES["forecasts"], max_files=1)
    forecast_stream.catch_up(source, returns, os.path.join(base, "latest"), os.path.join(base, "summary"),
                             os.path.join(base, "ckpt"))
    got = read_maintained(spark, os.path.join(base, "summary"), forecast_stream.SUMMARY, forecast_stream.GROUP_KEYS)
    assert same_rows(got, monitoring.monitor_summary(spark, DATA), round_to=9)


def test_merge_on_read_table_replays_compacts_and_deletes(spark, monkeypatch):
    monkeypatch.setattr("panelcast.streaming.maintained.COMPACT_EVERY", 2)
    from panelcast.streaming.maintained import upsert

    path = os.path.join(tempfile.mkdtemp(prefix="maintained-"), "t")
    schema = "k STRING, v DOUBLE"

    def batch(rows, live=True):
        df = spark.createDataFrame(rows, schema)
        return df.withColumn("_live", F.lit(live))

    upsert(batch([("a", 1.0), ("b", 2.0)]), 0, path, ["k"], schema)
    upsert(batch([("a", 3.0)]), 1, path, ["k"], schema)
    upsert(batch([("a", 3.0)]), 1, path, ["k"], schema)  # a replayed micro-batch
    upsert(batch([("b", None)], live=False).unionByName(batch([("c", 5.0)])), 2, path, ["k"], schema)  # compacts after recording
    upsert(batch([("c", 6.0)]), 3, path, ["k"], schema)
    got = sorted(tuple(r) for r in read_maintained(spark, path, schema, ["k"]).collect())
    assert got == [("a", 3.0), ("c", 6.0)]
