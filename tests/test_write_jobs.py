"""Jobs that write tables: atomic replacement with a sidecar, idempotent appends and merges."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelcast.plans import features, news, prices, signals
from panelcast.schemas import PRICES, SIGNALS
from panelcast.sources.tables import read_raw, read_sidecar, read_table, read_written
from tests.conftest import data_root
from tests.oracle import compare

DATA = os.path.join(data_root(), "odd")


def test_replace_table_with_sidecar(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="features-"), "features.parquet")
    features.run_build_features(spark, DATA, out)
    features.run_build_features(spark, DATA, out)  # a rerun replaces, never appends
    table = read_written(spark, out)
    assert table.count() == features.build_features(spark, DATA).count()
    sidecar = read_sidecar(out)
    assert sidecar["date"] == "datetime" and sidecar["volume"] == "int" and sidecar["close"] == "float"
    assert sidecar["symbol"] == "string"


def test_features_from_stored_tables(spark):
    found = features.refresh_features(spark, DATA)
    compare(found, "build_features", DATA)
    assert not any(path.startswith(f"file://{DATA}") or path.startswith(f"file:{DATA}") for path in found.inputFiles())


def test_signal_append_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="signals-")
    table, quarantine = os.path.join(base, "signals"), os.path.join(base, "quarantine")
    signals.run_ingest_signal_replies(spark, DATA, table, quarantine)
    first = read_table(spark, table, SIGNALS).count()
    signals.run_ingest_signal_replies(spark, DATA, table, quarantine)
    assert read_table(spark, table, SIGNALS).count() == first == signals.ingest_signal_replies(spark, DATA).count()
    rejects = spark.read.parquet(quarantine)
    assert rejects.count() == signals.signal_reply_rejects(spark, DATA).count()


def test_merge_job_appends_only_new_dates(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="prices-"), "prices.parquet")
    raw = read_raw(spark, DATA, "daily_bars")
    cut = raw.agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.5)")).first()[0]
    early = raw.filter(F.unix_micros("fetched_at") < cut)
    late = raw.filter(F.unix_micros("fetched_at") >= cut)
    prices.run_merge_price_batch(spark, out, early, DATA)
    prices.run_merge_price_batch(spark, out, late, DATA)
    prices.run_merge_price_batch(spark, out, late, DATA)
    merged = read_written(spark, out, PRICES)
    expected = prices.ingest_prices(spark, DATA)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, expected.collect()))


def test_news_table_replacement_matches_ingest(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="news-"), "news.parquet")
    news.run_ingest_news(spark, DATA, out)
    assert read_written(spark, out).count() == news.ingest_news(spark, DATA).count()


def test_download_chain_extends_history_without_touching_stored_rows(spark):
    import datetime as dt
    import json

    from panelcast.operators import news as news_ops
    from panelcast.operators import prices as price_ops
    from panelcast.plans import fetch

    # Made-up vendor and search services for the test: flat prices, one article per slice.
    def vendor(req):
        if req["interval"] == "dividends":
            return 200, json.dumps({"dividends": [{"Date": "2024-01-05T12:00:00Z", "Dividends": 0.75}]})
        day, end, bars = dt.date.fromisoformat(req["start_date"]), dt.date.fromisoformat(req["end_date"]), []
        while day <= end:
            if day.weekday() < 5:
                bars.append({"Date": day.isoformat(), "Open": 1.0, "High": 1.0, "Low": 1.0, "Close": 1.0, "Volume": 1})
            day += dt.timedelta(days=1)
        return 200, json.dumps({"bars": bars, "dividends": []})

    def search(req):
        article = {"title": "t", "link": f"https://example.test/{req['slice_start']}", "date": "1 day ago"}
        return 200, json.dumps({"news": [article]})

    data = os.path.join(data_root(), "sf0.001")
    bars, divs, responses = fetch.download(spark, data, vendor, search, sleep=lambda s: None)
    raw = read_raw(spark, data, "daily_bars")
    divs_raw, tickers = read_raw(spark, data, "dividend_events"), read_raw(spark, data, "tickers")
    before = price_ops.price_history(raw, divs_raw, tickers)
    after = price_ops.price_history(raw.unionByName(bars), divs_raw.unionByName(divs), tickers)
    assert divs.count() == divs.filter("Dividends = 0.75").count() == price_ops.listed_symbols(tickers, F.lit("2100-01-01").cast("date")).count()
    assert bars.count() > 0 and after.count() > before.count()
    assert before.drop("dividends").subtract(after.drop("dividends")).count() == 0
    # The dividend published late reaches the bars of its day, and no other row changes.
    changed = before.subtract(after).collect()
    assert changed and {(r.date, r.dividends) for r in changed} == {(dt.date(2024, 1, 5), None)}
    assert after.filter("date = '2024-01-05' and dividends = 0.75").count() >= len(changed)
    assert news_ops.parse_responses(responses).count() == responses.filter("status = 200").count()


def test_monitoring_metrics_are_recorded_once(spark, tmp_path):
    from panelcast.plans import monitoring

    path = str(tmp_path / "metrics")
    first = monitoring.record_monitoring(spark, DATA, path).count()
    again = monitoring.record_monitoring(spark, DATA, path)
    assert again.count() == first == again.select("run_id", "key", "step").distinct().count() > 0


def test_reply_ids_are_unique_over_symbols(spark):
    # Made-up scoring service that accepts every prompt.
    reply = '{"stock": "%s", "return_2_signal": 0, "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}'
    found = signals.score_signal_prompts(spark, DATA.replace("0.001", "0.01"), lambda req: (200, reply % req["symbol"]))
    assert found.count() == found.select("request_id").distinct().count() > 0

