"""Laws the jobs must keep whatever the data layout."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from panelcast.operators import indicators, prices
from panelcast.sources.tables import read_raw
from tests.conftest import data_root

DATA = os.path.join(data_root(), "odd")


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_price_history_ignores_row_order_partitioning_and_symbol_case(spark):
    raw = read_raw(spark, DATA, "daily_bars")
    divs, tickers = read_raw(spark, DATA, "dividend_events"), read_raw(spark, DATA, "tickers")
    base = as_set(prices.price_history(raw, divs, tickers))
    shuffled = raw.withColumn("symbol", F.lower("symbol")).repartition(7, F.rand(11)).orderBy(F.rand(5))
    assert as_set(prices.price_history(shuffled, divs, tickers)) == base


def test_a_later_pull_never_changes_an_existing_row(spark):
    raw = read_raw(spark, DATA, "daily_bars")
    divs, tickers = read_raw(spark, DATA, "dividend_events"), read_raw(spark, DATA, "tickers")
    base = {(r["symbol"], r["date"]): r for r in prices.price_history(raw, divs, tickers).collect()}
    # A made-up late pull that revises every price of the first symbol's dates.
    late = (raw.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 3650 DAYS"))
            .withColumn("pull_id", F.col("pull_id") + 10**9).withColumn("Close", F.col("Close") * 2))
    after = {(r["symbol"], r["date"]): r for r in prices.price_history(raw.unionByName(late), divs, tickers).collect()}
    for key, row in base.items():
        assert after[key] == row


def test_merge_is_idempotent_and_empty_batch_changes_nothing(spark):
    raw = read_raw(spark, DATA, "daily_bars")
    divs, tickers = read_raw(spark, DATA, "dividend_events"), read_raw(spark, DATA, "tickers")
    dividends = prices.daily_dividends(divs, tickers)
    cut = raw.agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.6)")).first()[0]
    before = raw.filter(F.unix_micros("fetched_at") < cut)
    batch = raw.filter(F.unix_micros("fetched_at") >= cut)
    stored = prices.price_history(before, divs, tickers)
    once = prices.merge_price_batch(stored, batch, dividends)
    twice = prices.merge_price_batch(once, batch, dividends)
    full = prices.price_history(raw, divs, tickers)
    assert as_set(once) == as_set(twice) == as_set(full)
    assert as_set(prices.merge_price_batch(stored, batch.limit(0), dividends)) == as_set(stored)


def test_features_do_not_look_ahead_and_symbols_are_independent(spark):
    raw = read_raw(spark, DATA, "daily_bars")
    divs, tickers = read_raw(spark, DATA, "dividend_events"), read_raw(spark, DATA, "tickers")
    hist = prices.price_history(raw, divs, tickers).cache()
    symbol = hist.groupBy("symbol").count().orderBy(F.desc("count")).first()["symbol"]
    cut = hist.filter(F.col("symbol") == symbol).agg(F.expr("percentile_approx(date, 0.5)")).first()[0]

    def past_indicators(frame):
        out = indicators.daily_indicators(frame).filter((F.col("symbol") == symbol) & (F.col("date") <= cut))
        return as_set(out)

    changed_future = hist.withColumn(
        "close", F.when((F.col("symbol") == symbol) & (F.col("date") > cut), F.col("close") * 3).otherwise(F.col("close")))
    assert past_indicators(hist) == past_indicators(changed_future)
    alone = hist.filter(F.col("symbol") == symbol)
    assert past_indicators(hist) == past_indicators(alone)
    assert isinstance(cut, dt.date)


def test_news_merge_keeps_stored_rows_and_is_idempotent(spark):
    from panelcast.operators import news

    responses = read_raw(spark, DATA, "news_responses")
    cut = responses.agg(F.expr("percentile_approx(request_id, 0.5)")).first()[0]
    early = news.parse_responses(responses.filter(F.col("request_id") < cut))
    late = news.parse_responses(responses.filter(F.col("request_id") >= cut))
    stored = news.dedup_news(early)
    once = news.merge_news(stored, late)
    assert as_set(news.merge_news(once, late)) == as_set(once)
    kept = once.join(stored.select("symbol", "scope", "link", F.col("ingest_seq").alias("s")),
                     ["symbol", "scope", "link"])
    assert kept.filter(F.col("ingest_seq") != F.col("s")).count() == 0
    by_day = news.merge_news(news.one_per_day(early), late, keys=("date",))
    assert by_day.groupBy("symbol", "scope", "date").count().filter("count > 1").count() == 0
