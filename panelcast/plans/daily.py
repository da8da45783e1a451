"""The daily run: bring the stored tables up to date with what has arrived, then rebuild the features from them.

A store is a folder with the tables ``bars``, ``dividends``, ``news``, ``signals``, ``rejected`` and ``features``.  Every
step adds only rows that its table does not have and commits them at once, so a run that stopped halfway is simply
started again, and a run without new rows changes nothing.  Dividends are a table of their own, because they can
arrive long after their bar: reading the price history attaches them, and no stored bar has to be written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import indicators, prices, signals
from panelcast.plans.news import run_ingest_news
from panelcast.schemas import NEWS, PRICES, SIGNALS
from panelcast.sources.tables import append_rows, read_raw, read_written, unknown_rows, write_table
from panelcast.sources.versioned import last_commit_ms

DIVIDENDS = "symbol STRING, date DATE, dividends DOUBLE"
REJECTED = "request_id BIGINT, symbol STRING, target_date DATE, reason STRING"


def stored_prices(spark: SparkSession, store: str) -> DataFrame:
    """The stored price history, each bar with its dividend, however late that came."""
    bars = read_written(spark, f"{store}/bars", PRICES.replace(", dividends DOUBLE", ""))
    return prices.attach_dividends(bars, read_written(spark, f"{store}/dividends", DIVIDENDS))


def stored_news(spark: SparkSession, store: str) -> DataFrame:
    return read_written(spark, f"{store}/news", NEWS)


def stored_signals(spark: SparkSession, store: str) -> DataFrame:
    return read_written(spark, f"{store}/signals", SIGNALS)


def arrived(spark: SparkSession, data_dir: str, table: str, since: dt.datetime | None, until: dt.datetime | None,
            time: str = "fetched_at") -> DataFrame:
    """The rows of a raw table that arrived from ``since`` on and before ``until``."""
    rows = read_raw(spark, data_dir, table)
    if since is not None:
        rows = rows.filter(F.col(time) >= F.lit(since))
    return rows if until is None else rows.filter(F.col(time) < F.lit(until))


def update_prices(spark: SparkSession, store: str, pulls: DataFrame, dividend_pulls: DataFrame, tickers: DataFrame) -> None:
    """Add the pulls' new dates and the dividends not delivered before."""
    tables = (("bars", prices.first_delivery(prices.closed_bars(pulls)), PRICES.replace(", dividends DOUBLE", "")),
              ("dividends", prices.daily_dividends(dividend_pulls, tickers), DIVIDENDS))
    for name, fresh, schema in tables:
        known = read_written(spark, f"{store}/{name}", schema)
        append_rows(unknown_rows(spark, fresh, known, ["symbol", "date"], f"new-{name}"), f"{store}/{name}")


def update_signals(spark: SparkSession, store: str, replies: DataFrame) -> None:
    """Add every accepted reply as a signal and every other one, with its fault, to the rejected replies."""
    classified = signals.classify_replies(replies)
    accepted = unknown_rows(spark, signals.accepted_signals(classified), stored_signals(spark, store),
                            ["symbol", "ingest_seq"], "new-signals")
    append_rows(accepted, f"{store}/signals")
    rejected = unknown_rows(spark, signals.rejected_replies(classified), read_written(spark, f"{store}/rejected", REJECTED),
                            ["symbol", "request_id"], "new-rejected")
    append_rows(rejected, f"{store}/rejected")


def update_features(spark: SparkSession, store: str) -> None:
    """Replace the feature table if a table that it is built from has changed since."""
    changed = max(last_commit_ms(f"{store}/{name}") for name in ("bars", "dividends", "signals"))
    built = last_commit_ms(f"{store}/features")
    if not built or built <= changed:
        latest = signals.latest_signals(stored_signals(spark, store))
        write_table(indicators.feature_table(stored_prices(spark, store), latest), f"{store}/features")


def run_daily_update(spark: SparkSession, data_dir: str, store: str, since: dt.datetime | None = None,
                     until: dt.datetime | None = None) -> DataFrame:
    """Bring a store up to date with the raw rows that arrived in a span of time, all by default; returns the features.

    Stored prices, articles and signals stay as they are.  ``since`` only saves reading rows that earlier runs had: more
    of them change nothing.
    """
    update_prices(spark, store, arrived(spark, data_dir, "daily_bars", since, until),
                  arrived(spark, data_dir, "dividend_events", since, until), read_raw(spark, data_dir, "tickers"))
    run_ingest_news(spark, data_dir, f"{store}/news", arrived(spark, data_dir, "news_responses", since, until))
    update_signals(spark, store, arrived(spark, data_dir, "signal_replies", since, until, "requested_at"))
    update_features(spark, store)
    return read_written(spark, f"{store}/features")
