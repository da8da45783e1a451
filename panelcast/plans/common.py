"""Shared inputs of the jobs: the price history, signals and the feature table.

Each job takes the folder holding the raw tables.  ``as_of`` parameters
replace the wall clock; when a caller passes none, the jobs use the day after
the newest fetch recorded in the raw table they read, so a rerun over the same
data gives the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import utc_date
from panelcast.operators import indicators, prices, signals
from panelcast.sources.tables import read_raw


def as_date(value: dt.date | str | None) -> Column | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def day_after_last_fetch(spark: SparkSession, data_dir: str, table: str, column: str) -> dt.date:
    """The day after the newest UTC fetch day of a raw table (one scalar, computed in Spark)."""
    row = read_raw(spark, data_dir, table).agg(F.max(utc_date(column)).alias("d")).first()
    last = row["d"] if row and row["d"] else dt.date(1970, 1, 1)
    return last + dt.timedelta(days=1)


def resolve_as_of(spark: SparkSession, data_dir: str, as_of, table: str, column: str) -> Column:
    if as_of is None:
        as_of = day_after_last_fetch(spark, data_dir, table, column)
    return as_date(as_of)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_history(read_raw(spark, data_dir, "daily_bars"),
                                read_raw(spark, data_dir, "dividend_events"),
                                read_raw(spark, data_dir, "tickers"))


def classified_replies(spark: SparkSession, data_dir: str, confidence_floor: float = -1.0) -> DataFrame:
    return signals.classify_replies(read_raw(spark, data_dir, "signal_replies"), confidence_floor)


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.latest_signals(signals.accepted_signals(classified_replies(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.feature_table(price_history(spark, data_dir), latest_signals(spark, data_dir))
