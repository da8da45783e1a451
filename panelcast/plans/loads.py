"""Daily price loads into one stored history that can be read as it was after any of them.

A store holds the tables ``bars``, each with the date of the load that added it, and ``loads``, one row for each load.  All
loads of a run are added in one commit, so readers see the history with all of them or with none, and only new bars are
written.  Since a bar keeps its load's date, an earlier state is a filter, not a copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import utc_date
from panelcast.operators import prices
from panelcast.session import scratch_path
from panelcast.sources.tables import append_rows, materialize, read_raw, read_written, unknown_rows

BARS = "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, load_date DATE"
LOADS = "load_date DATE, raw_rows BIGINT"


def run_price_loads(spark: SparkSession, data_dir: str, store: str, until: dt.date | None = None) -> None:
    """Run every load not run yet, up to the one of the day ``until``.

    A load is all rows fetched on one UTC date, and is final: run it when its day is over.  Its own row is stored after its
    bars, so a load that stopped between the two runs again and finds its bars stored.
    """
    rows = read_raw(spark, data_dir, "daily_bars").withColumn("load_date", utc_date("fetched_at"))
    if until is not None:
        rows = rows.filter(F.col("load_date") <= F.lit(until))
    sizes = rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    new = materialize(spark, sizes.join(read_written(spark, f"{store}/loads", LOADS), "load_date", "left_anti"), "new-loads")
    if new.isEmpty():
        return
    fresh = prices.dated_delivery(prices.closed_bars(rows.join(new, "load_date", "left_semi")))
    append_rows(unknown_rows(spark, fresh, read_written(spark, f"{store}/bars", BARS), ["symbol", "date"], "loaded-bars"),
                f"{store}/bars")
    append_rows(new, f"{store}/loads")


def history_as_of(spark: SparkSession, store: str, load_date: dt.date) -> DataFrame:
    """The stored history as it was after the load of a day."""
    return read_written(spark, f"{store}/bars", BARS).filter(F.col("load_date") <= F.lit(load_date)).drop("load_date")


def load_report(spark: SparkSession, store: str) -> DataFrame:
    """What each load added: bars, symbols not stored before and dates, with the size of the history after it."""
    bars = read_written(spark, f"{store}/bars", BARS)
    added = bars.groupBy("load_date").agg(F.count(F.lit(1)).alias("new_bars"), F.min("date").alias("first_date"),
                                          F.max("date").alias("last_date"))
    symbols = bars.groupBy("symbol").agg(F.min("load_date").alias("load_date")) \
        .groupBy("load_date").agg(F.count(F.lit(1)).alias("new_symbols"))
    report = read_written(spark, f"{store}/loads", LOADS).join(added, "load_date", "left") \
        .join(symbols, "load_date", "left").fillna(0, ["new_bars", "new_symbols"])
    # One row for each day at most, so the running sum is small.
    total = F.sum("new_bars").over(Window.orderBy("load_date"))
    return report.select("load_date", "raw_rows", "new_bars", "new_symbols", "first_date", "last_date",
                         total.alias("total_bars"))


def replay_price_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every daily load into a new store and report what each added."""
    store = scratch_path(spark, "price-loads")
    run_price_loads(spark, data_dir, store)
    return load_report(spark, store)
