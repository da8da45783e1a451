"""Run the streaming jobs over a table folder until caught up, and return the maintained tables.

Each run gets fresh table and checkpoint folders under the session's shared
scratch root (``spark.checkpoint.dir``).  In production the same ``start_*``
functions run continuously against landing folders with a processing-time
trigger; here ``availableNow`` consumes what is there and stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import indicators
from panelcast.plans.common import price_history
from panelcast.schemas import NEWS, PRICES, RAW_TABLES, SIGNALS
from panelcast.session import scratch_path
from panelcast.sources.tables import read_raw, read_written, table_path, write_table
from panelcast.streaming import bars, forecasts, news, signals
from panelcast.streaming.maintained import file_stream, read_maintained


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of a raw table: a folder of part files, or one file inside ``data_dir``."""
    path = table_path(data_dir, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return file_stream(spark, data_dir, RAW_TABLES[name], glob=os.path.basename(local), max_files=max_files)
    return file_stream(spark, path, RAW_TABLES[name], max_files=max_files)


def stream_bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history maintained from streamed price and dividend pulls."""
    run = scratch_path(spark, "stream_bar_ingest")
    bars.catch_up(spark, table_stream(spark, data_dir, "daily_bars"), table_stream(spark, data_dir, "dividend_events"),
                  read_raw(spark, data_dir, "tickers"), f"{run}/prices", f"{run}/checkpoint")
    return read_maintained(spark, f"{run}/prices", PRICES, bars.KEYS)


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated news table maintained from streamed search responses."""
    run = scratch_path(spark, "stream_news_ingest")
    news.catch_up(table_stream(spark, data_dir, "news_responses"), f"{run}/news", f"{run}/checkpoint")
    return read_maintained(spark, f"{run}/news", NEWS, news.KEYS)


def stream_signal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest signal per symbol and date maintained from streamed replies (rejects quarantined)."""
    run = scratch_path(spark, "stream_signal_ingest")
    signals.catch_up(table_stream(spark, data_dir, "signal_replies"), f"{run}/signals", f"{run}/quarantine",
                     f"{run}/checkpoint")
    return read_maintained(spark, f"{run}/signals", SIGNALS, signals.KEYS)


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live accuracy summary maintained from streamed predictions."""
    run = scratch_path(spark, "stream_forecast_monitor")
    returns_path = f"{run}/returns"
    write_table(indicators.forward_returns_only(price_history(spark, data_dir)), returns_path)
    returns = read_written(spark, returns_path)
    forecasts.catch_up(table_stream(spark, data_dir, "forecasts"), returns, f"{run}/latest", f"{run}/summary",
                       f"{run}/checkpoint")
    return read_maintained(spark, f"{run}/summary", forecasts.SUMMARY, forecasts.GROUP_KEYS)
