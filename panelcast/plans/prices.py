"""Price jobs: build the daily price history from raw pulls and report on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import prices
from panelcast.plans.common import price_history, resolve_as_of
from panelcast.session import scratch_path
from panelcast.sources.tables import append_rows, read_raw, read_written, unknown_rows, write_table


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily price history per symbol and return the stored table.

    Only closed bars count, the first delivery of a date wins, and that date's dividend is attached.
    """
    return read_written(spark, run_ingest_prices(spark, data_dir, scratch_path(spark, "prices")))


def run_ingest_prices(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Replace the stored price table (atomically, with a column-type sidecar)."""
    write_table(price_history(spark, data_dir), out_path)
    return out_path


def daily_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend per symbol and local exchange date, one value per date."""
    return prices.daily_dividends(read_raw(spark, data_dir, "dividend_events"), read_raw(spark, data_dir, "tickers"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol quality report on the raw vendor pulls."""
    return prices.bar_quality(read_raw(spark, data_dir, "daily_bars"))


def price_fetch_requests(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Request table for the next incremental download of every listed symbol."""
    as_of_col = resolve_as_of(spark, data_dir, as_of, "daily_bars", "fetched_at")
    return prices.fetch_requests(price_history(spark, data_dir), read_raw(spark, data_dir, "tickers"), as_of_col)


def dividend_fetch_requests(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Request table for the full dividend history of every listed symbol."""
    as_of_col = resolve_as_of(spark, data_dir, as_of, "daily_bars", "fetched_at")
    return prices.dividend_requests(read_raw(spark, data_dir, "tickers"), as_of_col)


def latest_bars(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` bars of each symbol, newest first."""
    return prices.latest_rows(price_history(spark, data_dir), n).select(
        "symbol", "date", "rn", "open", "high", "low", "close", "volume", "dividends")


def next_close_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar labelled with the next stored bar's close."""
    return prices.next_close_labels(price_history(spark, data_dir))


def merge_price_batch(stored: DataFrame, batch_raw: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of raw pulls into a stored history, dividends from the dividend pulls."""
    dividends = prices.daily_dividends(read_raw(spark, data_dir, "dividend_events"),
                                       read_raw(spark, data_dir, "tickers"))
    return prices.merge_price_batch(stored, batch_raw, dividends)


def run_merge_price_batch(spark: SparkSession, stored_path: str, batch_raw: DataFrame, data_dir: str) -> str:
    """Add the batch's new dates to the stored table as a part of its own; stored rows are not written again."""
    from panelcast.schemas import PRICES

    fresh = unknown_rows(spark, prices.first_delivery(prices.closed_bars(batch_raw)),
                         read_written(spark, stored_path, PRICES), ["symbol", "date"], "new-bars")
    append_rows(prices.attach_dividends(fresh, daily_dividends(spark, data_dir)), stored_path)
    return stored_path


def bars_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price history as CSV with a header, and read it back with an explicit schema."""
    from panelcast.sources.csv import read_prices_csv, write_prices_csv

    path = scratch_path(spark, "prices-csv")
    write_prices_csv(price_history(spark, data_dir), path)
    return read_prices_csv(spark, path)
