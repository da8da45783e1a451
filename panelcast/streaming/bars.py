"""Keep the daily price history current while vendor price and dividend pulls stream in.

Both pull streams are projected to per-(symbol, date) candidates: a bar
candidate ordered like the batch job's first-delivery rule, and a dividend
candidate dated on the exchange's local calendar (a stream-static join with
``tickers``).  One streaming aggregation keeps, per (symbol, date), the
winning bar and the winning dividend, so the earliest pull wins even when it
arrives last, and a dividend that arrives before or after its bar still lands
on it.  Keys with a bar are recorded in the maintained (merge-on-read) price table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import local_date
from panelcast.functions.text import norm_symbol
from panelcast.operators.prices import closed_bars, first_ticker_rows
from panelcast.schemas import PRICES
from panelcast.streaming.maintained import run_until_caught_up, upsert

KEYS = ["symbol", "date"]
BAR = "struct<fetched_at: timestamp, pull_id: bigint, Close: double, Open: double, High: double, Low: double, Volume: bigint>"
DIV = "struct<fetched_at: timestamp, pull_id: bigint, missing: boolean, Dividends: double>"


def price_candidates(bars: DataFrame, dividends: DataFrame, tickers: DataFrame) -> DataFrame:
    """Union of bar and dividend candidates keyed by (symbol, date); works on streams and tables."""
    bar_rows = closed_bars(bars).select(
        "symbol", "date",
        F.struct("fetched_at", "pull_id", "Close", "Open", "High", "Low", "Volume").cast(BAR).alias("bar"),
        F.lit(None).cast(DIV).alias("div"))
    zones = first_ticker_rows(tickers).select("symbol", "exchange_tz", "history_start")
    div_rows = (dividends.select(norm_symbol("symbol").alias("symbol"), "Date", "Dividends", "pull_id", "fetched_at")
                .join(zones, "symbol")
                .withColumn("date", local_date("Date", "exchange_tz"))
                .filter(F.col("date") >= F.col("history_start"))
                .select("symbol", "date", F.lit(None).cast(BAR).alias("bar"),
                        F.struct("fetched_at", "pull_id", F.col("Dividends").isNull().alias("missing"),
                                 "Dividends").cast(DIV).alias("div")))
    return bar_rows.unionByName(div_rows)


def winners(candidates: DataFrame) -> DataFrame:
    """Per (symbol, date): the first-delivered bar and dividend (min ignores the other kind's nulls)."""
    return candidates.groupBy(*KEYS).agg(F.min("bar").alias("bar"), F.min("div").alias("div"))


def price_rows(won: DataFrame) -> DataFrame:
    return won.filter(F.col("bar").isNotNull()).select(
        "symbol", "date", F.col("bar.Open").alias("open"), F.col("bar.High").alias("high"),
        F.col("bar.Low").alias("low"), F.col("bar.Close").alias("close"), F.col("bar.Volume").alias("volume"),
        F.col("div.Dividends").alias("dividends"))


def start_bar_ingest(spark: SparkSession, bars_stream: DataFrame, dividends_stream: DataFrame, tickers: DataFrame,
                     table_path: str, checkpoint: str, available_now: bool = True):
    """Start the maintaining query; returns the StreamingQuery."""
    won = winners(price_candidates(bars_stream, dividends_stream, tickers))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(price_rows(batch), batch_id, table_path, KEYS, PRICES)

    writer = won.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def catch_up(spark: SparkSession, bars_stream: DataFrame, dividends_stream: DataFrame, tickers: DataFrame,
             table_path: str, checkpoint: str) -> None:
    run_until_caught_up(start_bar_ingest(spark, bars_stream, dividends_stream, tickers, table_path, checkpoint))
