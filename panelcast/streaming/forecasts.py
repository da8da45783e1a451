"""Keep the live accuracy summary current as model predictions stream in.

A streaming ``max(struct(scored_at, run_id, ...))`` per (name, version,
date, target) keeps the latest score of every prediction, so a re-scored
prediction replaces the earlier one even when it arrives first.  Each
micro-batch upserts the changed predictions, then recomputes the summary of
only the (name, version, target) groups it touched from the maintained
predictions and the realised returns, and records those summary rows (a
group left with no scorable prediction is recorded as deleted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import norm_symbol
from panelcast.operators import metrics
from panelcast.streaming.maintained import read_batch, read_maintained, run_until_caught_up, upsert

FORECAST_KEYS = ["name", "version", "date", "target"]
GROUP_KEYS = ["name", "version", "target"]
LATEST = ("name STRING, version INT, date DATE, target STRING, scored_at TIMESTAMP, run_id STRING, "
          "predicted DOUBLE, symbol STRING")
SUMMARY = ("name STRING, version INT, target STRING, mae DOUBLE, direction_accuracy DOUBLE, n BIGINT, "
           "first_date DATE, last_date DATE")


def forecast_winners(forecasts: DataFrame) -> DataFrame:
    last = F.max(F.struct("scored_at", "run_id", "predicted", norm_symbol("symbol").alias("symbol"))).alias("f")
    return forecasts.groupBy(*FORECAST_KEYS).agg(last).select(
        *FORECAST_KEYS, "f.scored_at", "f.run_id", "f.predicted", "f.symbol")


def refresh_summary(batch: DataFrame, batch_id: int, latest_path: str, summary_path: str,
                    returns: DataFrame) -> None:
    spark = batch.sparkSession
    upsert(batch, batch_id, latest_path, FORECAST_KEYS, LATEST)
    # The batch is evaluated once, by the write; what follows reads the rows written.
    touched = read_batch(spark, batch_id, latest_path, LATEST).select(*GROUP_KEYS).distinct()
    current = (read_maintained(spark, latest_path, LATEST, FORECAST_KEYS).join(touched, GROUP_KEYS, "left_semi")
               .filter(F.col("predicted").isNotNull() & ~F.isnan("predicted"))
               .select("name", "version", "symbol", "date", "target", "predicted"))
    fresh = metrics.monitor_summary(metrics.forecast_errors(metrics.with_actuals(current, returns)))
    gone = touched.join(fresh.select(*GROUP_KEYS), GROUP_KEYS, "left_anti")
    changes = fresh.withColumn("_live", F.lit(True)).unionByName(
        gone.withColumn("_live", F.lit(False)), allowMissingColumns=True)
    upsert(changes, batch_id, summary_path, GROUP_KEYS, SUMMARY)


def start_forecast_monitor(forecasts_stream: DataFrame, returns: DataFrame, latest_path: str, summary_path: str,
                           checkpoint: str, available_now: bool = True):
    """``returns``: a materialised (symbol, date, return_2, return_5, return_14) table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        refresh_summary(batch, batch_id, latest_path, summary_path, returns)

    writer = (forecast_winners(forecasts_stream).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def catch_up(forecasts_stream: DataFrame, returns: DataFrame, latest_path: str, summary_path: str,
             checkpoint: str) -> None:
    run_until_caught_up(start_forecast_monitor(forecasts_stream, returns, latest_path, summary_path, checkpoint))
