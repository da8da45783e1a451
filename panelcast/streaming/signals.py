"""Validate sentiment replies as they stream in and keep the latest signal per symbol and date.

Two queries share the reply stream, each with its own checkpoint:

* accepted replies feed a streaming ``max(struct(ingest_seq, ...))`` per
  (symbol, date), so the greatest request id wins even if it arrives first,
  recorded in the maintained (merge-on-read) signal table;
* rejected replies are appended to a Parquet quarantine through the file
  sink, whose commit log makes the append exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.signals import accepted_signals, classify_replies, rejected_replies
from panelcast.schemas import SIGNAL_COLUMNS, SIGNALS
from panelcast.streaming.maintained import run_until_caught_up, upsert

KEYS = ["symbol", "date"]


def signal_winners(replies: DataFrame, confidence_floor: float = -1.0) -> DataFrame:
    accepted = accepted_signals(classify_replies(replies, confidence_floor))
    last = F.max(F.struct("ingest_seq", *SIGNAL_COLUMNS)).alias("s")
    return accepted.groupBy(*KEYS).agg(last).select(
        "symbol", "date", *[F.col(f"s.{c}").alias(c) for c in SIGNAL_COLUMNS], F.col("s.ingest_seq").alias("ingest_seq"))


def start_signal_ingest(replies_stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                        available_now: bool = True, confidence_floor: float = -1.0):
    """Start both queries; returns (signals query, quarantine query)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table_path, KEYS, SIGNALS)

    latest = (signal_winners(replies_stream, confidence_floor).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{checkpoint}/signals"))
    rejects = (rejected_replies(classify_replies(replies_stream, confidence_floor)).writeStream
               .format("parquet").outputMode("append")
               .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint}/quarantine"))
    if available_now:
        latest, rejects = latest.trigger(availableNow=True), rejects.trigger(availableNow=True)
    else:
        latest, rejects = latest.trigger(processingTime="1 minute"), rejects.trigger(processingTime="1 minute")
    return latest.start(), rejects.start()


def catch_up(replies_stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str) -> None:
    for query in start_signal_ingest(replies_stream, table_path, quarantine_path, checkpoint):
        run_until_caught_up(query)
