"""Maintain the deduplicated news table while stored search responses stream in.

Parsing is a stateless projection of each response; one streaming
aggregation per (symbol, scope, link) keeps the first delivery by
(fetched_at, request_id, position), so an earlier-fetched response that
arrives late still wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.news import NEWS_COLUMNS, parse_responses
from panelcast.schemas import NEWS
from panelcast.streaming.maintained import run_until_caught_up, upsert

KEYS = ["symbol", "scope", "link"]


def news_winners(responses: DataFrame) -> DataFrame:
    articles = parse_responses(responses).filter(F.col("link").isNotNull() & (F.col("link") != ""))
    first = F.min(F.struct("fetched_at", "request_id", "position", "title", "snippet", "date", "source",
                           "imageUrl")).alias("w")
    return articles.groupBy(*KEYS).agg(first).select(
        "symbol", "scope", F.col("w.title").alias("title"), "link", F.col("w.snippet").alias("snippet"),
        F.col("w.date").alias("date"), F.col("w.source").alias("source"), F.col("w.imageUrl").alias("imageUrl"),
        F.col("w.request_id").alias("ingest_seq"), F.col("w.position").alias("position")).select(*NEWS_COLUMNS)


def start_news_ingest(responses_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table_path, KEYS, NEWS)

    writer = (news_winners(responses_stream).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def catch_up(responses_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    run_until_caught_up(start_news_ingest(responses_stream, table_path, checkpoint))
