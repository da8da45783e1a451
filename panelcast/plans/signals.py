"""Signal jobs: validate stored sentiment replies, keep the latest, find what still needs scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import signals
from panelcast.plans.common import as_date, classified_replies, latest_signals as _latest, resolve_as_of
from panelcast.schemas import SIGNALS
from panelcast.session import scratch_path
from panelcast.sources.tables import materialize, read_raw, read_table


def ingest_signal_replies(spark: SparkSession, data_dir: str, confidence_floor: float = -1.0) -> DataFrame:
    """Append accepted replies to a signal table and rejected ones to a quarantine; returns the stored signals."""
    path = scratch_path(spark, "signals")
    run_ingest_signal_replies(spark, data_dir, path, scratch_path(spark, "quarantine"), confidence_floor)
    return read_table(spark, path, SIGNALS)


def signal_reply_rejects(spark: SparkSession, data_dir: str, confidence_floor: float = -1.0) -> DataFrame:
    """Rejected replies, each with the first reason it fails."""
    return signals.rejected_replies(classified_replies(spark, data_dir, confidence_floor))


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current signal per symbol and date: the last accepted reply wins."""
    return _latest(spark, data_dir)


def signal_backlog(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                   signal_start: dt.date | str = "2023-01-01") -> DataFrame:
    """Dates still needing a sentiment signal per watched symbol."""
    as_of_col = resolve_as_of(spark, data_dir, as_of, "signal_replies", "requested_at")
    symbols = signals.watched_symbols(read_raw(spark, data_dir, "search_terms"))
    return signals.signal_backlog(symbols, _latest(spark, data_dir), as_of_col, as_date(signal_start))


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol report of requests, failures, rejects, accepted replies and covered dates."""
    return signals.signal_coverage(classified_replies(spark, data_dir))


def run_ingest_signal_replies(spark: SparkSession, data_dir: str, signals_path: str, quarantine_path: str,
                              confidence_floor: float = -1.0) -> None:
    """Append accepted replies to the signal table and rejects to the quarantine.

    Only requests of a symbol that are not yet in each table are appended, so
    a rerun over the same replies appends nothing twice.
    """
    classified = classified_replies(spark, data_dir, confidence_floor).cache()
    try:
        stored = read_table(spark, signals_path, SIGNALS).select("symbol", F.col("ingest_seq").alias("request_id"))
        fresh = signals.accepted_signals(classified.join(stored, ["symbol", "request_id"], "left_anti"))
        fresh.write.mode("append").parquet(signals_path)
        seen = read_table(spark, quarantine_path, "request_id BIGINT, symbol STRING, target_date DATE, reason STRING")
        rejects = signals.rejected_replies(classified).join(seen.select("symbol", "request_id"), ["symbol", "request_id"],
                                                            "left_anti").select(*seen.columns)
        rejects.write.mode("append").parquet(quarantine_path)
    finally:
        classified.unpersist()


def build_signal_prompts(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One scoring prompt per symbol and backlog date, from the eight-day news digests."""
    from panelcast.plans.news import news_window_digest

    return signals.signal_prompts(news_window_digest(spark, data_dir, as_of))


# Scoring rule of the language-model service: up to 10 tries with linear
# back-off, invalid replies retried too, and a rate-limit reply ends the run.
SCORE_ATTEMPTS, SCORE_WAIT = 10, 2.0


def reply_is_valid(status: int, body: str) -> bool:
    """Quick in-worker check used only to decide on a retry; the stored reply is validated in Spark."""
    import json

    if status != 200 or body is None:
        return False
    first, last = body.find("{"), body.rfind("}")
    text = body[first:last + 1] if first >= 0 and last >= 0 else body
    try:
        obj = json.loads(text)
    except ValueError:
        return False
    return isinstance(obj, dict) and all(obj.get(k) is not None for k in
                                         ("stock", "return_2_signal", "return_5_signal", "return_14_signal",
                                          "confidence"))


def score_signal_prompts(spark: SparkSession, data_dir: str, provider, as_of: dt.date | str | None = None,
                         sleep=None) -> DataFrame:
    """Send every backlog prompt to the scoring service; raw replies in the stored-reply layout."""
    from panelcast.operators.fanout import call_all, linear_backoff

    prompts = build_signal_prompts(spark, data_dir, as_of)
    requests = prompts.select(F.unix_date("target_date").cast("bigint").alias("request_id"), "symbol",
                              F.date_format("target_date", "yyyy-MM-dd").alias("target_date"), "prompt")
    kwargs = {"sleep": sleep} if sleep else {}
    raw = call_all(requests, provider, SCORE_ATTEMPTS, linear_backoff(SCORE_WAIT), stop_on_rate_limit=True,
                   retry_if=lambda status, body: not reply_is_valid(status, body), **kwargs)
    raw = materialize(spark, raw, "scoring-replies")
    return raw.select(
        F.col("reply_id").alias("request_id"), "symbol",
        F.date_from_unix_date(F.col("request_id").cast("int")).alias("target_date"), "attempt", "status",
        F.col("fetched_at").alias("requested_at"), F.when(F.col("status") == 200, F.col("body")).alias("reply"))


def refresh_signals(spark: SparkSession, data_dir: str, provider, as_of: dt.date | str | None = None,
                    sleep=None) -> DataFrame:
    """The whole signal job: backlog, digests, prompts, scoring, validation and append.

    Returns the signal table after appending the newly accepted replies, the
    latest reply winning per (symbol, date).
    """
    replies = score_signal_prompts(spark, data_dir, provider, as_of, sleep)
    fresh = signals.accepted_signals(signals.classify_replies(replies))
    stored = signals.accepted_signals(classified_replies(spark, data_dir))
    return signals.latest_signals(materialize(spark, stored.unionByName(fresh), "signals"))
