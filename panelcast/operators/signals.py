"""Sentiment signals: validate stored replies, keep the latest per date, find the backlog.

Validation is a pure projection of each reply row, so it runs map-side with
no shuffle; the only shuffles are the per-(symbol, date) "latest wins" and the
per-symbol reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import date_range
from panelcast.functions.replies import (
    REQUIRED_FIELDS,
    VALUE_FIELDS,
    extracted_json,
    in_bounds,
    numeric_value,
    parsed_object,
)
from panelcast.functions.text import norm_symbol
from panelcast.schemas import SIGNAL_COLUMNS


def classify_replies(replies: DataFrame, confidence_floor: float = -1.0) -> DataFrame:
    """Every reply row with its parsed values and ``reason`` (null when accepted).

    Reasons, first that applies: http_error, bad_json, missing_field,
    not_a_number, out_of_range.  The reply's own date is ignored; the requested
    ``target_date`` is the signal's date.
    """
    # The parsed object comes out of a one-row generator: filters on the reason
    # (accepted / rejected) then stop above it, so each reply is parsed once
    # instead of once per condition that mentions it.
    obj = parsed_object(extracted_json(F.col("reply")))
    parsed = replies.select(
        "request_id",
        norm_symbol("symbol").alias("symbol"),
        "target_date",
        "status",
        F.col("reply").isNull().alias("no_reply"),
        F.inline(F.array(F.struct(obj.alias("obj")))),
    )
    with_values = parsed.select("*", *[numeric_value(F.col("obj")[n]).alias(n) for n in VALUE_FIELDS])
    any_missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        any_missing = any_missing | F.col("obj")[name].isNull()
    any_nan = F.lit(False)
    any_out = F.lit(False)
    for name in VALUE_FIELDS:
        any_nan = any_nan | F.col(name).isNull()
        low = confidence_floor if name == "confidence" else -1.0
        any_out = any_out | ~in_bounds(F.col(name), low)
    reason = (F.when((F.col("status") != 200) | F.col("status").isNull() | F.col("no_reply"), "http_error")
              .when(F.col("obj").isNull(), "bad_json")
              .when(any_missing, "missing_field")
              .when(any_nan, "not_a_number")
              .when(any_out, "out_of_range"))
    return with_values.select("request_id", "symbol", "target_date", reason.alias("reason"), *VALUE_FIELDS)


def accepted_signals(classified: DataFrame) -> DataFrame:
    """Accepted replies as signal rows; every accepted reply stays (``ingest_seq`` = request id)."""
    return classified.filter(F.col("reason").isNull()).select(
        "symbol", F.col("target_date").alias("date"), *VALUE_FIELDS, F.col("request_id").alias("ingest_seq"))


def rejected_replies(classified: DataFrame) -> DataFrame:
    """Quarantine rows: each rejected reply with the first reason it fails."""
    return classified.filter(F.col("reason").isNotNull()).select("request_id", "symbol", "target_date", "reason")


def latest_signals(signals: DataFrame) -> DataFrame:
    """One signal per (symbol, date): the accepted row with the greatest ``ingest_seq``."""
    last = F.max(F.struct("ingest_seq", *SIGNAL_COLUMNS)).alias("s")
    return signals.groupBy("symbol", "date").agg(last).select(
        "symbol", "date", *[F.col(f"s.{c}").alias(c) for c in SIGNAL_COLUMNS], F.col("s.ingest_seq").alias("ingest_seq"))


def watched_symbols(search_terms: DataFrame) -> DataFrame:
    return search_terms.select(norm_symbol("symbol").alias("symbol")).distinct()


def signal_backlog(symbols: DataFrame, latest: DataFrame, as_of: Column, signal_start: Column) -> DataFrame:
    """Dates still needing a signal per watched symbol.

    Interior calendar gaps, stored dates with a null value, and the day after
    the last stored date through ``as_of - 1``.  A symbol with nothing stored
    starts at ``signal_start``; dates before the first stored date are never added.
    """
    has_null = F.lit(False)
    for c in SIGNAL_COLUMNS:
        has_null = has_null | F.col(c).isNull()
    stored = latest.select("symbol", "date", has_null.alias("has_null"))
    bounds = stored.groupBy("symbol").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    end = F.date_sub(as_of, 1)
    calendar = (symbols.join(bounds, "symbol", "left")
                .select("symbol",
                        F.explode(F.when(F.col("lo").isNull(), date_range(signal_start, end))
                                  .otherwise(date_range(F.col("lo"), F.greatest(F.col("hi"), end)))).alias("date")))
    gaps = calendar.join(stored.select("symbol", "date"), ["symbol", "date"], "left_anti")
    nulls = stored.filter("has_null").select("symbol", "date").join(symbols, "symbol", "left_semi")
    return gaps.unionByName(nulls).distinct()


def signal_coverage(classified: DataFrame) -> DataFrame:
    """Per-symbol report: requests, failures, rejects, accepted replies and covered dates."""
    per_date = classified.groupBy("symbol", "target_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("reason") == "http_error", 1)).alias("http_errors"),
        F.count(F.when(F.col("reason").isNotNull() & (F.col("reason") != "http_error"), 1)).alias("rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
    )
    return per_date.groupBy("symbol").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("http_errors").cast("bigint").alias("http_errors"),
        F.sum("rejected").cast("bigint").alias("rejected"),
        F.sum("accepted").cast("bigint").alias("accepted"),
        F.count(F.lit(1)).cast("bigint").alias("requested_dates"),
        F.count(F.when(F.col("accepted") > 0, 1)).cast("bigint").alias("signal_dates"),
        F.count(F.when(F.col("accepted") > 1, 1)).cast("bigint").alias("rescored_dates"),
        F.min("target_date").alias("first_date"),
        F.max("target_date").alias("last_date"),
    )


# Wording of the scoring prompt.  The scale runs from extremely bullish (1.0)
# to extremely bearish (-1.0); the reply must be a single JSON object.
PROMPT_TEMPLATE = (
    "You are rating how news may move the stock %s.\n"
    "Headlines about the company from %s to %s:\n%s\n"
    "Headlines about its industry over the same days:\n%s\n"
    "For each horizon (2, 5 and 14 trading days after %s) pick one value on this scale: "
    "1.0 extremely bullish, 0.5 bullish, 0.2 slightly bullish, 0.0 neutral, "
    "-0.2 slightly bearish, -0.5 bearish, -1.0 extremely bearish.\n"
    "Also give your confidence between 0 and 1.\n"
    "Answer with one JSON object and nothing else, in this form:\n"
    '{"stock": "%s", "date": "%s", "return_2_signal": 0.0, "return_5_signal": 0.0, '
    '"return_14_signal": 0.0, "confidence": 0.0}'
)


def signal_prompts(digests: DataFrame, days: int = 7) -> DataFrame:
    """One scoring prompt per (symbol, target_date) from its company and industry digests."""
    sym = F.upper(F.col("symbol"))
    start = F.date_format("range_start", "yyyy-MM-dd")
    target = F.date_format("target_date", "yyyy-MM-dd")
    with_start = digests.withColumn("range_start", F.date_sub("target_date", days))
    prompt = F.format_string(PROMPT_TEMPLATE, sym, start, target, F.col("company_digest"),
                             F.col("industry_digest"), target, sym, target)
    return with_start.select("symbol", "target_date", "range_start", "company_digest", "industry_digest",
                             prompt.alias("prompt"))
