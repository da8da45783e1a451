"""News jobs: parse stored search responses, keep the news table, plan the next searches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import news
from panelcast.plans.common import as_date, resolve_as_of
from panelcast.schemas import NEWS
from panelcast.session import scratch_path
from panelcast.sources.tables import append_rows, materialize, read_raw, read_written, unknown_rows


def parse_news_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article of every successful stored response, dates resolved against the fetch time."""
    return news.parse_responses(read_raw(spark, data_dir, "news_responses"))


def news_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated company and industry news per symbol; the first delivery of each link wins."""
    return news.dedup_news(parse_news_responses(spark, data_dir))


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the parsed responses to a stored news table and return the stored table."""
    path = scratch_path(spark, "news")
    run_ingest_news(spark, data_dir, path)
    return read_written(spark, path, NEWS)


def run_ingest_news(spark: SparkSession, data_dir: str, out_path: str, responses: DataFrame | None = None) -> int:
    """Add the articles of responses not parsed before to the stored news table; returns how many were parsed.

    ``responses`` are the raw ones to look at, all of them by default.  The ids of parsed responses are kept in the table
    ``<out_path>-parsed``.  They are added last: after a stop between the two steps the responses are parsed again, and
    their articles are known by then.
    """
    responses = read_raw(spark, data_dir, "news_responses") if responses is None else responses
    parsed = read_written(spark, f"{out_path}-parsed", "request_id BIGINT")
    new = materialize(spark, unknown_rows(spark, responses.select("request_id"), parsed, ["request_id"], "response-ids"),
                      "new-response-ids")
    count = new.count()
    if count:
        articles = news.dedup_news(news.parse_responses(responses.join(new, "request_id", "left_semi")))
        stored = read_written(spark, out_path, NEWS)
        append_rows(unknown_rows(spark, articles, stored, ["symbol", "scope", "link"], "new-articles"), out_path)
        append_rows(new, f"{out_path}-parsed")
    return count


def news_one_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date-keyed news merge: only the first article per (symbol, scope, date) survives."""
    return news.one_per_day(parse_news_responses(spark, data_dir))


def combine_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company news of the search and of a second provider, each story once, with the providers that had it."""
    return news.combine_providers(news_table(spark, data_dir), read_raw(spark, data_dir, "headlines"))


def _resume(spark: SparkSession, data_dir: str, news_start) -> DataFrame:
    groups = news.search_groups(read_raw(spark, data_dir, "search_terms"))
    return news.resume_days(groups, news_table(spark, data_dir), as_date(news_start))


def news_fetch_requests(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                        news_start: dt.date | str = "2023-01-01") -> DataFrame:
    """Weekly search slices per symbol and scope for the next incremental news download."""
    as_of_col = resolve_as_of(spark, data_dir, as_of, "news_responses", "fetched_at")
    return news.week_slices(_resume(spark, data_dir, news_start), as_of_col)


def month_slices(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                 news_start: dt.date | str = "2023-01-01") -> DataFrame:
    """Calendar-month search slices per symbol and scope for a news backfill."""
    as_of_col = resolve_as_of(spark, data_dir, as_of, "news_responses", "fetched_at")
    return news.month_slices(_resume(spark, data_dir, news_start), as_of_col)


def news_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days no successful search covered, per symbol and scope."""
    return news.coverage_gaps(read_raw(spark, data_dir, "news_responses"))


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct article links per symbol and scope."""
    return news.approx_links(parse_news_responses(spark, data_dir))


def news_window_digest(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Eight-day company and industry headline digests for every date needing a signal."""
    from panelcast.plans.signals import signal_backlog

    targets = signal_backlog(spark, data_dir, as_of).withColumnRenamed("date", "target_date")
    return news.window_digests(news_table(spark, data_dir), targets)
