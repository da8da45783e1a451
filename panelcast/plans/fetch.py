"""Vendor downloads: fan out price, dividend and weekly news-search requests and save raw replies.

Providers are injected callables ``provider(request) -> (status, body)``: the
library owns the request tables, ordering, retries, stop rules and the saved
reply table; a deployment plugs in its HTTP clients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.fanout import Provider, call_saved, linear_backoff, successful_prefix
from panelcast.plans.news import news_fetch_requests
from panelcast.plans.prices import dividend_fetch_requests, price_fetch_requests
from panelcast.session import scratch_path

# Retry rules of the two services: prices try 5 times waiting 0, 5, ... 20 s;
# news searches try 6 times waiting 5, 10, ... 30 s.
PRICE_ATTEMPTS, PRICE_WAIT = 5, 5.0
NEWS_ATTEMPTS, NEWS_WAIT = 6, 5.0


def price_requests(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    reqs = price_fetch_requests(spark, data_dir, as_of)
    return reqs.select(F.unix_date("start_date").cast("bigint").alias("request_id"), "symbol",
                       F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
                       F.date_format("end_date", "yyyy-MM-dd").alias("end_date"), "interval")


def dividend_requests(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One request for each listed symbol's whole dividend history, which also finds dividends published late."""
    return dividend_fetch_requests(spark, data_dir, as_of).select(
        F.unix_date("start_date").cast("bigint").alias("request_id"), "symbol",
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"), F.lit("dividends").alias("interval"))


def news_requests(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    reqs = news_fetch_requests(spark, data_dir, as_of)
    # One run per (symbol, scope): a failed slice stops that scope's later slices only.
    return reqs.select(
        (F.unix_date("slice_start").cast("bigint") * 2 + F.when(F.col("scope") == "industry", 1).otherwise(0))
        .alias("request_id"),
        F.concat_ws("/", "symbol", "scope").alias("symbol"), "scope", "query",
        F.date_format("slice_start", "MM/dd/yyyy").alias("slice_start"),
        F.date_format("slice_end", "MM/dd/yyyy").alias("slice_end"))


def fetch_vendor_data(spark: SparkSession, data_dir: str, price_provider: Provider, news_provider: Provider,
                      as_of: dt.date | str | None = None, sleep=None, replies_path: str | None = None) -> DataFrame:
    """Raw replies of the next price, dividend and news downloads, one row per attempt.

    ``price_provider`` also gets the requests for dividends, whose ``interval`` is ``dividends``.  Replies are saved while the
    calls go on, to tables in the folder ``replies_path``; with the same folder, a download that stopped goes on from there.
    """
    path, options = replies_path or scratch_path(spark, "vendor-replies"), {"sleep": sleep} if sleep else {}
    prices, news = (price_provider, PRICE_ATTEMPTS, lambda attempt: PRICE_WAIT * (attempt - 1)), \
        (news_provider, NEWS_ATTEMPTS, linear_backoff(NEWS_WAIT))
    calls = {"prices": (price_requests, *prices), "dividends": (dividend_requests, *prices), "news": (news_requests, *news)}
    saved = [call_saved(requests(spark, data_dir, as_of), provider, f"{path}/{kind}", attempts, wait, **options)
             .withColumn("kind", F.lit(kind)) for kind, (requests, provider, attempts, wait) in calls.items()]
    return saved[0].unionByName(saved[1]).unionByName(saved[2])


def usable_replies(raw: DataFrame) -> DataFrame:
    """Successful replies before each run's first failed request (resuming leaves no hole)."""
    return successful_prefix(raw)


# Reply bodies of the price service: {"bars": [{Date, Open, High, Low, Close, Volume}], "dividends": [{Date, Dividends}]}
PRICE_BODY = ("struct<bars: array<struct<Date: string, Open: double, High: double, Low: double, Close: double, "
              "Volume: bigint>>, dividends: array<struct<Date: string, Dividends: double>>>")


def price_pulls(replies: DataFrame) -> DataFrame:
    """Successful price replies as raw bar pulls (the daily_bars layout); one pull per reply."""
    ok = usable_replies(replies.filter(F.col("kind") == "prices"))
    body = ok.select("symbol", F.col("reply_id").alias("pull_id"), "fetched_at",
                     F.from_json("body", PRICE_BODY).alias("b"))
    return body.select("symbol", "pull_id", "fetched_at", F.inline("b.bars")).select(
        "symbol", F.to_timestamp_ntz("Date").alias("Date"), "Open", "High", "Low", "Close", "Volume", "pull_id",
        "fetched_at")


def dividend_pulls(replies: DataFrame) -> DataFrame:
    """Successful replies' dividend histories as raw dividend pulls (the dividend_events layout).

    Dividends count from the replies to price and to dividend requests alike.
    """
    ok = usable_replies(replies.filter(F.col("kind") == "prices")).unionByName(
        usable_replies(replies.filter(F.col("kind") == "dividends")))
    body = ok.select("symbol", F.col("reply_id").alias("pull_id"), "fetched_at",
                     F.from_json("body", PRICE_BODY).alias("b"))
    return body.select("symbol", "pull_id", "fetched_at", F.inline("b.dividends")).select(
        "symbol", F.to_timestamp("Date").alias("Date"), "Dividends", "pull_id", "fetched_at")


def news_response_rows(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Every news-search attempt in the stored-response layout (failed attempts included)."""
    news = replies.filter(F.col("kind") == "news")
    req = requests.select("request_id", F.col("symbol").alias("run"), "scope", "query",
                          F.to_date("slice_start", "MM/dd/yyyy").alias("slice_start"),
                          F.to_date("slice_end", "MM/dd/yyyy").alias("slice_end"))
    joined = news.join(req, (news["request_id"] == req["request_id"]) & (news["symbol"] == req["run"]))
    return joined.select(
        news["reply_id"].alias("request_id"),
        F.split("run", "/")[0].alias("symbol"), "scope", "query", "slice_start", "slice_end", "attempt",
        "status", "fetched_at", "body")


def download(spark: SparkSession, data_dir: str, price_provider: Provider, news_provider: Provider,
             as_of: dt.date | str | None = None, sleep=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The incremental download: (new bar pulls, new dividend pulls, new news responses).

    Appending them to the raw tables and rerunning ``ingest_prices`` /
    ``ingest_news`` extends the histories; stored rows always win.
    """
    replies = fetch_vendor_data(spark, data_dir, price_provider, news_provider, as_of, sleep)
    return (price_pulls(replies), dividend_pulls(replies),
            news_response_rows(replies, news_requests(spark, data_dir, as_of)))
