"""Price and dividend downloads into a stored price history, from a live service or from recorded calls.

A store holds the tables ``replies`` (every call's reply, saved while the calls go on), ``downloads`` (calls and failures
of each download), ``bars`` and ``dividends``.  Bars and dividends are only ever added, so a download that stopped is started
again with the same store, and a finished one changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import utc_date
from panelcast.functions.replies import STRICT_JSON
from panelcast.functions.text import norm_symbol
from panelcast.operators.fanout import Provider, call_saved
from panelcast.plans.daily import DIVIDENDS, stored_prices
from panelcast.plans.fetch import PRICE_ATTEMPTS, PRICE_WAIT
from panelcast.schemas import PRICES
from panelcast.session import scratch_path
from panelcast.sources.tables import append_rows, read_raw, read_written, unknown_rows

# A price reply has a row of cells for each time in ``index``, a dividend reply one amount.
PRICE_TABLE = "struct<columns: array<array<string>>, index: array<string>, data: array<array<string>>>"
DIVIDEND_TABLE = "struct<index: array<string>, data: array<string>>"
DOWNLOADS = "download_id BIGINT, symbol STRING, kind STRING, calls BIGINT, failures BIGINT"


def fails(status: int, body: str | None) -> bool:
    """Whether a reply is no table with at least one row."""
    try:
        table = json.loads(body)
        return status != 200 or not table["index"] or len(table["index"]) != len(table["data"])
    except (TypeError, ValueError, KeyError):
        return True


def recorded_requests(replies: DataFrame) -> DataFrame:
    """One request for each recorded download and kind, with its recorded answers in the order of the attempts."""
    calls = replies.filter(F.col("attempt").between(1, PRICE_ATTEMPTS)) \
        .groupBy(norm_symbol("symbol").alias("symbol"), "download_id", "kind", "attempt") \
        .agg(F.min(F.struct(F.unix_micros("replied_at").alias("time"), F.coalesce("body", F.lit("")).alias("body"))).alias("r"))
    return calls.groupBy("symbol", "download_id", "kind") \
        .agg(F.sort_array(F.collect_list(F.struct("attempt", "r"))).alias("calls")) \
        .select(F.concat_ws("/", "kind", "symbol").alias("symbol"), F.col("download_id").alias("request_id"),
                F.col("calls.r.time").alias("times"), F.col("calls.r.body").alias("bodies"))


def recorded_answer(request: dict) -> tuple:
    """A provider that answers from the request's recorded answers."""
    at = request["attempt"] - 1
    if at >= len(request["bodies"]):
        return 404, "no further answer is recorded"
    return 200, request["bodies"][at], dt.datetime.fromtimestamp(0, dt.timezone.utc) \
        + dt.timedelta(microseconds=int(request["times"][at]))


def counted_tables(replies: DataFrame, kind: str, schema: str) -> DataFrame:
    """Symbol, download, time and parsed table ``t`` of each download's first reply that has rows."""
    table = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{schema}>", STRICT_JSON)
    run = F.split("symbol", "/", 2)
    return replies.filter((run[0] == kind) & (F.col("status") == 200)) \
        .select(run[1].alias("symbol"), F.col("request_id").alias("download_id"), "attempt", "fetched_at",
                F.get(table, F.lit(0)).alias("t")) \
        .filter((F.size("t.index") > 0) & (F.size("t.index") == F.size("t.data"))) \
        .groupBy("symbol", "download_id").agg(F.min_by(F.struct("fetched_at", "t"), "attempt").alias("r")) \
        .select("symbol", "download_id", "r.*")


def written_date(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def downloaded_bars(replies: DataFrame) -> DataFrame:
    """One closed bar per (symbol, date): the first by download and place in the reply, with its nulls."""
    rows = counted_tables(replies, "prices", PRICE_TABLE).select(
        "symbol", "download_id", utc_date("fetched_at").alias("day"),
        F.transform("t.columns", lambda c: F.get(c, F.lit(0))).alias("names"),
        F.posexplode(F.arrays_zip("t.index", "t.data")).alias("place", "row"))

    def cell(name: str) -> Column:
        return F.get("row.data", F.array_position("names", name).cast("int") - 1).try_cast("double")

    bars = rows.select("symbol", written_date(F.col("row.index")).alias("date"), "day", "download_id", "place",
                       *[cell(name).alias(name.lower()) for name in ("Open", "High", "Low", "Close")],
                       cell("Volume").try_cast("bigint").alias("volume"))
    first = F.min(F.struct("download_id", "place", "open", "high", "low", "close", "volume")).alias("w")
    return bars.filter(F.col("date") < F.col("day")).groupBy("symbol", "date").agg(first) \
        .select("symbol", "date", "w.open", "w.high", "w.low", "w.close", "w.volume")


def downloaded_dividends(replies: DataFrame) -> DataFrame:
    """The amount first delivered for each (symbol, date)."""
    rows = counted_tables(replies, "dividends", DIVIDEND_TABLE).select(
        "symbol", "download_id", F.posexplode(F.arrays_zip("t.index", "t.data")).alias("place", "row"))
    amounts = rows.select("symbol", written_date(F.col("row.index")).alias("date"), "download_id", "place",
                          F.col("row.data").try_cast("double").alias("dividends"))
    return amounts.dropna(subset=["date", "dividends"]).groupBy("symbol", "date") \
        .agg(F.min_by("dividends", F.struct("download_id", "place")).alias("dividends"))


def run_download(spark: SparkSession, requests: DataFrame, provider: Provider, store: str, **options) -> DataFrame:
    """Make the requests and add their bars and dividends to the store; returns its price history.

    ``requests`` has ``request_id`` (the download's number, later ones higher) and ``symbol``, the kind and the symbol joined
    by a slash: ``prices/ABC`` or ``dividends/ABC``.  ``options`` go to :func:`panelcast.operators.fanout.call_saved`.
    """
    replies = call_saved(requests, provider, f"{store}/replies", PRICE_ATTEMPTS, lambda attempt: PRICE_WAIT * (attempt - 1),
                         retry_if=fails, stop_on_failure=False, **options)
    run, failed = F.split("symbol", "/", 2), F.udf(fails, "boolean", useArrow=False)("status", "body")
    log = replies.select(F.col("request_id").alias("download_id"), run[1].alias("symbol"), run[0].alias("kind"),
                         failed.cast("int").alias("failed")).groupBy("download_id", "symbol", "kind") \
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("failed").alias("failures"))
    for name, fresh, schema, keys in (
            ("bars", downloaded_bars(replies), PRICES.replace(", dividends DOUBLE", ""), ["symbol", "date"]),
            ("dividends", downloaded_dividends(replies), DIVIDENDS, ["symbol", "date"]),
            ("downloads", log, DOWNLOADS, ["download_id", "symbol", "kind"])):
        append_rows(unknown_rows(spark, fresh, read_written(spark, f"{store}/{name}", schema), keys, f"new-{name}"),
                    f"{store}/{name}")
    return stored_prices(spark, store)


def run_recorded_download(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Run the recorded downloads again, with their recorded answers, into a store."""
    return run_download(spark, recorded_requests(read_raw(spark, data_dir, "price_replies")), recorded_answer, store,
                        sleep=lambda seconds: None)


def download_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history that the recorded downloads give."""
    return run_recorded_download(spark, data_dir, scratch_path(spark, "downloads"))
