"""Price history from raw vendor pulls.

Vendor pulls overlap: the same (symbol, date) arrives in many pulls, sometimes
revised.  The first delivery wins, so a later pull never rewrites history.
Every dedup here is a grouped ``min`` over a struct whose leading fields are the
ordering keys.  That aggregates partially on the map side before the shuffle,
which is what keeps a heavily re-polled symbol from flooding one reducer: the
shuffle key is (symbol, date), never the symbol alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import local_date, utc_date, weekday_count
from panelcast.functions.text import norm_symbol

BAR_VALUES = ["Open", "High", "Low", "Close", "Volume"]
PRICE_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "dividends"]


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Vendor rows with a clean symbol, the bar's calendar date and the UTC fetch day."""
    return raw.select(
        norm_symbol("symbol").alias("symbol"),
        F.to_date("Date").alias("date"),
        *BAR_VALUES,
        "pull_id",
        "fetched_at",
        utc_date("fetched_at").alias("fetch_day"),
    )


def closed_bars(raw: DataFrame) -> DataFrame:
    """Drop unfinished bars: a bar counts only if dated before the UTC day it was fetched."""
    return normalize_bars(raw).filter(F.col("date") < F.col("fetch_day"))


def first_delivery(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the earliest pull by (fetched_at, pull_id).

    Differing rows of that pull are broken by the least (Close, Open, High,
    Low, Volume), nulls first.  Values are copied as delivered.
    """
    return dated_delivery(bars).drop("load_date")


def dated_delivery(bars: DataFrame) -> DataFrame:
    """:func:`first_delivery` with the UTC date on which each bar was fetched."""
    winner = F.min(F.struct("fetched_at", "pull_id", "Close", "Open", "High", "Low", "Volume")).alias("w")
    return bars.groupBy("symbol", "date").agg(winner).select(
        "symbol",
        "date",
        F.col("w.Open").alias("open"),
        F.col("w.High").alias("high"),
        F.col("w.Low").alias("low"),
        F.col("w.Close").alias("close"),
        F.col("w.Volume").alias("volume"),
        utc_date("w.fetched_at").alias("load_date"),
    )


def first_ticker_rows(tickers: DataFrame) -> DataFrame:
    """One row per normalised symbol: its first tickers row by (history_start, exchange_tz)."""
    first = F.min(F.struct("history_start", "exchange_tz", "delisted_on")).alias("t")
    return tickers.groupBy(norm_symbol("symbol").alias("symbol")).agg(first).select(
        "symbol", "t.history_start", "t.exchange_tz", "t.delisted_on")


def daily_dividends(events: DataFrame, tickers: DataFrame) -> DataFrame:
    """Dividend per symbol and local exchange date from repeated full-history pulls.

    The date is the instant's calendar date in the symbol's exchange zone.
    Symbols without a tickers row and dates before ``history_start`` drop out.
    The earliest pull wins (fetched_at, pull_id, then the least value with
    nulls last); nulls and zeros are kept as delivered.
    """
    zones = first_ticker_rows(tickers).select("symbol", "exchange_tz", "history_start")
    dated = (events.select(norm_symbol("symbol").alias("symbol"), "Date", "Dividends", "pull_id", "fetched_at")
             .join(zones, "symbol")
             .withColumn("date", local_date("Date", "exchange_tz"))
             .filter(F.col("date") >= F.col("history_start")))
    winner = F.min(F.struct("fetched_at", "pull_id", F.col("Dividends").isNull().alias("missing"),
                            "Dividends")).alias("w")
    return dated.groupBy("symbol", "date").agg(winner).select(
        "symbol", "date", F.col("w.Dividends").alias("dividends"))


def attach_dividends(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Left join on the exact (symbol, date); a dividend on a day without a bar is lost."""
    return bars.join(dividends, ["symbol", "date"], "left").select(*PRICE_COLUMNS)


def price_history(raw_bars: DataFrame, dividend_events: DataFrame, tickers: DataFrame) -> DataFrame:
    """Daily price history: closed bars, first delivery wins, that date's dividend attached."""
    return attach_dividends(first_delivery(closed_bars(raw_bars)), daily_dividends(dividend_events, tickers))


def merge_price_batch(stored: DataFrame, batch_raw: DataFrame, dividends: DataFrame) -> DataFrame:
    """Merge a new batch of vendor pulls into a stored history.

    Stored rows are kept unchanged; the batch only adds (symbol, date) keys
    that are not stored yet, chosen by the same first-delivery rules.  An
    empty batch returns the stored rows.
    """
    fresh = first_delivery(closed_bars(batch_raw)).join(stored.select("symbol", "date"), ["symbol", "date"],
                                                        "left_anti")
    return stored.select(*PRICE_COLUMNS).unionByName(attach_dividends(fresh, dividends))


def bar_quality(raw_bars: DataFrame) -> DataFrame:
    """Per-symbol quality report on raw pulls: repeats, revisions, unfinished bars, nulls, gaps."""
    rows = normalize_bars(raw_bars).withColumn("closed", F.col("date") < F.col("fetch_day"))
    values = F.struct(*BAR_VALUES)
    closed_values = F.when(F.col("closed"), values)
    per_date = rows.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(F.when(~F.col("closed"), 1).otherwise(0)).alias("unfinished_rows"),
        F.sum(F.when(F.col("closed"), 1).otherwise(0)).alias("closed_rows"),
        F.sum(F.when(F.col("Close").isNull(), 1).otherwise(0)).alias("null_close_rows"),
        F.min(closed_values).alias("lo"),
        F.max(closed_values).alias("hi"),
    )
    is_closed = F.col("closed_rows") > 0
    per_symbol = per_date.groupBy("symbol").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("unfinished_rows").alias("unfinished_rows"),
        F.count(F.when(is_closed, 1)).alias("closed_dates"),
        F.sum("closed_rows").alias("closed_rows"),
        F.count(F.when(is_closed & ~F.col("lo").eqNullSafe(F.col("hi")), 1)).alias("revised_dates"),
        F.sum("null_close_rows").alias("null_close_rows"),
        F.min(F.when(is_closed, F.col("date"))).alias("first_date"),
        F.max(F.when(is_closed, F.col("date"))).alias("last_date"),
        F.count(F.when(is_closed & (F.weekday("date") < 5), 1)).alias("closed_weekdays"),
    )
    pulls = rows.select("symbol", "pull_id").distinct().groupBy("symbol").agg(F.count(F.lit(1)).alias("pulls"))
    return per_symbol.join(pulls, "symbol").select(
        "symbol",
        F.col("pulls").cast("bigint"),
        F.col("raw_rows").cast("bigint"),
        F.col("unfinished_rows").cast("bigint"),
        F.col("closed_dates").cast("bigint"),
        (F.col("closed_rows") - F.col("closed_dates")).cast("bigint").alias("repeated_rows"),
        F.col("revised_dates").cast("bigint"),
        F.col("null_close_rows").cast("bigint"),
        "first_date",
        "last_date",
        (weekday_count("first_date", "last_date") - F.col("closed_weekdays")).cast("bigint").alias(
            "missing_weekdays"),
    )


def listed_symbols(tickers: DataFrame, as_of: Column) -> DataFrame:
    """Symbols with a row not delisted by ``as_of``, each with the earliest ``history_start`` of all its rows."""
    live = F.col("delisted_on").isNull() | (F.col("delisted_on") > as_of)
    return (tickers.groupBy(norm_symbol("symbol").alias("symbol"))
            .agg(F.min("history_start").alias("history_start"), F.bool_or(live).alias("live"))
            .filter("live").drop("live"))


def dividend_requests(tickers: DataFrame, as_of: Column) -> DataFrame:
    """Full dividend history of every listed symbol, so that dividends published late are fetched too."""
    return (listed_symbols(tickers, as_of)
            .select("symbol", F.col("history_start").alias("start_date"), F.date_sub(as_of, 1).alias("end_date"))
            .filter(F.col("start_date") <= F.col("end_date")))


def fetch_requests(prices: DataFrame, tickers: DataFrame, as_of: Column) -> DataFrame:
    """Next incremental download per listed symbol: the day after its last stored bar to ``as_of - 1``.

    Symbols with no stored bar start at their earliest ``history_start``;
    a symbol already current gets no row, so a same-day rerun requests nothing.
    """
    listed = listed_symbols(tickers, as_of)
    stored = prices.groupBy("symbol").agg(F.max("date").alias("last_date"))
    return (listed.join(stored, "symbol", "left")
            .select("symbol",
                    F.coalesce(F.date_add("last_date", 1), F.col("history_start")).alias("start_date"),
                    F.date_sub(as_of, 1).alias("end_date"),
                    F.lit("1d").alias("interval"))
            .filter(F.col("start_date") <= F.col("end_date")))


def latest_rows(df: DataFrame, n: int, key: str = "symbol", order: str = "date") -> DataFrame:
    """The ``n`` newest rows per key with ``rn`` 1 for the newest (a per-key top-n)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)


def next_close_labels(prices: DataFrame) -> DataFrame:
    """Label each bar with the next stored bar's close; each symbol's last bar is dropped."""
    w = Window.partitionBy("symbol").orderBy("date")
    return (prices.select("symbol", "date", "close",
                          F.lead("close").over(w).alias("label"),
                          F.lead("date").over(w).alias("next_date"))
            .filter(F.col("next_date").isNotNull())
            .drop("next_date"))
