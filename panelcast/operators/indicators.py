"""Technical indicators, forward-return labels and the daily feature table.

Every window is ``partitionBy("symbol").orderBy("date")`` and counts rows, not
days.  A rolling statistic over n rows is null until its frame holds n
non-null inputs.  One symbol's history is bounded by the trading calendar
(about 250 rows a year), so a per-symbol window partition stays small however
many symbols or raw pulls there are; all windows of one step share a single
shuffle by symbol and a single sort.

The exponential moving averages of MACD are recursive and have no finite
frame, so they run per symbol in a grouped pandas UDF (Arrow batches, one
vectorised ``ewm`` per column); every other indicator stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.schemas import HORIZONS, SIGNAL_COLUMNS
from panelcast.session import ship_package


def by_symbol() -> Window:
    """Each symbol's rows in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def rows(n: int) -> Window:
    """The current row and the n - 1 before it."""
    return by_symbol().rowsBetween(-(n - 1), 0)


def full(value: Column, inputs: Column, n: int) -> Column:
    """``value`` where the n-row frame holds n non-null ``inputs``, else null."""
    return F.when(F.count(inputs).over(rows(n)) == n, value)


def moving_average(c: str, n: int) -> Column:
    return full(F.avg(c).over(rows(n)), F.col(c), n)


def rsi(close: str, n: int) -> Column:
    """Simple-mean RSI: 100 - 100 / (1 + G / L) over n rows of zero-filled deltas.

    L = 0 < G gives 100; G = L = 0 gives null; fewer than n rows give null.
    """
    delta = F.coalesce(F.col(close) - F.lag(close).over(by_symbol()), F.lit(0.0))
    gain = F.avg(F.greatest(delta, F.lit(0.0))).over(rows(n))
    loss = F.avg(F.greatest(-delta, F.lit(0.0))).over(rows(n))
    value = (F.when((loss == 0) & (gain > 0), F.lit(100.0))
             .when(loss > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss)))
    return F.when(F.count(F.lit(1)).over(rows(n)) == n, value)


def true_range(high: str = "high", low: str = "low", close: str = "close") -> Column:
    """Greatest non-null of high - low, |high - previous close|, |low - previous close|."""
    prev = F.lag(close).over(by_symbol())
    return F.greatest(F.col(high) - F.col(low), F.abs(F.col(high) - prev), F.abs(F.col(low) - prev))


def atr(n: int, tr_col: str = "_tr") -> Column:
    """n-row mean of a precomputed true-range column; null unless n non-null ranges."""
    return full(F.avg(tr_col).over(rows(n)), F.col(tr_col), n)


def forward_fill(c: str) -> Column:
    """Carry the last non-null value forward; leading nulls stay."""
    return F.last(c, ignorenulls=True).over(by_symbol().rowsBetween(Window.unboundedPreceding, 0))


def forward_return(close: str, h: int) -> Column:
    """(close h rows later - close) / close; null for the last h rows or a zero close."""
    return F.try_divide(F.lead(close, h).over(by_symbol()) - F.col(close), F.col(close))


def pct_change(c: str) -> Column:
    """value / previous row's value - 1; null if either is null or the previous is 0."""
    prev = F.lag(c).over(by_symbol()).cast("double")
    return F.when(prev != 0, F.col(c).cast("double") / prev - F.lit(1.0))


def daily_indicators(prices: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Date parts, ma20, rsi14 and ATR, then zero dividends and a forward fill of every column; ``kept`` ones stay as they are."""
    base = prices.select(
        "symbol", "date", "open", "high", "low", "close", "volume", "dividends", *kept,
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        true_range().alias("_tr"),
    )
    with_ind = base.select(
        "*",
        moving_average("close", 20).alias("ma20"),
        rsi("close", 14).alias("rsi14"),
        atr(14).alias("ATR"),
    ).drop("_tr").withColumn("dividends", F.coalesce("dividends", F.lit(0.0)))
    carried = ["open", "high", "low", "close", "volume", "dividends", "year", "month", "day", "ma20", "rsi14", "ATR"]
    return with_ind.select("symbol", "date", *[forward_fill(c).alias(c) for c in carried], *kept)


def with_forward_returns(df: DataFrame, close: str = "close") -> DataFrame:
    return df.select("*", *[forward_return(close, h).alias(f"return_{h}") for h in HORIZONS])


def signal_values(signals: DataFrame) -> DataFrame:
    """Signal rows keyed by (symbol, date) with null values read as 0.0."""
    return signals.select("symbol", "date", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SIGNAL_COLUMNS])


def feature_table(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """The daily feature table: indicators, forward returns and that day's signal (not an as-of join).

    ``signals`` has one row per (symbol, date), as ``latest_signals`` gives them.  They are joined to the narrow price rows,
    before the windows: the wide rows are then never shuffled, and later windows by symbol find them in place.
    """
    from panelcast.schemas import FEATURE_COLUMNS

    signalled = prices.join(signal_values(signals), ["symbol", "date"], "left")
    return with_forward_returns(daily_indicators(signalled, SIGNAL_COLUMNS)).select(*FEATURE_COLUMNS)


def forward_returns_only(prices: DataFrame) -> DataFrame:
    """(symbol, date, return_2, return_5, return_14) computed on forward-filled closes.

    The same values as the feature table's labels, without the indicator
    windows or the signal join, for jobs that only need realised returns.
    """
    carried = prices.select("symbol", "date", forward_fill("close").alias("close"))
    return with_forward_returns(carried).drop("close")


# ---------------------------------------------------------------------------
# Extended indicator table


def ema(values: pd.Series, span: int) -> pd.Series:
    """EMA starting at the first non-null value, y = (1 - a) * y_prev + a * x, a = 2 / (span + 1).

    A null input repeats the last average.  The average ages with each null: after g of them the next value x gives
    (w * y_prev + a * x) / (w + a) with w = (1 - a) ** (g + 1).
    """
    return values.ewm(span=span, adjust=False).mean()


def add_macd(pdf: pd.DataFrame) -> pd.DataFrame:
    """Add MACD (EMA12 - EMA26 of close) and its EMA9 signal line for one symbol."""
    pdf = pdf.sort_values("date").reset_index(drop=True)
    close = pdf["close"].astype("float64")
    macd = ema(close, 12) - ema(close, 26)
    return pdf.assign(MACD=macd, MACD_signal=ema(macd, 9))


def with_macd(rows: DataFrame) -> DataFrame:
    """``rows`` (one per symbol and date, with ``close``) and their MACD lines."""
    ship_package(rows.sparkSession)
    schema = rows.schema.simpleString()[len("struct<"):-1]
    return rows.groupBy("symbol").applyInPandas(add_macd, schema + ",MACD:double,MACD_signal:double")


def extended_indicators(bars: DataFrame, more_windows: bool = False) -> DataFrame:
    """The extended indicator table, complete rows only, no forward fill.

    All rolling indicators are JVM window functions; a grouped pandas UDF appends the recursive MACD lines, so the input is
    neither re-read nor joined.  Spark shuffles what a pandas UDF returned before the next window by symbol.  The windowed
    rows therefore pass through it last, unless the caller has ``more_windows`` by symbol: then the bars do, which are
    narrower, and all windows find their rows in place.
    """
    from panelcast.schemas import EXTENDED_COLUMNS

    n = 20
    bars = bars.select("symbol", "date", "open", "high", "low", "close", "volume")
    if more_windows:
        bars = with_macd(bars)
    lo, hi = F.min("close").over(rows(n)), F.max("close").over(rows(n))
    windowed = bars.select("*", true_range().alias("_tr")).select(
        *bars.columns,
        moving_average("close", 5).alias("MA5"),
        moving_average("close", 10).alias("MA10"),
        moving_average("close", 20).alias("MA20"),
        pct_change("close").alias("price_change"),
        pct_change("volume").alias("volume_change"),
        rsi("close", 14).alias("RSI"),
        atr(14).alias("ATR"),
        full(F.stddev_samp("close").over(rows(n)), F.col("close"), n).alias("volatility"),
        full(F.when(hi != lo, (F.col("close") - lo) / (hi - lo)), F.col("close"), n).alias("price_position"),
    )
    whole = windowed if more_windows else with_macd(windowed)
    return whole.withColumn("MACD_histogram", F.col("MACD") - F.col("MACD_signal")).select(*EXTENDED_COLUMNS).na.drop("any")
