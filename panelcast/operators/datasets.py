"""Training datasets per symbol: trailing years, chronological splits, windows, scalers.

Splits and windows are row-based and partitioned by symbol (or symbol and
split).  Scaler statistics are aggregated wide, one row per symbol, and only
then unpivoted, so the shuffle carries one small row per symbol instead of
one row per (symbol, date, column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.model_windows import feature_map
from panelcast.schemas import ALL_MODEL_FEATURES, BASE_FEATURES, TARGETS

SCALED_COLUMNS = ALL_MODEL_FEATURES + TARGETS


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, even one a model does not use."""
    return df.na.drop("any")


def trailing_years(df: DataFrame, years: int = 2) -> DataFrame:
    """Keep rows dated on or after the symbol's newest date minus ``years`` calendar years.

    29 February maps to 28 February (``add_months`` clamps to the month end).
    """
    newest = F.max("date").over(Window.partitionBy("symbol"))
    return (df.withColumn("_newest", newest)
            .filter(F.col("date") >= F.add_months(F.col("_newest"), -12 * years))
            .drop("_newest"))


def training_frame(features: DataFrame, years: int = 2, order: str = "cut_first") -> DataFrame:
    """Trailing years with incomplete rows dropped, in either order.

    ``cut_first`` (candidate search) cuts then drops; ``drop_first``
    (retraining and refit) drops then cuts, so the two differ when the newest
    rows are incomplete.
    """
    if order == "cut_first":
        return drop_incomplete(trailing_years(features, years))
    if order == "drop_first":
        return trailing_years(drop_incomplete(features), years)
    raise ValueError(f"order must be 'cut_first' or 'drop_first', not {order!r}")


def ratio_split(df: DataFrame, f: float = 0.2, by_train_share: bool = False) -> DataFrame:
    """Chronological split: the first int(N - N * f) rows of each symbol are train.

    With ``by_train_share`` they are the first int(N * (1 - f)), which rounding can make one row fewer or more.
    A fraction outside [0, 1] falls back to 0.2.
    """
    if not isinstance(f, (int, float)) or not 0 <= f <= 1:
        f = 0.2
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    rn = F.row_number().over(Window.partitionBy("symbol").orderBy("date"))
    total = n.cast("double")
    cut = (total * F.lit(1 - float(f)) if by_train_share else total - total * F.lit(float(f))).cast("long")
    return df.withColumn("split", F.when(rn <= cut, "train").otherwise("test"))


def period_split(df: DataFrame, test_size: int = 14, context: int = 60) -> DataFrame:
    """The last ``test_size + context`` rows of each symbol are test, earlier rows train.

    A non-integer ``test_size`` falls back to 14.
    """
    if not isinstance(test_size, int) or isinstance(test_size, bool):
        test_size = 14
    rn_desc = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc()))
    return df.withColumn("split", F.when(rn_desc <= test_size + context, "test").otherwise("train"))


def feature_row(columns: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def sequence_windows(df: DataFrame, seq_len: int = 30, features: list[str] | None = None,
                     targets: list[str] | None = None, keys: tuple[str, ...] = ("symbol", "split")) -> DataFrame:
    """Every run of ``seq_len`` consecutive rows per key, dated by its last row.

    ``x`` holds the rows in order (each an array of feature values), ``y`` the
    last row's targets.  A group of N rows gives max(N - seq_len + 1, 0) samples.
    """
    features = features or BASE_FEATURES
    targets = targets or TARGETS
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-(seq_len - 1), 0)
    return (df.select(*keys, "date",
                      F.collect_list(feature_row(features)).over(w).alias("x"),
                      feature_row(targets).alias("y"))
            .filter(F.size("x") == seq_len))


def scaler_stats_wide(train: DataFrame, columns: list[str]) -> DataFrame:
    """One row per symbol: mean and population deviation (1 when 0) of every column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    wide = train.groupBy("symbol").agg(*aggs)
    return wide.select("symbol", *[F.col(f"{c}__mean") for c in columns],
                       *[F.when(F.col(f"{c}__std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__std")).alias(f"{c}__scale")
                         for c in columns])


def long_stats(wide: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot wide statistics to (symbol, name, mean, scale)."""
    entries = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"{c}__mean").alias("mean"),
                                 F.col(f"{c}__scale").alias("scale")) for c in columns])
    return wide.select("symbol", F.inline(entries))


def fit_scalers(split_rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per-symbol standardisation statistics over the 'train' rows only."""
    columns = columns or SCALED_COLUMNS
    wide = scaler_stats_wide(split_rows.filter(F.col("split") == "train"), columns)
    return long_stats(wide, columns)


def with_train_stats(split_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with its symbol's training mean and scale of every column, as window aggregates.

    The rows are already partitioned by symbol by the windows that built them,
    so unordered per-symbol windows add the statistics in the same pass: no
    second computation of the rows and no join.  Rows of symbols without
    training rows are dropped.
    """
    w = Window.partitionBy("symbol")
    train = F.col("split") == "train"
    stats = [F.count(F.when(train, 1)).over(w).alias("_train_rows")]
    for c in columns:
        x = F.when(train, F.col(c).cast("double"))
        std = F.stddev_pop(x).over(w)
        stats += [F.avg(x).over(w).alias(f"{c}__mean"),
                  F.when(std == 0, F.lit(1.0)).otherwise(std).alias(f"{c}__scale")]
    return split_rows.select("*", *stats).filter(F.col("_train_rows") > 0).drop("_train_rows")


def scale_long(split_rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(x - mean) / scale for every row (train and test) and column, in long form."""
    columns = columns or SCALED_COLUMNS
    joined = with_train_stats(split_rows, columns)
    entries = F.array(*[F.struct(F.lit(c).alias("name"),
                                 ((F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__scale")).alias("value"))
                        for c in columns])
    return joined.select("symbol", "date", "split", F.inline(entries)).select(
        "symbol", "date", "name", "split", "value")


def invert_long(scaled: DataFrame, stats: DataFrame) -> DataFrame:
    """z * scale + mean with the statistics of the same symbol and column.

    The statistics are gathered to one small row per symbol and looked up by hash, so the long rows, which are many times
    the feature rows, stay where scaling left them and are neither shuffled nor sorted.
    """
    of_symbol = stats.groupBy("symbol").agg(F.collect_list(F.struct("name", "mean", "scale")).alias("stats"))
    same = F.filter("stats", lambda s: s["name"] == F.col("name"))
    matched = scaled.join(of_symbol.hint("shuffle_hash"), "symbol").select("symbol", "date", "name", "value", F.explode(same).alias("s"))
    return matched.select("symbol", "date", "name", (F.col("value") * F.col("s.scale") + F.col("s.mean")).alias("value"))


def split_profile(split_rows: DataFrame, targets: list[str] | None = None) -> DataFrame:
    """Per (symbol, split, target): first and last date, period label, size, mean and population deviation."""
    targets = targets or TARGETS
    aggs = [F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n")]
    for t in targets:
        aggs += [F.avg(t).alias(f"{t}__mean"), F.stddev_pop(t).alias(f"{t}__std")]
    wide = split_rows.groupBy("symbol", "split").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"{t}__mean").alias("mean"),
                                 F.col(f"{t}__std").alias("std")) for t in targets])
    period = F.concat_ws("_", F.date_format("first_date", "yyyyMMdd"), F.date_format("last_date", "yyyyMMdd"))
    return wide.select("symbol", "split", "first_date", "last_date", period.alias("period"),
                       F.col("n").cast("bigint").alias("n"), F.inline(entries)).select(
        "symbol", "split", "target", "first_date", "last_date", "period", "n", "mean", "std")


def next_step_windows(df: DataFrame, seq_len: int = 30, offset: int = 2,
                      features: list[str] | None = None) -> DataFrame:
    """Windows of ``seq_len`` rows labelled with the close ``offset`` rows after the window's last row."""
    features = features or [c for c in df.columns if c not in ("symbol", "date")]
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    w = by_symbol.rowsBetween(-(seq_len - 1), 0)
    return (df.select("symbol", "date",
                      F.collect_list(feature_row(features)).over(w).alias("x"),
                      F.lead("close", offset).over(by_symbol).cast("double").alias("y"),
                      F.lead("date", offset).over(by_symbol).alias("_label_date"))
            .filter((F.size("x") == seq_len) & F.col("_label_date").isNotNull())
            .drop("_label_date"))


def feature_coverage(features: DataFrame, years: int = 2, holdout_rows: int = 74, seq_len: int = 60) -> DataFrame:
    """Per symbol: feature rows, complete rows, the trailing training frame and whether it can train.

    ``trainable`` says the trailing frame has more rows than the holdout plus
    one window, so a period split leaves at least one training window.
    """
    complete = F.lit(True)
    for c in features.columns:
        complete = complete & F.col(c).isNotNull()
    flagged = features.select("symbol", "date", complete.alias("complete"))
    newest = F.max("date").over(Window.partitionBy("symbol"))
    framed = flagged.withColumn("in_frame", F.col("complete") & (F.col("date") >= F.add_months(newest, -12 * years)))
    return framed.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("complete"), 1)).cast("bigint").alias("complete_rows"),
        F.min(F.when(F.col("complete"), F.col("date"))).alias("first_complete"),
        F.max(F.when(F.col("complete"), F.col("date"))).alias("last_complete"),
        F.count(F.when(F.col("in_frame"), 1)).cast("bigint").alias("frame_rows"),
    ).withColumn("trainable", F.col("frame_rows") >= holdout_rows + seq_len)


def next_close_samples(df: DataFrame, features: list[str], seq_len: int = 30, val_ratio: float = 0.2) -> DataFrame:
    """Scaled windows for a model of the next close, by symbol and split.

    The last row of a symbol is set aside; of the N others the first int(N * (1 - val_ratio)) are ``train``, the rest
    ``val``.  Features are standardised with the training rows.  A window's rows and the row after it are of one split.
    ``y`` is the unscaled close two rows after the window, whichever split that row is in.
    """
    by_symbol, whole = Window.partitionBy("symbol").orderBy("date"), Window.partitionBy("symbol")
    rn, n = F.row_number().over(by_symbol), F.count(F.lit(1)).over(whole) - 1
    cut = (n.cast("double") * F.lit(1 - val_ratio)).cast("long")
    rows = df.withColumn("split", F.when(rn <= cut, "train").when(rn <= n, "val")) \
        .withColumn("y", F.lead("close", 2).over(by_symbol).cast("double"))
    scaled = F.array(*[(F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__scale") for c in features])
    rows = with_train_stats(rows, list(dict.fromkeys(features))).filter("split is not null") \
        .select("symbol", "split", "date", scaled.alias("row"), "y")
    of_split = Window.partitionBy("symbol", "split").orderBy("date")
    return rows.select("symbol", "split", "date", F.collect_list("row").over(of_split.rowsBetween(-(seq_len - 1), 0)).alias("x"), "y",
                       F.lead("date").over(of_split).alias("next")) \
        .filter((F.size("x") == seq_len) & F.col("next").isNotNull()).drop("next")


def model_statistics(frame: DataFrame, models: DataFrame) -> DataFrame:
    """Mean and scale (population deviation, 1 where 0) of each model's own feature and target columns over its symbol's rows."""
    columns = F.explode(F.array_distinct(F.concat("feature_columns", "target_columns")))
    values = frame.select("symbol", feature_map().alias("values")).join(
        models.select("name", "version", "symbol", columns.alias("column")), "symbol")
    stats = values.groupBy("name", "version", "column").agg(F.avg(F.col("values")[F.col("column")]).alias("mean"),
                                                            F.stddev_pop(F.col("values")[F.col("column")]).alias("scale"))
    return stats.withColumn("scale", F.when(F.col("scale") == 0, 1.0).otherwise(F.col("scale")))


def model_samples(frame: DataFrame, models: DataFrame, stats: DataFrame) -> DataFrame:
    """Every window of a model's length over its symbol's rows, with its own columns, standardised by ``stats``.

    ``models``: (name, version, symbol, seq_len, feature_columns, target_columns).  ``y`` holds the last row's targets.  The
    rows of one symbol's training frame, at most a few hundred, are gathered for each model.
    """
    scales = stats.groupBy("name", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("column", F.struct("mean", "scale")))).alias("stats"))

    def scaled(columns: str) -> Column:
        return F.transform(columns, lambda c: (F.col("values")[c] - F.col("stats")[c]["mean"]) / F.col("stats")[c]["scale"])

    rows = frame.select("symbol", "date", feature_map().alias("values")).join(models.join(scales, ["name", "version"]), "symbol")
    rows = rows.select("name", "version", "symbol", "seq_len", F.struct("date", scaled("feature_columns").alias("x"),
                                                                        scaled("target_columns").alias("y")).alias("row"))
    held = rows.groupBy("name", "version", "symbol", "seq_len").agg(F.array_sort(F.collect_list("row")).alias("rows")) \
        .filter("seq_len > 0 and size(rows) >= seq_len")
    windows = F.transform(F.sequence("seq_len", F.size("rows")), lambda end: F.struct(
        F.get("rows", end - 1)["date"].alias("date"),
        F.transform(F.slice("rows", end - F.col("seq_len") + 1, F.col("seq_len")), lambda r: r["x"]).alias("x"),
        F.get("rows", end - 1)["y"].alias("y")))
    return held.select("name", "version", "symbol", F.inline(windows))
