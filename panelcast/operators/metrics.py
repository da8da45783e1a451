"""Forecast accuracy: per-prediction errors, live summaries, holdout metrics, weighted loss.

Logged forecasts are deduplicated per (name, version, date, target) with a
grouped ``max`` over (scored_at, run_id), then joined to the realised forward
returns on (symbol, date).  All summaries are grouped aggregates with partial
aggregation, keyed by model version and horizon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.text import norm_symbol
from panelcast.schemas import TARGETS


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per (name, version, date, target): latest scored_at, then greatest run_id.

    Rows whose winning prediction is null or NaN are dropped afterwards.
    """
    last = F.max(F.struct("scored_at", "run_id", "predicted", norm_symbol("symbol").alias("symbol"))).alias("f")
    return (forecasts.groupBy("name", "version", "date", "target").agg(last)
            .select("name", "version", F.col("f.symbol").alias("symbol"), "date", "target",
                    F.col("f.predicted").alias("predicted"))
            .filter(F.col("predicted").isNotNull() & ~F.isnan("predicted")))


def pick(key: Column, columns: dict[str, str]) -> Column:
    """The column mapped from the value of ``key`` (null for an unknown key)."""
    out = None
    for value, column in columns.items():
        out = F.when(key == value, F.col(column)) if out is None else out.when(key == value, F.col(column))
    return out


def target_value(target: Column) -> Column:
    """The value of the target column whose name is in ``target``."""
    return pick(target, {t: t for t in TARGETS})


def with_actuals(forecasts: DataFrame, returns: DataFrame) -> DataFrame:
    """Attach the realised forward return named by ``target``; unknown outcomes give null."""
    joined = forecasts.join(returns, ["symbol", "date"], "left")
    return joined.select("name", "version", "symbol", "date", "target", "predicted",
                         target_value(F.col("target")).alias("actual"))


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Per-prediction error, relative error and direction hit; null or zero actuals are left out."""
    err = F.abs(F.col("predicted") - F.col("actual"))
    return scored.filter(F.col("actual").isNotNull() & (F.col("actual") != 0)).select(
        "name", "version", "symbol", "date", "target", "predicted", "actual",
        err.alias("error"), (err / F.abs("actual")).alias("error_pct"),
        F.when(F.col("predicted") * F.col("actual") > 0, 1.0).otherwise(0.0).alias("direction_correct"))


def monitoring_metrics(forecasts: DataFrame, returns: DataFrame) -> DataFrame:
    """Stepped metrics of each monitoring run: five per scored date (``step``: its midnight in epoch seconds) and two
    summaries per target at step 0.  Repeated rows of a run's date and target count once."""
    actual = forecasts.filter(F.col("predicted").isNotNull() & ~F.isnan("predicted")) \
        .dropDuplicates(["run_id", "date", "target"]).join(returns, ["symbol", "date"]) \
        .withColumn("actual", target_value(F.col("target"))).filter("actual is not null and actual != 0")
    error = F.abs(F.col("predicted") - F.col("actual"))
    scored = actual.select("run_id", "target", (F.unix_date("date").cast("long") * 86400).alias("step"), "actual",
                           "predicted", error.alias("error"), (error / F.abs("actual")).alias("error_pct"),
                           F.when(F.col("predicted") * F.col("actual") > 0, 1.0).otherwise(0.0).alias("direction_correct"))

    def rows(frame: DataFrame, names: list[str]) -> DataFrame:
        return frame.select("run_id", "step", F.explode(F.array(*[
            F.struct(F.concat_ws("_", F.lit(name), "target").alias("key"), F.col(name).alias("value"))
            for name in names])).alias("m")).select("run_id", "m.key", "step", "m.value")

    summary = scored.groupBy("run_id", "target").agg(F.avg("error").alias("mae"), F.avg("direction_correct").alias(
        "direction_accuracy")).withColumn("step", F.lit(0).cast("long"))
    return rows(scored, ["actual", "predicted", "error", "error_pct", "direction_correct"]) \
        .unionByName(rows(summary, ["mae", "direction_accuracy"]))


def monitor_summary(errors: DataFrame) -> DataFrame:
    return errors.groupBy("name", "version", "target").agg(
        F.avg("error").alias("mae"), F.avg("direction_correct").alias("direction_accuracy"),
        F.count(F.lit(1)).cast("bigint").alias("n"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """MSE, RMSE, MAE and sign agreement per (name, version, target); zero actuals count."""
    diff = F.col("predicted") - F.col("actual")
    same_sign = F.when((F.col("predicted") > 0) == (F.col("actual") > 0), 1.0).otherwise(0.0)
    return (scored.filter(F.col("actual").isNotNull())
            .groupBy("name", "version", "target")
            .agg(F.avg(diff * diff).alias("mse"), F.avg(F.abs(diff)).alias("mae"),
                 F.avg(same_sign).alias("direction_acc"), F.count(F.lit(1)).cast("bigint").alias("n"))
            .select("name", "version", "target", "mse", F.sqrt("mse").alias("rmse"), "mae", "direction_acc", "n"))


def error_quantiles(errors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of absolute error (rank error at most n / accuracy)."""
    q = F.percentile_approx("error", [0.5, 0.9, 0.99], accuracy)
    return (errors.groupBy("name", "version", "target")
            .agg(q.alias("q"), F.count(F.lit(1)).cast("bigint").alias("n"))
            .select("name", "version", "target", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "n"))


def horizon_weight(index: Column, k: Column, decay: Column) -> Column:
    """Weight of target ``index`` (from 0) of k: d(1 - d)^i, the last taking the remainder."""
    return F.when(index == k - 1, F.pow(1 - decay, k - 1)).otherwise(decay * F.pow(1 - decay, index))


def weighted_loss(scored: DataFrame, models: DataFrame, features: DataFrame) -> DataFrame:
    """Horizon-weighted loss on scaled errors per model version, from logged predictions.

    ``models`` holds (name, version, symbol, weight_decay, target_columns,
    start_date, end_date).  Each target's scale is its population deviation
    over the model's training period (rows with every target known), 1 when
    zero or undefined.  Only dates with a known outcome for every target count.
    """
    k = F.size("target_columns")
    all_known = F.forall("target_columns", lambda t: target_value(t).isNotNull())
    train = (features.join(models, "symbol")
             .filter((F.col("date") >= F.col("start_date")) & (F.col("date") <= F.col("end_date")) & all_known))
    stds = train.groupBy("name", "version").agg(*[F.stddev_pop(t).alias(f"{t}__std") for t in TARGETS])
    rows = (scored.filter(F.col("actual").isNotNull())
            .join(models.select("name", "version", "weight_decay", "target_columns"), ["name", "version"])
            .join(stds, ["name", "version"], "left")
            .withColumn("i", F.array_position("target_columns", F.col("target")).cast("int") - 1)
            .filter(F.col("i") >= 0))
    std = pick(F.col("target"), {t: f"{t}__std" for t in TARGETS})
    scale = F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std)
    term = horizon_weight(F.col("i"), k, F.col("weight_decay")) * F.pow((F.col("predicted") - F.col("actual")) / scale, 2)
    per_date = (rows.groupBy("name", "version", "date")
                .agg(F.sum(term).alias("loss"), F.count(F.lit(1)).alias("m"), F.first(k).alias("k")))
    complete = per_date.filter(F.col("m") == F.col("k"))
    return complete.groupBy("name", "version").agg(
        F.avg("loss").alias("val_loss"), (F.avg("loss") / F.first("k")).alias("train_loss"),
        F.count(F.lit(1)).cast("bigint").alias("n_dates"))


def signal_accuracy(features: DataFrame) -> DataFrame:
    """Do signals foretell returns?  Per symbol and target, over the rows of the feature table that have both.

    ``n_called`` counts rows where neither is zero, ``hit_rate`` is the share of these with equal signs; ``correlation`` is
    null where the signal or the return never changes.
    """
    both = features.select("symbol", F.inline(F.array(*[F.struct(
        F.lit(t).alias("target"), F.col(f"{t}_signal").alias("signal"), F.col(t).alias("actual")) for t in TARGETS]))) \
        .filter("signal is not null and actual is not null")
    called = F.col("signal") * F.signum("actual") != 0
    varies = (F.min("signal") < F.max("signal")) & (F.min("actual") < F.max("actual"))
    return both.groupBy("symbol", "target").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(called, 1)).alias("n_called"),
        F.avg(F.when(called, (F.signum("signal") == F.signum("actual")).cast("double"))).alias("hit_rate"),
        F.when(varies, F.try_divide(F.covar_pop("signal", "actual"), F.stddev_pop("signal") * F.stddev_pop("actual"))).alias("correlation"))


def backtest(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Growth of trading each version's forecasts, in the stock when it expects a gain, against holding the stock.

    ``forecasts``: as from :func:`latest_forecasts`; ``closes``: (symbol, date, close).  Dates without a close, with a zero one
    or without a later row are left out.  There are no costs.
    """
    following = F.lead("close").over(Window.partitionBy("symbol").orderBy("date"))
    returns = closes.select("symbol", "date", F.try_divide(following, F.col("close")).alias("growth")).filter("growth is not null")
    rows = forecasts.join(returns, ["symbol", "date"]).withColumn("position", (F.col("predicted") > 0).cast("int"))
    so_far = Window.partitionBy("name", "version", "target").orderBy("date")
    traded = F.when(F.col("position") == 1, F.col("growth")).otherwise(1.0)
    grown = rows.withColumn("equity", F.product(traded).over(so_far)).withColumn("hold", F.product("growth").over(so_far))
    peak = F.greatest(F.max("equity").over(so_far), F.lit(1.0))
    return grown.select("name", "version", "target", "date", "position", (F.col("growth") - 1).alias("next_return"), "equity", "hold",
                        (1 - F.col("equity") / peak).alias("drawdown"))
