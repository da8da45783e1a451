"""Jobs on stored models: replay them, compare their versions and see what their features are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.text import norm_symbol
from panelcast.operators import datasets, indicators, networks, prices, runs, signals
from panelcast.operators.metrics import pick
from panelcast.operators.model_windows import VALUE_COLUMNS, feature_map
from panelcast.plans.common import feature_table
from panelcast.session import scratch_path
from panelcast.sources.tables import materialize, read_raw, read_written, write_table


def version_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered (name, version) whose run has settings, with these."""
    versions = read_raw(spark, data_dir, "model_versions").groupBy("name", "version") \
        .agg(F.max(F.struct("created_at", "run_id"))["run_id"].alias("run_id"))
    return versions.join(runs.recover_params(read_raw(spark, data_dir, "model_runs")), "run_id")


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = version_settings(spark, data_dir).select(
        "name", "version", "run_id", "symbol", "seq_len", "end_date", "feature_columns", "target_columns")
    return materialize(spark, networks.scorable_models(settings, read_raw(spark, data_dir, "model_weights")), "stored-models")


def _features_of(spark: SparkSession, data_dir: str, models: DataFrame) -> DataFrame:
    """The feature rows of the models' symbols, written once: they are read for the windows and for the outcomes."""
    symbols = models.select("symbol").distinct()
    return materialize(spark, feature_table(spark, data_dir).join(symbols, "symbol", "left_semi"), "model-features")


def _since_training(features: DataFrame, models: DataFrame) -> DataFrame:
    """Models with the first window that ends on or after the last row of their training; without such a row, none."""
    dates = features.select("symbol", "date").join(models.select("name", "version", "symbol", "end_date"), "symbol")
    anchors = dates.filter("date <= end_date").groupBy("name", "version").agg(F.count(F.lit(1)).alias("first_end"))
    return models.join(anchors, ["name", "version"])


def _with_outcomes(scores: DataFrame, features: DataFrame) -> DataFrame:
    actual = features.select("symbol", F.col("date").alias("window_end"), *VALUE_COLUMNS)
    return scores.join(actual, ["symbol", "window_end"]).select(
        *scores.columns, pick(F.col("target"), {c: c for c in VALUE_COLUMNS}).cast("double").alias("actual"))


def stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions of every stored model version for each window since its training ended."""
    models = _models(spark, data_dir)
    features = _features_of(spark, data_dir, models)
    return networks.window_scores(features, _since_training(features, models)).drop("held")


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored versions of each model on the newest holdout, and the best of them."""
    models = _models(spark, data_dir)
    frame = datasets.training_frame(_features_of(spark, data_dir, models), order="drop_first")
    holdout = materialize(spark, datasets.period_split(frame).filter("split = 'test'"), "holdout")
    scores = networks.window_scores(holdout, models.withColumn("first_end", F.lit(1)))
    return networks.compared(_with_outcomes(scores, holdout), models)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the error of each stored model grows when a feature is held at its training average."""
    models = _models(spark, data_dir)
    features = _features_of(spark, data_dir, models)
    scores = networks.window_scores(features, _since_training(features, models), hold_features=True)
    return networks.feature_gains(_with_outcomes(scores, features))


def refit_samples(spark: SparkSession, data_dir: str, statistics_path: str | None = None) -> DataFrame:
    """Scaled samples of all recent rows for refitting every champion, without a holdout.

    The statistics by which each model's columns are scaled replace the table at ``statistics_path``, for scoring later.
    """
    path = statistics_path or scratch_path(spark, "refit-statistics")
    params = runs.recover_params(read_raw(spark, data_dir, "model_runs"))
    champions = runs.resolve(read_raw(spark, data_dir, "model_versions"), read_raw(spark, data_dir, "alias_events"), params, "champion")
    champions = champions.join(params.select("run_id", "target_columns"), "run_id").drop("run_id", "end_date", "resolved_by")
    frame = materialize(spark, datasets.training_frame(_features_of(spark, data_dir, champions), order="drop_first"), "refit-rows")
    write_table(datasets.model_statistics(frame, champions), path)
    return datasets.model_samples(frame, champions, read_written(spark, path))


def training_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows of every registered version, made from the raw rows that had arrived when its run started.

    Each version gets a copy of its symbol's raw rows from before that time, under a symbol of its own, and the usual
    feature job runs over all copies at once.
    """
    known = F.array(*[F.lit(c) for c in VALUE_COLUMNS])
    versions = version_settings(spark, data_dir).join(read_raw(spark, data_dir, "model_runs").select("run_id", "start_time"), "run_id")
    columns = F.concat("feature_columns", "target_columns")
    versions = versions.filter(F.forall(columns, lambda c: F.array_contains(known, c))).select(
        F.upper(F.md5(F.concat_ws("/", "name", "version"))).alias("copy"), "name", "version", F.col("symbol").alias("of"), "start_time",
        "start_date", "end_date", "feature_columns", "target_columns")
    versions = materialize(spark, versions, "snapshot-versions")

    def before(table: str, time: str | None = None) -> DataFrame:
        rows = read_raw(spark, data_dir, table)
        copies = rows.join(versions.select("copy", "of", "start_time"), norm_symbol(rows["symbol"]) == F.col("of"))
        copies = copies.filter(F.col(time) < F.col("start_time")) if time else copies
        return copies.withColumn("symbol", F.col("copy")).select(*rows.columns)

    history = prices.price_history(before("daily_bars", "fetched_at"), before("dividend_events", "fetched_at"), before("tickers"))
    accepted = signals.accepted_signals(signals.classify_replies(before("signal_replies", "requested_at")))
    features = datasets.drop_incomplete(indicators.feature_table(history, signals.latest_signals(accepted)))
    rows = features.select(F.col("symbol").alias("copy"), "date", feature_map().alias("values")).join(versions, "copy")
    values = [F.transform(c, lambda x: F.col("values")[x]).alias(k) for k, c in (("x", "feature_columns"), ("y", "target_columns"))]
    return rows.filter("date between start_date and end_date").select("name", "version", F.col("of").alias("symbol"), "date", *values)
