"""Monitoring jobs: forecast errors against realised returns, summaries and model windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import indicators, metrics, model_windows, runs
from panelcast.plans.common import feature_table, price_history
from panelcast.functions.text import norm_symbol
from panelcast.session import scratch_path
from panelcast.sources.tables import read_raw, read_table

RUN_METRICS = "run_id STRING, key STRING, step BIGINT, value DOUBLE"


def realised_returns(spark: SparkSession, data_dir: str, symbols: DataFrame | None = None) -> DataFrame:
    """Forward returns per (symbol, date), optionally only for the given symbols.

    A symbol's returns depend on its own rows only, so restricting to the
    symbols that have forecasts is exact; the semi-join is pushed below the
    windows and the pull deduplication, down to the scans.
    """
    history = price_history(spark, data_dir)
    if symbols is not None:
        history = history.join(symbols, "symbol", "left_semi")
    return indicators.forward_returns_only(history)


def scored_forecasts(spark: SparkSession, data_dir: str, returns: DataFrame | None = None) -> DataFrame:
    """Deduplicated logged forecasts with the realised forward return of their target."""
    latest = metrics.latest_forecasts(read_raw(spark, data_dir, "forecasts"))
    if returns is None:
        returns = realised_returns(spark, data_dir, latest.select("symbol").distinct())
    return metrics.with_actuals(latest, returns)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-prediction errors of deployed models against realised forward returns."""
    return metrics.forecast_errors(scored_forecasts(spark, data_dir))


def monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live mean absolute error and direction accuracy per model version and horizon."""
    return metrics.monitor_summary(forecast_errors(spark, data_dir))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared and absolute error and sign agreement per model version and horizon."""
    return metrics.holdout_metrics(scored_forecasts(spark, data_dir))


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute forecast error."""
    return metrics.error_quantiles(forecast_errors(spark, data_dir))


def registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, version) of the registry with the settings of their runs."""
    params = runs.recover_params(read_raw(spark, data_dir, "model_runs"))
    versions = (read_raw(spark, data_dir, "model_versions")
                .groupBy("name", "version").agg(F.max(F.struct("created_at", "run_id"))["run_id"].alias("run_id")))
    return versions.join(params, "run_id").select(
        "name", "version", "symbol", "weight_decay", "target_columns", "start_date", "end_date")


def weighted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model version's horizon-weighted loss on scaled errors, from logged predictions."""
    models = registered_models(spark, data_dir)
    forecast_symbols = metrics.latest_forecasts(read_raw(spark, data_dir, "forecasts")).select("symbol")
    returns = realised_returns(spark, data_dir, forecast_symbols.union(models.select("symbol")).distinct())
    return metrics.weighted_loss(scored_forecasts(spark, data_dir, returns), models, returns)


def deployed_models(spark: SparkSession, data_dir: str, alias: str = "production") -> DataFrame:
    resolved = runs.resolve(read_raw(spark, data_dir, "model_versions"), read_raw(spark, data_dir, "alias_events"),
                            runs.recover_params(read_raw(spark, data_dir, "model_runs")), alias)
    return resolved.filter(F.col("run_id").isNotNull())


def latest_model_window(spark: SparkSession, data_dir: str, alias: str = "production") -> DataFrame:
    """The newest input window of each deployed model, with its own features and length."""
    models = deployed_models(spark, data_dir, alias).select("name", "version", "symbol", "seq_len", "feature_columns")
    features = feature_table(spark, data_dir).join(models.select("symbol").distinct(), "symbol", "left_semi")
    return model_windows.latest_windows(features, models)


def monitor_windows(spark: SparkSession, data_dir: str, alias: str = "production") -> DataFrame:
    """Every window a deployed model is replayed on, from its last training date onwards."""
    models = deployed_models(spark, data_dir, alias).select("name", "version", "symbol", "seq_len", "end_date")
    features = feature_table(spark, data_dir).join(models.select("symbol").distinct(), "symbol", "left_semi")
    return model_windows.replay_windows(features.select("symbol", "date"), models)


def record_monitoring(spark: SparkSession, data_dir: str, metrics_path: str | None = None) -> DataFrame:
    """Append every monitoring run's per-date errors and accuracy summary to the stored run metrics.

    Returns the stored metrics; those recorded before are not appended again.
    """
    path = metrics_path or scratch_path(spark, "monitoring-metrics")
    forecasts = read_raw(spark, data_dir, "forecasts").withColumn("symbol", norm_symbol("symbol"))
    returns = realised_returns(spark, data_dir, forecasts.select("symbol").distinct())
    stored = read_table(spark, path, RUN_METRICS)
    fresh = metrics.monitoring_metrics(forecasts, returns).join(stored, ["run_id", "key", "step"], "left_anti")
    fresh.select(*stored.columns).write.mode("append").parquet(path)
    return read_table(spark, path, RUN_METRICS)


def signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement and correlation of the sentiment signals with the returns that followed."""
    return metrics.signal_accuracy(feature_table(spark, data_dir))


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade each model version's logged forecasts on paper and compare with holding the stock."""
    forecasts = metrics.latest_forecasts(read_raw(spark, data_dir, "forecasts"))
    history = price_history(spark, data_dir).join(forecasts.select("symbol").distinct(), "symbol", "left_semi")
    return metrics.backtest(forecasts, history.select("symbol", "date", indicators.forward_fill("close").alias("close")))
