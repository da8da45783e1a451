"""Feature jobs: the daily feature table, its splits, windows and scalers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.operators import datasets, indicators
from panelcast.operators.signals import latest_signals
from panelcast.plans.common import feature_table, price_history
from panelcast.plans.prices import run_ingest_prices
from panelcast.plans.signals import run_ingest_signal_replies
from panelcast.schemas import BASE_FEATURES, EXTENDED_COLUMNS, SIGNALS, TARGETS
from panelcast.session import scratch_path
from panelcast.sources.tables import read_table, read_written, write_table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily features per symbol, with a sidecar of column types, and return the stored table.

    The features are date parts, ma20, rsi14, ATR, forward returns and the day's signal.
    """
    path = scratch_path(spark, "features")
    run_build_features(spark, data_dir, path)
    return read_written(spark, path)


def run_build_features(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Replace the stored feature table (atomically, with a column-type sidecar)."""
    return write_table(feature_table(spark, data_dir), out_path)


def features_from_stored(spark: SparkSession, prices_path: str, signals_path: str) -> DataFrame:
    """The daily features of a stored price table and a stored signal table; raw pulls and replies are not read."""
    signals = read_table(spark, signals_path, SIGNALS)
    return indicators.feature_table(read_written(spark, prices_path), latest_signals(signals))


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the prices and the accepted signals, then build the daily features from the stored tables."""
    prices, signals = scratch_path(spark, "prices"), scratch_path(spark, "signals")
    run_ingest_prices(spark, data_dir, prices)
    run_ingest_signal_replies(spark, data_dir, signals, scratch_path(spark, "rejected-replies"))
    return features_from_stored(spark, prices, signals)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest feature row of every symbol."""
    from panelcast.schemas import FEATURE_COLUMNS

    # The row without a next one: the rows are already in date order and need no second sort.
    return (feature_table(spark, data_dir)
            .withColumn("_next", F.lead(F.lit(1)).over(Window.partitionBy("symbol").orderBy("date")))
            .filter("_next is null").select(*FEATURE_COLUMNS))


def build_extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wider indicator table (MA5/10/20, changes, RSI, ATR, MACD, volatility, position), complete rows."""
    return indicators.extended_indicators(price_history(spark, data_dir))


def training_frame(spark: SparkSession, data_dir: str, years: int = 2, order: str = "cut_first") -> DataFrame:
    """Trailing years of complete feature rows per symbol."""
    return datasets.training_frame(feature_table(spark, data_dir), years, order)


def ratio_split(spark: SparkSession, data_dir: str, f: float = 0.2) -> DataFrame:
    """Chronological train/test split of each symbol's complete feature rows by a test fraction."""
    complete = datasets.drop_incomplete(feature_table(spark, data_dir))
    return datasets.ratio_split(complete, f).select("symbol", "date", "split")


def full_history_split(spark: SparkSession, data_dir: str, f: float = 0.2) -> DataFrame:
    """Chronological train/test split of all feature rows of each symbol, incomplete ones too, by the train share."""
    return datasets.ratio_split(feature_table(spark, data_dir), f, by_train_share=True).select("symbol", "date", "split")


def split_rows(spark: SparkSession, data_dir: str, test_size: int = 14, context: int = 60, years: int = 2,
               order: str = "cut_first") -> DataFrame:
    """Training-frame rows with their period split."""
    return datasets.period_split(training_frame(spark, data_dir, years, order), test_size, context)


def period_split(spark: SparkSession, data_dir: str, test_size: int = 14, context: int = 60, years: int = 2,
                 order: str = "cut_first") -> DataFrame:
    """Chronological split: the last test_size + context rows of each symbol form the holdout."""
    return split_rows(spark, data_dir, test_size, context, years, order).select("symbol", "date", "split")


def sequence_windows(spark: SparkSession, data_dir: str, seq_len: int = 30, features: list[str] | None = None,
                     targets: list[str] | None = None, **split_args) -> DataFrame:
    """Sliding-window samples per (symbol, split), unscaled."""
    rows = split_rows(spark, data_dir, **split_args)
    return datasets.sequence_windows(rows, seq_len, features or BASE_FEATURES, targets or TARGETS)


def fit_scalers(spark: SparkSession, data_dir: str, columns: list[str] | None = None, **split_args) -> DataFrame:
    """Per-symbol mean and population deviation of features and targets, on train rows only."""
    return datasets.fit_scalers(split_rows(spark, data_dir, **split_args), columns)


def scale_features(spark: SparkSession, data_dir: str, columns: list[str] | None = None, **split_args) -> DataFrame:
    """Every feature and target value standardised with its symbol's training statistics (long form)."""
    return datasets.scale_long(split_rows(spark, data_dir, **split_args), columns)


def invert_scaling(spark: SparkSession, data_dir: str, columns: list[str] | None = None, **split_args) -> DataFrame:
    """Standardised values mapped back to original units, as done for model outputs."""
    return datasets.invert_long(scale_features(spark, data_dir, columns, **split_args),
                                fit_scalers(spark, data_dir, columns, **split_args))


def split_profile(spark: SparkSession, data_dir: str, **split_args) -> DataFrame:
    """Dates, period label, size and target statistics of each symbol's train and test split."""
    return datasets.split_profile(split_rows(spark, data_dir, **split_args))


def next_step_windows(spark: SparkSession, data_dir: str, seq_len: int = 30, offset: int = 2,
                      features: list[str] | None = None) -> DataFrame:
    """Windows of extended indicator rows labelled with the close ``offset`` rows after the window."""
    ext = indicators.extended_indicators(price_history(spark, data_dir), more_windows=True)
    feats = features or [c for c in EXTENDED_COLUMNS if c not in ("symbol", "date")]
    return datasets.next_step_windows(ext, seq_len, offset, feats)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: how many complete feature rows exist and whether the trailing frame can train."""
    return datasets.feature_coverage(feature_table(spark, data_dir))


# Inputs of the next-close model.
NEXT_CLOSE_FEATURES = ["close", "volume", "MA5", "MA10", "MA20", "RSI", "ATR", "MACD", "MACD_signal", "volatility",
                       "price_position"]


def next_close_dataset(spark: SparkSession, data_dir: str, seq_len: int = 30, val_ratio: float = 0.2,
                       features: list[str] | None = None) -> DataFrame:
    """Scaled windows of extended indicators, split in time and labelled with a later close."""
    ext = indicators.extended_indicators(price_history(spark, data_dir), more_windows=True)
    return datasets.next_close_samples(ext, features or NEXT_CLOSE_FEATURES, seq_len, val_ratio)


def intraday_features(bars: DataFrame) -> DataFrame:
    """The extended indicators over bars of any length, keyed by ``start``: windows count bars and run on across days."""
    return indicators.extended_indicators(bars.withColumnRenamed("start", "date")).withColumnRenamed("date", "start")
