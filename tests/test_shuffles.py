"""Rows by symbol are shuffled once, while they are narrow, when no side of a join is small enough to broadcast."""

from __future__ import annotations

import contextlib
import io

import pytest

from panelcast.operators import datasets, indicators
from panelcast.plans import features
from panelcast.schemas import PRICES, SIGNAL_COLUMNS


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df) -> str:
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain()
    return plan.getvalue()


def shuffles(df) -> int:
    return plan_of(df).count("Exchange hashpartitioning")


def test_feature_rows_are_not_shuffled_after_their_windows(spark, no_broadcast):
    prices = spark.createDataFrame([], PRICES)
    signals = spark.createDataFrame([], "symbol string, date date, " + ", ".join(f"{c} double" for c in SIGNAL_COLUMNS))
    frame = datasets.period_split(datasets.training_frame(indicators.feature_table(prices, signals)))
    # Prices and signals by (symbol, date) for their join, then the joined rows by symbol for all windows.
    assert shuffles(frame) == 3


def test_feature_rows_are_not_sorted_again_for_the_newest_ones(spark, sf_small):
    assert "DESC" not in plan_of(features.latest_features(spark, sf_small))


@pytest.mark.parametrize("job", [features.next_step_windows, features.next_close_dataset])
def test_indicator_rows_are_not_shuffled_after_their_windows(spark, sf_small, job):
    # The plan starts with the last step.
    last_steps, before_the_last_shuffle = plan_of(job(spark, sf_small)).split("Exchange hashpartitioning(symbol", 1)
    assert "Window [" in last_steps and "Window [" not in before_the_last_shuffle


def test_unscaling_does_not_shuffle_the_long_rows(spark, no_broadcast):
    rows = spark.createDataFrame([], "symbol string, date date, split string, a double, b double")
    scaled = datasets.scale_long(rows, ["a", "b"])
    # Only the wide rows are shuffled, for the scaled values and for the statistics.
    assert shuffles(datasets.invert_long(scaled, datasets.fit_scalers(rows, ["a", "b"]))) == 2
