"""Samples, snapshots and records for training elsewhere: hand-worked cases and the jobs on the dirty tables."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import datasets, metrics
from panelcast.plans import features, models, monitoring
from panelcast.sources.tables import read_written
from tests.conftest import data_root

DATA = os.path.join(data_root(), "sf0.01")
DAY = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)


def test_next_close_windows(spark):
    closes = [1.0, 2.0, 3.0, 4.0, 6.0, 5.0, 9.0, 8.0, 7.0, 10.0, 20.0]
    rows = spark.createDataFrame([("S", DAY(i), c, 5) for i, c in enumerate(closes)] + [("one", DAY(0), 1.0, 1)],
                                 "symbol string, date date, close double, volume long")
    found = datasets.next_close_samples(rows, ["close", "volume"], seq_len=2, val_ratio=0.4).orderBy("date").collect()
    # Ten rows count: six train rows give four windows, four val rows two.  Labels may lie in the other split.
    assert [(r.split, r.date, r.y) for r in found] == [
        ("train", DAY(i), closes[i + 2]) for i in (1, 2, 3, 4)] + [("val", DAY(i), closes[i + 2]) for i in (7, 8)]
    mean, scale = statistics.mean(closes[:6]), statistics.pstdev(closes[:6])
    assert np.allclose(found[-1].x, [[(8 - mean) / scale, 0], [(7 - mean) / scale, 0]])


def test_signals_against_returns(spark):
    rows = spark.createDataFrame([("A", 0.5, 0.02), ("A", -0.2, 0.01), ("A", 0.0, 0.03), ("A", 0.2, 0.01), ("A", None, 0.5),
                                  ("B", 0.0, 0.1), ("B", 0.0, 0.2)], "symbol string, signal double, actual double")
    table = rows.select("symbol", *[F.col("actual" if t == "return_2" else "signal" if t == "return_2_signal" else F.lit(None)).alias(t)
                                    if t.startswith("return_2") else F.lit(None).cast("double").alias(t)
                                    for t in ("return_2", "return_5", "return_14", "return_2_signal", "return_5_signal", "return_14_signal")])
    found = {r.symbol: r for r in metrics.signal_accuracy(table).collect()}
    assert (found["A"].n, found["A"].n_called, found["A"].hit_rate) == (4, 3, pytest.approx(2 / 3))
    assert found["A"].correlation == pytest.approx(np.corrcoef([0.5, -0.2, 0, 0.2], [0.02, 0.01, 0.03, 0.01])[0, 1])
    assert tuple(found["B"])[2:] == (2, 0, None, None)
    assert monitoring.signal_accuracy(spark, DATA).count() > 0


def test_paper_trades(spark):
    closes = spark.createDataFrame([("S", DAY(i), c) for i, c in enumerate([10.0, 11.0, 16.5, 13.2])], "symbol string, date date, close double")
    forecasts = spark.createDataFrame([("m", 1, "S", DAY(i), "return_2", p) for i, p in enumerate([0.1, -0.1, 0.2, 0.3])],
                                      "name string, version int, symbol string, date date, target string, predicted double")
    found = metrics.backtest(forecasts, closes).orderBy("date").collect()
    assert [r.position for r in found] == [1, 0, 1]
    assert [r.equity for r in found] == pytest.approx([1.1, 1.1, 0.88])
    assert [r.hold for r in found] == pytest.approx([1.1, 1.65, 1.32]) and found[-1].drawdown == pytest.approx(0.2)
    assert monitoring.backtest_forecasts(spark, DATA).count() > 0


def test_refit_samples_scale_back(spark, tmp_path):
    path = str(tmp_path / "statistics")
    found = models.refit_samples(spark, DATA, path).collect()
    stats = {(r.name, r.column): (r["mean"], r.scale) for r in read_written(spark, path).collect()}
    settings = {(r.name, r.version): r for r in models.version_settings(spark, DATA).collect()}
    frame = {(r.symbol, r.date): r for r in features.training_frame(spark, DATA, order="drop_first").collect()}
    assert found
    for r in found:
        run = settings[r.name, r.version]
        assert len(r.x) == run.seq_len
        for columns, values in ((run.feature_columns, r.x[-1]), (run.target_columns, r.y)):
            back = [v * stats[r.name, c][1] + stats[r.name, c][0] for c, v in zip(columns, values)]
            assert back == pytest.approx([frame[r.symbol, r.date][c] for c in columns], abs=1e-6)
    for name in {r.name for r in found}:
        of = [r for r in found if r.name == name]
        assert len(of) == sum(s == of[0].symbol for s, _ in frame) - len(of[0].x) + 1


def test_snapshots_hold_what_was_known(spark):
    found = models.training_snapshots(spark, DATA)
    rows = found.collect()
    assert rows and len({(r.name, r.version, r.date) for r in rows}) == len(rows)
    starts = {r.run_id: r.start_time for r in spark.read.parquet(f"{DATA}/model_runs.parquet").collect()}
    runs_of = {(r.name, r.version): starts[r.run_id].date() for r in models.version_settings(spark, DATA).collect()}
    assert all(r.date < runs_of[r.name, r.version] for r in rows)
    # Old rows whose returns were known at once are those of the full feature table, unless they were corrected.
    now = {(r.symbol, r.date): r.close for r in features.build_features(spark, DATA).collect()}
    settings = {(r.name, r.version): r for r in models.version_settings(spark, DATA).collect()}
    same = [r.x[settings[r.name, r.version].feature_columns.index("close")] == now[r.symbol, r.date] for r in rows]
    assert sum(same) == len(same)
