"""Stored networks against plain loops, and the jobs that compare them."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from panelcast.operators import networks
from panelcast.plans import models as jobs
from panelcast.schemas import FEATURE_COLUMNS
from tests.conftest import data_root

DATA = os.path.join(data_root(), "sf0.01")
FEATURES, TARGETS = ["close", "volume", "close"], ["return_2", "return_5"]


def tensors(seed, features=3, targets=2, width=4, hidden=(3, 2), middle=3):
    """A made-up network with random weights."""
    pick = random.Random(seed)
    shapes = {"input_proj.0.weight": [width, features], "input_proj.0.bias": [width],
              **{f"input_proj.1.{x}": [width] for x in ("weight", "bias", "running_mean", "running_var")}}
    into = width
    for n, h in enumerate(hidden):
        shapes |= {f"lstm.weight_ih_l{n}": [4 * h, into], f"lstm.weight_hh_l{n}": [4 * h, h],
                   f"lstm.bias_ih_l{n}": [4 * h], f"lstm.bias_hh_l{n}": [4 * h]}
        into = h
    shapes |= {"output_layer.0.weight": [middle, into], "output_layer.0.bias": [middle],
               "output_layer.3.weight": [targets, middle], "output_layer.3.bias": [targets],
               "features_scaler.mean": [features], "features_scaler.scale": [features],
               "targets_scaler.mean": [targets], "targets_scaler.scale": [targets]}
    return [{"tensor": name, "shape": shape, "values": [
        pick.uniform(0.5, 1.5) if "scale" in name or "var" in name else pick.uniform(-1, 1) for _ in range(math.prod(shape))]}
        for name, shape in shapes.items()]


def plain(network, window):
    """The prediction for one window, number by number."""
    t = {r["tensor"]: r["values"] for r in network}
    bias = lambda layer: t[f"{layer}.bias"]
    times = lambda w, x: [sum(w[i * len(x) + j] * x[j] for j in range(len(x))) for i in range(len(w) // len(x))]
    add = lambda *xs: [sum(v) for v in zip(*xs)]
    relu = lambda x: [max(v, 0.0) for v in x]
    sigmoid = lambda v: 1 / (1 + math.exp(-v))
    steps = []
    for row in window:
        x = [(v - m) / s for v, m, s in zip(row, t["features_scaler.mean"], t["features_scaler.scale"])]
        x = add(times(t["input_proj.0.weight"], x), bias("input_proj.0"))
        steps.append(relu([(v - m) / math.sqrt(var + 1e-5) * w + b for v, m, var, w, b in zip(
            x, *(t[f"input_proj.1.{k}"] for k in ("running_mean", "running_var", "weight", "bias")))]))
    n = 0
    while f"lstm.weight_ih_l{n}" in t:
        size = len(t[f"lstm.bias_ih_l{n}"]) // 4
        h = c = [0.0] * size
        for k, x in enumerate(steps):
            g = add(times(t[f"lstm.weight_ih_l{n}"], x), times(t[f"lstm.weight_hh_l{n}"], h), t[f"lstm.bias_ih_l{n}"],
                    t[f"lstm.bias_hh_l{n}"])
            i, f, z, o = (g[a * size:(a + 1) * size] for a in range(4))
            c = [sigmoid(f[j]) * c[j] + sigmoid(i[j]) * math.tanh(z[j]) for j in range(size)]
            steps[k] = h = [sigmoid(o[j]) * math.tanh(c[j]) for j in range(size)]
        n += 1
    y = relu(add(times(t["output_layer.0.weight"], steps[-1]), bias("output_layer.0")))
    y = add(times(t["output_layer.3.weight"], y), bias("output_layer.3"))
    return [v * s + m for v, s, m in zip(y, t["targets_scaler.scale"], t["targets_scaler.mean"])]


@pytest.fixture(scope="module")
def rows(spark):
    """A made-up feature table of one symbol with a gap in its volumes."""
    pick = random.Random(1)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(1100)]
    plain_rows = [(d, pick.gauss(0, 1), None if i == 20 else pick.randint(-2, 2), pick.gauss(0, 1), pick.gauss(0, 1)) for i, d in enumerate(days)]
    frame = spark.createDataFrame([("S", *r) for r in plain_rows],
                                  "symbol string, date date, close double, volume long, return_2 double, return_5 double")
    return plain_rows, frame.select(*[F.col(c) if c in frame.columns else F.lit(0.5).alias(c) for c in FEATURE_COLUMNS])


def registered(spark, versions):
    """(version, seq_len, first_end, seed) as model rows with weights."""
    models = spark.createDataFrame([("m", v, f"r{v}", "S", n, FEATURES, TARGETS, first) for v, n, first, _ in versions],
                                   "name string, version int, run_id string, symbol string, seq_len int, "
                                   "feature_columns array<string>, target_columns array<string>, first_end long")
    weights = spark.createDataFrame([(f"r{v}", r["tensor"], r["shape"], r["values"]) for v, _, _, seed in versions for r in tensors(seed)],
                                    "run_id string, tensor string, shape array<int>, values array<double>")
    return models, weights


def test_scores_equal_a_plain_loop(spark, rows):
    plain_rows, frame = rows
    models, weights = registered(spark, [(1, 5, 1, 7), (2, 7, 590, 8), (3, 5, 1, 9), (4, 5, 1, 9)])
    weights = weights.filter("not (run_id = 'r3' and tensor = 'lstm.bias_hh_l1')") \
        .withColumn("values", F.when(F.expr("run_id = 'r4' and tensor = 'targets_scaler.mean'"), F.array(F.lit(1.0))).otherwise(F.col("values")))
    usable = networks.scorable_models(models, weights)
    found = {(r.version, r.window_end, r.target): r.predicted for r in networks.window_scores(frame, usable).collect()}
    wanted = {}
    for version, length, first, seed in ((1, 5, 5, 7), (2, 7, 590, 8)):
        for end in range(first, len(plain_rows) + 1):
            window = [(r[1], r[2], r[1]) for r in plain_rows[end - length:end]]
            values = [None] * 2 if any(v[1] is None for v in window) else plain(tensors(seed), window)
            wanted |= {(version, plain_rows[end - 1][0], target): v for target, v in zip(TARGETS, values)}
    assert found.keys() == wanted.keys()
    assert all((found[k] is None) == (v is None) and (v is None or found[k] == pytest.approx(v, abs=1e-9)) for k, v in wanted.items())


def test_held_features_are_averages(spark, rows):
    plain_rows, frame = rows
    models, weights = registered(spark, [(1, 5, 1097, 7)])
    found = networks.window_scores(frame, networks.scorable_models(models, weights), hold_features=True).collect()
    mean = next(r["values"] for r in tensors(7) if r["tensor"] == "features_scaler.mean")
    for r in found:
        end = next(i for i, row in enumerate(plain_rows) if row[0] == r.window_end) + 1
        window = [[mean[i] if name == r.held else v for i, (name, v) in enumerate(zip(FEATURES, (x[1], x[2], x[1])))]
                  for x in plain_rows[end - 5:end]]
        assert r.predicted == pytest.approx(plain(tensors(7), window)[TARGETS.index(r.target)], abs=1e-9)
    assert {r.held for r in found} == {None, "close", "volume"} and len(found) == 4 * 2 * 3


def test_versions_are_compared_on_shared_dates(spark):
    day = lambda i: dt.date(2024, 1, i)
    # Version 1 misses the first date; versions 2 and 3 tie; the other model's versions share no date.
    rows = [("a", v, day(i), "return_2", p, 0.5) for v, p in ((1, 1.5), (2, 0.25), (3, 0.75)) for i in (1, 2, 3) if v > 1 or i > 1]
    rows += [("b", 1, day(1), "return_2", 0.0, 0.0), ("b", 2, day(2), "return_2", 0.0, 0.0)]
    scores = spark.createDataFrame(rows, "name string, version int, window_end date, target string, predicted double, actual double")
    models = spark.createDataFrame([("a", v, ["return_2"]) for v in (1, 2, 3)] + [("b", v, ["return_2"]) for v in (1, 2)],
                                   "name string, version int, target_columns array<string>")
    found = {r.version: r for r in networks.compared(scores, models).collect()}
    assert {v: (r.n, r.mse, r.mae, r.direction_acc, r.best) for v, r in found.items()} == {
        1: (2, 1.0, 1.0, 1.0, False), 2: (2, 0.0625, 0.25, 1.0, True), 3: (2, 0.0625, 0.25, 1.0, False)}


def test_jobs_agree_with_each_other(spark):
    scores = jobs.stored_model_scores(spark, DATA)
    assert scores.columns == ["name", "version", "symbol", "window_end", "target", "predicted"]
    found = scores.collect()
    assert found and len({tuple(r)[:2] + tuple(r)[3:5] for r in found}) == len(found)
    best = jobs.compare_versions(spark, DATA).collect()
    assert best and {r.name for r in best} == {r.name for r in best if r.best}
    gains = jobs.feature_importance(spark, DATA).collect()
    assert gains and len({(r.name, r.version, r.target, r.n, r.mse) for r in gains}) == len({(r.name, r.version, r.target) for r in gains})


def test_models_predict_once_for_the_gains_of_their_features(spark):
    scores = spark.createDataFrame([], networks.SCORES + ", actual double")
    predicted = scores.mapInArrow(lambda batches: batches, scores.schema)
    assert networks.feature_gains(predicted)._jdf.queryExecution().executedPlan().toString().count("MapInArrow ") == 1
