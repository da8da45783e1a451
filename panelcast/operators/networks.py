"""Predictions of stored recurrent networks: a forward pass in numpy over the windows of many models.

A network is an input projection with batch normalisation and ReLU, recurrent layers with input, forget, cell and output
gates, and two output layers.  Weights, and the scalers of features and targets, are the rows of a tensor table.  Models
are spread over tasks by version and by ranges of ``CHUNK`` windows; a task holds one version's weights and the rows of
one range.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.model_windows import VALUE_COLUMNS, feature_map
from panelcast.session import ship_package

CHUNK = 512
EPSILON = 1e-5  # of the batch normalisation
SCORES = ("name string, version int, symbol string, window_end date, target string, held string, predicted double")


class Network:
    """One model's tensors; raises ValueError if they are not a complete network for its features and targets."""

    def __init__(self, tensors: list[dict], n_features: int, n_targets: int) -> None:
        self.t = t = {}
        for row in tensors:
            values = np.array(row["values"], float)
            if values.size != np.prod(row["shape"]):
                raise ValueError(f"{row['tensor']}: {values.size} values for shape {row['shape']}")
            t[row["tensor"]] = values.reshape(row["shape"])
        names = (re.fullmatch(r"lstm\.\w+_l(\d+)", name) for name in t)
        self.layers = max((int(m[1]) for m in names if m), default=0) + 1

        width = self._rows("input_proj.0.weight")
        self._need("input_proj.0", width, n_features)
        for part in ("weight", "bias", "running_mean", "running_var"):
            self._shape(f"input_proj.1.{part}", (width,))
        for n in range(self.layers):
            hidden = self._rows(f"lstm.weight_hh_l{n}") // 4
            self._shape(f"lstm.weight_ih_l{n}", (4 * hidden, width))
            self._shape(f"lstm.weight_hh_l{n}", (4 * hidden, hidden))
            for side in ("ih", "hh"):
                self._shape(f"lstm.bias_{side}_l{n}", (4 * hidden,))
            width = hidden
        middle = self._rows("output_layer.0.weight")
        self._need("output_layer.0", middle, width)
        self._need("output_layer.3", n_targets, middle)
        for scaler, n in (("features_scaler", n_features), ("targets_scaler", n_targets)):
            for part in ("mean", "scale"):
                self._shape(f"{scaler}.{part}", (n,))

    def _rows(self, name: str) -> int:
        return self.t[name].shape[0] if name in self.t else 0

    def _shape(self, name: str, shape: tuple[int, ...]) -> None:
        if name not in self.t or self.t[name].shape != shape or not all(shape):
            raise ValueError(f"{name} is missing or not of shape {shape}")

    def _need(self, layer: str, rows: int, columns: int) -> None:
        self._shape(f"{layer}.weight", (rows, columns))
        self._shape(f"{layer}.bias", (rows,))

    def _linear(self, layer: str, x: np.ndarray) -> np.ndarray:
        return x @ self.t[f"{layer}.weight"].T + self.t[f"{layer}.bias"]

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.t["features_scaler.mean"]) / self.t["features_scaler.scale"]

    def predict(self, rows: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Target values for the windows of ``length`` standardised rows that end at the rows ``ends``, which are consecutive."""
        t, norm = self.t, "input_proj.1."
        x = self._linear("input_proj.0", rows)
        x = (x - t[norm + "running_mean"]) / np.sqrt(t[norm + "running_var"] + EPSILON) * t[norm + "weight"] + t[norm + "bias"]
        x = np.maximum(x, 0)
        steps, first, n_windows = [None] * length, ends[0] - length + 1, len(ends)
        for n in range(self.layers):
            # sigmoid(x) = (1 + tanh(x / 2)) / 2, so with halved weights one tanh does for all gates.
            half = np.repeat([0.5, 0.5, 1.0, 0.5], t[f"lstm.weight_hh_l{n}"].shape[1])[:, None]
            into, back = half * t[f"lstm.weight_ih_l{n}"], half * t[f"lstm.weight_hh_l{n}"]
            bias = half * (t[f"lstm.bias_ih_l{n}"] + t[f"lstm.bias_hh_l{n}"])[:, None]
            # Rows enter the first layer once, although they are in many windows.
            entered = into @ x.T + bias if n == 0 else None
            h = c = np.zeros((back.shape[1], n_windows))
            for i, step in enumerate(steps):
                gates = back @ h
                if n == 0:
                    gates += entered[:, first + i:first + i + n_windows]
                else:
                    gates += into @ step
                    gates += bias
                put, forget, cell, out = np.split(np.tanh(gates, out=gates), 4)
                c = 0.5 * ((1 + forget) * c + (1 + put) * cell)
                steps[i] = h = 0.5 * (1 + out) * np.tanh(c)
        y = self._linear("output_layer.3", np.maximum(self._linear("output_layer.0", steps[-1].T), 0))
        return y * t["targets_scaler.scale"] + t["targets_scaler.mean"]


def scorable_models(models: DataFrame, weights: DataFrame) -> DataFrame:
    """``models`` whose run has a complete and fitting network, with its ``tensors``.

    ``models``: ``run_id``, ``seq_len``, ``feature_columns`` and ``target_columns`` among others.  Models with unknown feature
    columns, or without a window length, are left out.
    """
    def fits(tensors, features, targets) -> bool:
        try:
            Network([row.asDict() for row in tensors], features, targets)
        except ValueError:
            return False
        return True

    ship_package(models.sparkSession)
    known = F.array(*[F.lit(c) for c in VALUE_COLUMNS])
    tensors = weights.groupBy("run_id").agg(F.collect_list(F.struct("tensor", "shape", "values")).alias("tensors"))
    usable = (F.col("seq_len") > 0) & F.forall("feature_columns", lambda c: F.array_contains(known, c)) \
        & F.forall("target_columns", lambda c: F.array_contains(known, c))
    return models.filter(usable).join(tensors, "run_id").filter(
        F.udf(fits, "boolean", useArrow=False)("tensors", F.size("feature_columns"), F.size("target_columns")))


def window_scores(rows: DataFrame, models: DataFrame, hold_features: bool = False) -> DataFrame:
    """Each model's predictions for its windows over the rows of its symbol.

    ``rows``: columns of the feature table, one row per symbol and date.  ``models``: as from :func:`scorable_models`, with
    ``name``, ``version``, ``symbol`` and ``first_end``, the number (from 1, in date order) of the row where its first
    window ends.  One row per window and target; a null in a window gives a null ``predicted``.  ``held`` is null, or with
    ``hold_features`` also each feature in turn, whose standardised value is then 0 throughout.
    """
    order = Window.partitionBy("symbol").orderBy("date")
    placed = rows.select("symbol", "date", feature_map().alias("values"), F.row_number().over(order).alias("place"),
                         F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("n_rows"))
    first = F.greatest("first_end", "seq_len")
    settings = models.select("name", "version", "symbol", "seq_len", "feature_columns", first.alias("first"))
    # A row belongs to every range that has a window with it.
    low = F.greatest(F.lit(0), F.floor((F.col("place") - F.col("first")) / CHUNK))
    high = F.floor((F.least(F.col("place") + F.col("seq_len") - 1, F.col("n_rows")) - F.col("first")) / CHUNK)
    parts = placed.join(settings, "symbol").filter("first <= n_rows and place > first - seq_len").select(
        "name", "version", "date", "place", F.transform("feature_columns", lambda c: F.col("values")[c]).alias("x"),
        F.explode(F.sequence(low, high)).alias("chunk"))
    sizes = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    networks = models.withColumn("first", first).join(sizes, "symbol").filter("first <= n_rows").select(
        "name", "version", "symbol", "seq_len", "first", "feature_columns", "target_columns", "tensors",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_rows") - F.col("first")) / CHUNK))).alias("chunk"))

    def score(table: pa.Table, model: pa.Table) -> pa.Table:
        table, (model,) = table.sort_by("place"), model.to_pylist()
        features, targets, length = model["feature_columns"], model["target_columns"], model["seq_len"]
        network = Network(model["tensors"], len(features), len(targets))
        x = np.array(table["x"].to_pylist(), float)
        place = table["place"].to_numpy()
        start = model["first"] + model["chunk"] * CHUNK
        ends = np.flatnonzero((place >= start) & (place < start + CHUNK))
        missing = np.isnan(x).any(axis=1).cumsum()
        before = np.where(ends >= length, missing[ends - length], 0)
        whole = missing[ends] == before
        x, out = network.scaled(x), []
        for held in [None, *(dict.fromkeys(features) if hold_features else ())]:
            found = network.predict(np.where([name == held for name in features], 0.0, x), ends, length)
            found[~whole] = np.nan
            for i, target in enumerate(targets):
                n = len(ends)
                out.append(pa.table({
                    "name": pa.array([model["name"]] * n, pa.string()), "version": pa.array([model["version"]] * n, pa.int32()),
                    "symbol": pa.array([model["symbol"]] * n, pa.string()), "window_end": table["date"].take(ends),
                    "target": pa.array([target] * n, pa.string()), "held": pa.array([held] * n, pa.string()),
                    "predicted": pa.array(found[:, i], pa.float64(), from_pandas=True)}))
        return pa.concat_tables(out)

    keys = ("name", "version", "chunk")
    # Both sides stem from the models, so one gets columns of its own.
    networks = networks.toDF(*networks.columns)
    return parts.groupBy(*keys).cogroup(networks.groupBy(*keys)).applyInArrow(score, SCORES)


def compared(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Accuracy of each version of a model on the windows that all of its versions predicted, and which is the best.

    ``scores``: as from :func:`window_scores`, with the ``actual`` value; ``models``: all versions that count.  The best has
    the least squared error for its first target, the lowest version on ties.  Without shared windows a model has no rows.
    """
    versions = models.groupBy("name").agg(F.count(F.lit(1)).alias("versions"))
    shared = scores.groupBy("name", "window_end").agg(F.count_distinct("version").alias("versions")) \
        .join(versions, ["name", "versions"], "left_semi")
    error = F.col("predicted") - F.col("actual")
    found = scores.join(shared.select("name", "window_end"), ["name", "window_end"]).groupBy("name", "version", "target").agg(
        F.count(F.lit(1)).alias("n"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"),
        F.avg(((F.col("predicted") > 0) == (F.col("actual") > 0)).cast("double")).alias("direction_acc"))
    found = found.join(models.select("name", "version", F.col("target_columns")[0].alias("first_target")), ["name", "version"])
    leading = F.min(F.when(F.col("target") == F.col("first_target"), F.struct("mse", "version"))).over(Window.partitionBy("name"))
    return found.withColumn("best", F.col("version") == leading["version"]).drop("first_target")


def feature_gains(scores: DataFrame) -> DataFrame:
    """Squared error of each version and target as it is (``mse``) and with each feature held (``mse_without``).

    ``scores``: as from :func:`window_scores` with ``hold_features``, and the ``actual`` value.  Windows without a prediction
    or an outcome don't count.
    """
    error = F.col("predicted") - F.col("actual")
    keys = ["name", "version", "target"]
    found = scores.filter("predicted is not null and actual is not null").groupBy(*keys, "held") \
        .agg(F.count(F.lit(1)).alias("n"), F.avg(error * error).alias("mse"))
    # The error as it is comes from a window and not from a join, for which the models would predict everything twice.
    whole = F.max(F.when(F.col("held").isNull(), F.struct("n", "mse"))).over(Window.partitionBy(*keys))
    return found.withColumn("whole", whole).filter("held is not null and whole is not null") \
        .select(*keys, F.col("held").alias("feature"), "whole.n", "whole.mse", F.col("mse").alias("mse_without"))
