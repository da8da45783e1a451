"""Jobs without reference SQL, checked against plain pandas re-computations on the dirty tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import features, monitoring, news
from tests.conftest import data_root

DATA = os.path.join(data_root(), "odd")


def table(name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(DATA, f"{name}.parquet"))


def metric_history_pd() -> pd.DataFrame:
    m = table("run_metrics").sort_values(["run_id", "key", "step", "logged_at"])
    m["nan_rank"] = m["value"].isna().astype(int)
    last = m.sort_values(["logged_at", "nan_rank", "value"]).groupby(["run_id", "key", "step"]).tail(1)
    return last[["run_id", "key", "step", "value"]]


def replay(values: list[float], patience: int, delta: float = 0.001):
    best, count = None, 0
    for i, v in enumerate(values):
        if best is None:
            best = v
            continue
        if not (math.isnan(v) or math.isnan(best)) and v > best * (1 - delta):
            count += 1
            if count >= patience:
                return i
        else:
            best, count = v, 0
    return None


def expected_curves() -> dict:
    hist = metric_history_pd()
    params = table("model_runs")
    epochs = {}
    for _, r in params.iterrows():
        p = dict(r["params"]) if r["params"] is not None else {}
        try:
            epochs[r["run_id"]] = int(p.get("num_epochs", "").strip())
        except ValueError:
            epochs[r["run_id"]] = None
    out = {}
    for run_id, g in hist[hist["step"] >= 1].groupby("run_id"):
        key = "val_loss" if (g["key"] == "val_loss").any() else "train_loss"
        series = g[g["key"] == key].sort_values("step")
        if series.empty:
            continue
        n = epochs.get(run_id)
        patience = n // 10 if n is not None else 10
        values = series["value"].tolist()
        stop_idx = replay(values, patience)
        steps = series["step"].tolist()
        stop = steps[stop_idx] if stop_idx is not None else None
        upto = [(v, s) for v, s in zip(values, steps) if (stop is None or s <= stop) and not math.isnan(v)]
        best = min(upto)[1] if upto else None
        out[run_id] = (key, patience, stop, len(values), best)
    return out


def test_approximate_aggregates_within_their_bounds(spark):
    links = news.approx_distinct_links(spark, DATA).toPandas()
    articles = news.parse_news_responses(spark, DATA).toPandas()
    exact = articles.groupby(["symbol", "scope"])["link"].nunique()
    for _, r in links.iterrows():
        e = exact.get((r["symbol"], r["scope"]), 0)
        assert abs(r["links"] - e) <= max(1, 0.05 * e)
    q = monitoring.forecast_error_quantiles(spark, DATA).toPandas()
    errs = monitoring.forecast_errors(spark, DATA).toPandas()
    for _, r in q.iterrows():
        e = np.sort(errs[(errs["name"] == r["name"]) & (errs["version"] == r["version"]) &
                         (errs["target"] == r["target"])]["error"].to_numpy())
        assert len(e) == r["n"]
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = np.searchsorted(e, r[col], side="right")
            assert abs(rank - qq * len(e)) <= max(1, 0.01 * len(e)) + 1


def full(s: pd.Series, n: int):
    return s.rolling(n, min_periods=n)


def ema(values: pd.Series, span: int) -> pd.Series:
    """The average row by row: nulls repeat it and let its weight fall."""
    a, average, weight, out = 2 / (span + 1), None, 1.0, []
    for x in values:
        weight *= 1 - a
        if x == x:
            average = x if average is None else (weight * average + a * x) / (weight + a)
            weight = 1.0
        out.append(average)
    return pd.Series(out, values.index, dtype=float)


def test_extended_indicators_against_pandas(spark):
    from panelcast.plans.prices import ingest_prices

    bars = ingest_prices(spark, DATA).toPandas().sort_values(["symbol", "date"])
    got = features.build_extended_features(spark, DATA).toPandas().set_index(["symbol", "date"]).sort_index()
    rows = []
    for sym, g in bars.groupby("symbol"):
        g = g.reset_index(drop=True)
        close = g["close"]
        out = pd.DataFrame({"symbol": sym, "date": g["date"]})
        for n in (5, 10, 20):
            out[f"MA{n}"] = full(close, n).mean()
        macd = ema(close, 12) - ema(close, 26)
        out["MACD"], out["MACD_signal"] = macd, ema(macd, 9)
        out["volatility"] = full(close, 20).std()
        out["close"] = close
        rows.append(out)
    exp = pd.concat(rows).dropna(subset=["MA20", "MACD", "MACD_signal", "volatility", "close"])
    exp = exp.set_index(["symbol", "date"])
    common = got.index.intersection(exp.index)
    assert len(common) == len(got)
    for col in ("MA5", "MA10", "MA20", "MACD", "MACD_signal", "volatility"):
        assert np.allclose(got.loc[common, col], exp.loc[common, col], rtol=1e-9, atol=1e-9), col


@pytest.mark.parametrize("seq_len,offset", [(30, 2), (5, 1)])
def test_next_step_windows_count(spark, seq_len, offset):
    ext = features.build_extended_features(spark, DATA).groupBy("symbol").count().toPandas()
    win = features.next_step_windows(spark, DATA, seq_len=seq_len, offset=offset).groupBy("symbol").count().toPandas()
    expected = {r["symbol"]: max(r["count"] - seq_len - offset + 1, 0) for _, r in ext.iterrows()}
    got = {r["symbol"]: r["count"] for _, r in win.iterrows()}
    assert got == {k: v for k, v in expected.items() if v > 0}
