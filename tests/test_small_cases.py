"""Small exact cases, with expected values worked out by hand from the definitions."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators import datasets, indicators, metrics, news, runs, signals

D = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*df.columns[:2]).collect()]


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


# Window-3 indicator example: high, low, close per row; expected ma3, rsi3, atr3, volatility3, position3.
BARS = [(11, 9, 10), (13, 10, 12), (12, 10, 11), (15, 13, 14), (14, 14, 14), (14, 14, 14), (14, 14, 14), (13, 11, 12)]
EXPECTED = [
    (None, None, None, None, None), (None, None, None, None, None), (11, 66.666667, 2.333333, 1, 0.5),
    (12.333333, 83.333333, 3, 1.527525, 1), (13, 75, 2, 1.732051, 1), (14, 100, 1.333333, 0, None),
    (14, None, 0, 0, None), (13.333333, 0, 1, 1.154701, 0)]


def test_window_indicators(spark):
    df = spark.createDataFrame([("S", D(2024, 1, i + 1), float(h), float(l), float(c)) for i, (h, l, c) in enumerate(BARS)],
                               "symbol string, date date, high double, low double, close double")
    n = 3
    hi, lo = F.max("close").over(indicators.rows(n)), F.min("close").over(indicators.rows(n))
    out = df.select("*", indicators.true_range().alias("_tr")).select(
        "date", indicators.moving_average("close", n).alias("ma"), indicators.rsi("close", n).alias("rsi"),
        indicators.atr(n).alias("atr"),
        indicators.full(F.stddev_samp("close").over(indicators.rows(n)), F.col("close"), n).alias("vol"),
        indicators.full(F.when(hi != lo, (F.col("close") - lo) / (hi - lo)), F.col("close"), n).alias("pos"),
        indicators.forward_return("close", 2).alias("r2"))
    got = rows(out, "ma", "rsi", "atr", "vol", "pos")
    for g, e in zip(got, EXPECTED):
        assert all(approx(a, b) for a, b in zip(g, e)), (g, e)
    r2 = [r[0] for r in rows(out, "r2")]
    assert approx(r2[0], 0.1) and approx(r2[2], 0.272727) and r2[6] is None and r2[7] is None


def test_forward_fill_keeps_leading_nulls(spark):
    df = spark.createDataFrame([("S", D(2024, 1, i + 1), v) for i, v in enumerate([None, None, 1.0, None, 3.0])],
                               "symbol string, date date, x double")
    got = [r[0] for r in rows(df.select("date", indicators.forward_fill("x").alias("x")), "x")]
    assert got == [None, None, 1.0, 1.0, 3.0]


def test_ema_matches_recursion():
    import pandas as pd

    closes = pd.Series([10, 12, 11, 14, 14, 14, 14, 12], dtype=float)
    got = indicators.ema(closes, 3).tolist()
    assert got == pytest.approx([10, 11, 11, 12.5, 13.25, 13.625, 13.8125, 12.90625])
    with_gaps = indicators.ema(pd.Series([None, 10.0, None, 12.0, None, None, 13.0]), 3).tolist()
    # The weight of the old average halves with every row: (0.25 * 10 + 0.5 * 12) / 0.75, then 0.125 against 0.5.
    third = 34 / 3
    assert math.isnan(with_gaps[0])
    assert with_gaps[1:] == pytest.approx([10, 10, third, third, third, (0.125 * third + 0.5 * 13) / 0.625])


# Made-up language-model replies for the validation rules.
REPLIES = [
    (1, 'Sure:\n```json\n{"stock": "A", "date": "2024-01-01", "return_2_signal": 0.5, "return_5_signal": 0, '
        '"return_14_signal": -1, "confidence": 0.7}\n```', None),
    (2, '{"stock": "A", "return_2_signal": "0.5", "return_5_signal": 1, "return_14_signal": 0.2, '
        '"confidence": -0.3, "date": "1999-01-01"}', None),
    (3, '{"stock": "A", "return_2_signal": 1.5, "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}',
     "out_of_range"),
    (4, '{"stock": "A", "return_2_signal": "high", "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}',
     "not_a_number"),
    (5, '{"stock": "A", "return_2_signal": "NaN", "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}',
     "out_of_range"),
    (6, '{"stock": "A", "return_2_signal": null, "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}',
     "missing_field"),
    (7, '{"return_2_signal": 0, "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}', "missing_field"),
    (8, 'no json here', "bad_json"),
    (9, '{"stock": "A", "return_2_signal": 0, "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}\n'
        '{"stock": "A", "return_2_signal": 0, "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}',
     "bad_json"),
    (10, '{"stock": "A", "return_2_signal": true, "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}',
     "not_a_number"),
]


def test_reply_validation(spark):
    data = [(rid, " a ", D(2024, 1, 2), 1, 200, dt.datetime(2024, 1, 3), text) for rid, text, _ in REPLIES]
    data.append((11, "A", D(2024, 1, 2), 1, 429, dt.datetime(2024, 1, 3), None))
    df = spark.createDataFrame(data, "request_id long, symbol string, target_date date, attempt int, status int, "
                                     "requested_at timestamp, reply string")
    got = {r["request_id"]: r for r in signals.classify_replies(df).collect()}
    for rid, _, reason in REPLIES:
        assert got[rid]["reason"] == reason, rid
    assert got[11]["reason"] == "http_error"
    assert got[2]["return_2_signal"] == 0.5 and got[2]["return_5_signal"] == 1.0 and got[2]["confidence"] == -0.3
    assert got[1]["symbol"] == "A"


def test_week_and_month_slices(spark):
    resume = spark.createDataFrame([("A", "company", "q", D(2023, 1, 4))], "symbol string, scope string, query string, resume date")
    weeks = rows(news.week_slices(resume, F.lit(D(2023, 1, 19))), "slice_start", "slice_end")
    assert weeks == [(D(2023, 1, 4), D(2023, 1, 7)), (D(2023, 1, 8), D(2023, 1, 14)), (D(2023, 1, 15), D(2023, 1, 18))]
    resume2 = resume.withColumn("resume", F.lit(D(2023, 1, 20)))
    months = rows(news.month_slices(resume2, F.lit(D(2023, 3, 6))), "slice_start", "slice_end")
    assert months == [(D(2023, 1, 20), D(2023, 1, 31)), (D(2023, 2, 1), D(2023, 2, 28)), (D(2023, 3, 1), D(2023, 3, 5))]
    late = resume.withColumn("resume", F.lit(D(2023, 2, 1)))
    assert news.week_slices(late, F.lit(D(2023, 1, 19))).count() == 0


def test_article_dates(spark):
    texts = ["6 days ago", "3 weeks ago", "1 month ago", " Jun 3, 2025 ", "2025-06-03", "5 hours ago", "yesterday",
             "Feb 30, 2025", None]
    df = spark.createDataFrame([(t, dt.datetime(2026, 6, 16, 12, 0)) for t in texts], "t string, f timestamp")
    got = [r[0] for r in df.select(news.article_date(F.col("t"), F.col("f"))).collect()]
    assert got == [D(2026, 6, 10), D(2026, 5, 26), D(2026, 5, 16), D(2025, 6, 3), D(2025, 6, 3), D(2026, 6, 16),
                   None, None, None]


def test_digest_window_is_eight_days(spark):
    arts = spark.createDataFrame(
        [("A", "company", f"t{d}", f"l{d}", D(2024, 1, d), "src") for d in (2, 3, 10, 11)],
        "symbol string, scope string, title string, link string, date date, source string")
    targets = spark.createDataFrame([("A", D(2024, 1, 10)), ("A", D(2024, 2, 1))], "symbol string, target_date date")
    got = {r["target_date"]: r for r in news.window_digests(arts, targets).collect()}
    first = got[D(2024, 1, 10)]
    assert first["company_count"] == 2 and first["industry_digest"] == "[]"
    assert json.loads(first["company_digest"]) == [{"title": "t3", "date": "2024-01-03", "source": "src"},
                                                   {"title": "t10", "date": "2024-01-10", "source": "src"}]
    assert got[D(2024, 2, 1)]["company_digest"] == "[]"


def test_backlog(spark):
    latest = spark.createDataFrame(
        [("A", D(2024, 1, 2), 0.1, 0.1, 0.1, 0.5, 1), ("A", D(2024, 1, 3), None, 0.1, 0.1, 0.5, 2),
         ("A", D(2024, 1, 5), 0.1, 0.1, 0.1, 0.5, 3)],
        "symbol string, date date, return_2_signal double, return_5_signal double, return_14_signal double, "
        "confidence double, ingest_seq long")
    symbols = spark.createDataFrame([("A",), ("B",)], "symbol string")
    out = signals.signal_backlog(symbols, latest, F.lit(D(2024, 1, 8)), F.lit(D(2024, 1, 6)))
    got = sorted((r[0], r[1]) for r in out.collect())
    assert got == [("A", D(2024, 1, 3)), ("A", D(2024, 1, 4)), ("A", D(2024, 1, 6)), ("A", D(2024, 1, 7)),
                   ("B", D(2024, 1, 6)), ("B", D(2024, 1, 7))]


def test_splits_windows_and_scalers(spark):
    df = spark.createDataFrame([("S", D(2020, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(200)],
                               "symbol string, date date, x double")
    split = datasets.period_split(df, 14, 60)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 126, "test": 74}
    win = datasets.sequence_windows(split, 30, ["x"], ["x"])
    counts = {r["split"]: r["count"] for r in win.groupBy("split").count().collect()}
    assert counts == {"train": 97, "test": 45}
    ten = df.limit(10)
    assert ten.transform(lambda d: datasets.ratio_split(d, 0.9)).filter("split = 'train'").count() == 1
    sc = spark.createDataFrame([("S", D(2020, 1, i + 1), "train", float(i + 1), 5.0) for i in range(4)],
                               "symbol string, date date, split string, a double, b double")
    stats = {r["name"]: (r["mean"], r["scale"]) for r in datasets.fit_scalers(sc, ["a", "b"]).collect()}
    assert stats["a"] == pytest.approx((2.5, 1.118034), rel=1e-6) and stats["b"] == (5.0, 1.0)


def test_forecast_error_rules(spark):
    pairs = [(0.02, 0.01), (-0.01, 0.02), (0.01, 0.0), (0.03, None), (0.0, -0.01)]
    scored = spark.createDataFrame([("m", 1, "S", D(2024, 1, i + 1), "return_2", p, a) for i, (p, a) in enumerate(pairs)],
                                   "name string, version int, symbol string, date date, target string, "
                                   "predicted double, actual double")
    summary = metrics.monitor_summary(metrics.forecast_errors(scored)).first()
    assert summary["n"] == 3 and summary["mae"] == pytest.approx(0.016667, abs=1e-6)
    assert summary["direction_accuracy"] == pytest.approx(1 / 3)
    hold = metrics.holdout_metrics(scored).first()
    assert hold["n"] == 4 and hold["direction_acc"] == pytest.approx(0.5)


def test_horizon_weights_and_loss(spark):
    w = spark.range(3).select(metrics.horizon_weight(F.col("id"), F.lit(3), F.lit(0.7)).alias("w"))
    weights = [r[0] for r in w.collect()]
    assert weights == pytest.approx([0.7, 0.21, 0.09])
    val = sum(a * b for a, b in zip(weights, [1, 4, 9]))
    assert val == pytest.approx(2.35) and val / 3 == pytest.approx(0.783333, abs=1e-6)


def test_early_stop_and_best_epoch(spark):
    losses = [1.0, 0.8, 0.7995, 0.81, 0.5]
    hist = spark.createDataFrame([("r", "val_loss", s + 1, v, 1, None, None) for s, v in enumerate(losses)],
                                 "run_id string, key string, step long, value double, times_logged long, "
                                 "first_logged_at timestamp, last_logged_at timestamp")
    params = spark.createDataFrame([("r", 20)], "run_id string, num_epochs int")
    curve = runs.loss_curves(hist, params).first()
    assert curve["stop_step"] == 4 and curve["best_step"] == 3 and curve["patience"] == 2


def test_prompts_carry_what_the_scorer_needs(spark):
    import os
    import re

    from panelcast.plans import signals as signal_jobs
    from tests.conftest import data_root

    prompts = signal_jobs.build_signal_prompts(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert prompts
    for p in prompts[:20]:
        text = p["prompt"]
        assert p["symbol"].upper() in text
        assert str(p["range_start"]) in text and str(p["target_date"]) in text
        assert p["company_digest"] in text and p["industry_digest"] in text
        values = re.findall(r"(-?\d\.\d) (?:extremely|slightly)? ?(?:bullish|bearish|neutral)", text)
        assert values == ["1.0", "0.5", "0.2", "0.0", "-0.2", "-0.5", "-1.0"]
        for key in ("stock", "date", "return_2_signal", "return_5_signal", "return_14_signal", "confidence"):
            assert f'"{key}"' in text


def test_invert_undoes_scaling(spark):
    rows = spark.createDataFrame(
        [("S", D(2020, 1, i + 1), "train" if i < 6 else "test", float(i * i), 3.0) for i in range(8)],
        "symbol string, date date, split string, a double, b double")
    scaled = datasets.scale_long(rows, ["a", "b"])
    back = datasets.invert_long(scaled, datasets.fit_scalers(rows, ["a", "b"]))
    got = {(r["date"], r["name"]): r["value"] for r in back.collect()}
    for r in rows.collect():
        assert got[(r["date"], "a")] == pytest.approx(r["a"], abs=1e-12)
        assert got[(r["date"], "b")] == pytest.approx(3.0)


def test_inverted_values_come_from_scaled_rows(spark, sf_small, monkeypatch):
    from panelcast.plans import features

    scaled = spark.createDataFrame([("S", D(2020, 1, 1), "close", "test", 1.5)],
                                   "symbol string, date date, name string, split string, value double")
    stats = spark.createDataFrame([("S", "close", 10.0, 2.0)], "symbol string, name string, mean double, scale double")
    monkeypatch.setattr(features, "scale_features", lambda *args, **split_args: scaled)
    monkeypatch.setattr(features, "fit_scalers", lambda *args, **split_args: stats)
    found = features.invert_scaling(spark, sf_small, ["close"])
    assert [tuple(r) for r in found.collect()] == [("S", D(2020, 1, 1), "close", 13.0)]


def test_malformed_texts_are_rejected(spark):
    # Made-up replies and bodies that lenient parsers accept.
    from panelcast.functions.replies import numeric_value, parsed_object

    body = '{"stock": "A", "return_2_signal": %s, "return_5_signal": 0, "return_14_signal": 0, "confidence": 1}'
    replies = [body % "0.5", body.replace('"', "'") % "0.5", body % "NaN", body % '"0.5f"', body % '"0x1p-1"',
               body % '" 5e-1 "', body % "0.5" + " and more"]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string").select(
        "i", parsed_object(F.col("reply")).alias("o")).select("i", F.col("o").isNotNull(), numeric_value(
            F.col("o.return_2_signal"))).orderBy("i").collect()
    assert [tuple(r)[1:] for r in rows] == [(True, 0.5), (False, None), (False, None), (True, None), (True, None),
                                            (True, 0.5), (False, None)]
    good = '{"news": [{"title": "t", "link": "l", "date": "\\t3 days ago "}]}'
    bodies = [good, good.replace('"', "'"), good + " x", good.replace("3 days", "999999999 days")]
    found = news.parse_responses(spark.createDataFrame(
        [(i, "a", "company", 200, dt.datetime(2025, 1, 10, 12), b) for i, b in enumerate(bodies)],
        "request_id long, symbol string, scope string, status int, fetched_at timestamp, body string"))
    assert {r.request_id: r.date for r in found.collect()} == {0: dt.date(2025, 1, 7), 3: None}


def test_scratch_folder_must_be_shared_on_a_cluster():
    from types import SimpleNamespace

    from panelcast.session import scratch_root

    def session(master, folder=None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder)
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))

    assert scratch_root(session("yarn", "hdfs://shared")) == "hdfs://shared"
    with pytest.raises(RuntimeError):
        scratch_root(session("yarn"))
