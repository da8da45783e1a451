"""The request fan-out."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from panelcast.operators import fanout


def test_fanout_retries_and_stops(spark):
    # Made-up service: request 2 of symbol A always fails; symbol B is rate-limited on request 2.
    def provider(req):
        if req["symbol"] == "A" and req["request_id"] == 2:
            return 500, "error"
        if req["symbol"] == "B" and req["request_id"] == 2:
            return 429, "slow down"
        return 200, json.dumps({"ok": req["request_id"]})

    reqs = spark.createDataFrame([(s, i) for s in "AB" for i in (1, 2, 3)], "symbol string, request_id long")
    out = fanout.call_all(reqs, provider, 3, fanout.linear_backoff(0.0), stop_on_rate_limit=True,
                          sleep=lambda s: None).cache()
    attempts = {(r["symbol"], r["request_id"]): r["n"] for r in out.groupBy("symbol", "request_id").agg(
        F.count("*").alias("n")).collect()}
    assert attempts == {("A", 1): 1, ("A", 2): 3, ("B", 1): 1, ("B", 2): 1}
    kept = sorted((r["symbol"], r["request_id"]) for r in fanout.successful_prefix(out).collect())
    assert kept == [("A", 1), ("B", 1)]


def test_calls_spread_over_tasks_with_unique_ids(spark):
    # Made-up service and symbols; every symbol asks for the same day.
    reqs = spark.createDataFrame([(f"S{i}", 1) for i in range(200)], "symbol string, request_id long")
    out = fanout.call_all(reqs, lambda req: (200, "{}"), 1, fanout.linear_backoff(0.0), concurrency=8) \
        .withColumn("task", F.spark_partition_id()).cache()
    assert out.count() == out.select("reply_id").distinct().count() == 200
    assert out.select("task").distinct().count() > 4


def test_rate_limit_ends_all_calls_of_its_task(spark):
    reqs = spark.createDataFrame([(f"S{i}", 1) for i in range(20)], "symbol string, request_id long")
    out = fanout.call_all(reqs, lambda req: (429, ""), 3, fanout.linear_backoff(0.0), stop_on_rate_limit=True,
                          concurrency=2)
    assert out.count() == 2


def test_saved_calls_go_on_after_a_stop(spark, tmp_path):
    import os

    log, path = str(tmp_path / "calls"), str(tmp_path / "replies")
    os.makedirs(log)
    # Made-up requests: symbol B fails for good at its fifth one.
    requests = spark.createDataFrame([(i, s) for i in range(12) for s in "AB"], "request_id long, symbol string")

    def service(stop_at):
        def call(request):
            name = f"{request['symbol']}{request['request_id']}"
            if name == stop_at:
                os._exit(1)
            with open(f"{log}/{name}", "a") as calls:
                calls.write("x")
            return (500, "no") if name == "B4" else (200, name)
        return call

    options = {"wait": lambda attempt: 0, "max_attempts": 2, "group": 3, "sleep": lambda seconds: None}
    with pytest.raises(Exception):
        fanout.call_saved(requests, service("A7"), path, **options)
    found = fanout.call_saved(requests, service(None), path, **options)
    calls = {name: os.path.getsize(f"{log}/{name}") for name in os.listdir(log)}
    assert set(calls) == {f"A{i}" for i in range(12)} | {f"B{i}" for i in range(5)} and calls["B4"] == 2
    # Only the round that was under way may be called again.
    assert {name for name, n in calls.items() if n > 1} <= {"A6", "A7", "A8", "B4"}
    assert sorted((r.symbol, r.request_id) for r in found.filter("status = 200").collect()) == \
        [("A", i) for i in range(12)] + [("B", i) for i in range(4)]


def test_replies_leave_before_all_calls_are_made():
    made = []

    def replies():
        for i in range(10):
            made.append(i)
            yield {"request_id": i, "body": "x" * 100, "request": ""}

    parts = fanout.in_parts(replies(), most_chars=250)
    assert list(next(parts)["request_id"]) == [0, 1, 2] and made == [0, 1, 2]
    assert [i for part in parts for i in part["request_id"]] == list(range(3, 10))
