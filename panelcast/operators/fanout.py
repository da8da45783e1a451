"""Fan-out of requests to outside services with retries, saved as raw reply rows.

A request table (one row per call to make) is hash-partitioned by symbol and
sorted within partitions, then ``mapInPandas`` walks each symbol's requests in
order, calling an injected provider.  ``concurrency`` partitions call at once.  Every attempt becomes one output row (request id, attempt,
status, body, time), so replies are saved once and all later parsing reads the
saved table instead of calling the service again.

Stop rules follow the services' semantics: the limit is shared by all callers,
so a rate-limit reply (429) ends all remaining calls of its task when
``stop_on_rate_limit`` is set.  A request
that fails all its attempts ends the run for that symbol, so a resumed run
leaves no hole behind a failure.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import ship_package
from panelcast.sources.tables import append_rows, materialize, read_written

# A provider takes one request (a dict of the request row and the number of the ``attempt``) and returns (status, body), or
# (status, body, time) if it was answered at another time than now.
Provider = Callable[[dict], tuple]

REPLY_SCHEMA = ("reply_id BIGINT, request_id BIGINT, symbol STRING, attempt INT, status INT, fetched_at TIMESTAMP, body STRING, "
                "request STRING")

# Reply ids hold, from the top, the load's second since 2020, its partition and the call's place in it.  They are
# unique over all symbols and loads, and grow with the calls of one symbol.
EPOCH, PARTITION_BITS, CALL_BITS = 1_577_836_800, 13, 20
_last_load = 0

# Replies leave a task in tables of about this many characters, so that it never holds the bodies of a whole batch of requests.
PART_CHARS = 4_000_000


def _next_load() -> int:
    """This second, or the one after the last load's if that was as late, so that no two loads share one."""
    global _last_load
    _last_load = max(int(time.time()) - EPOCH, _last_load + 1)
    return _last_load


def linear_backoff(step: float) -> Callable[[int], float]:
    """Wait ``step * attempt`` seconds before the next attempt."""
    return lambda attempt: step * attempt


def in_parts(replies: Iterable[dict], most_chars: int = PART_CHARS) -> Iterator[pd.DataFrame]:
    """The replies in order, as tables that each end with the reply that brings their bodies to ``most_chars``."""
    part, chars = [], 0
    for reply in replies:
        part.append(reply)
        chars += len(reply["body"] or "") + len(reply["request"])
        if chars >= most_chars:
            yield pd.DataFrame(part)
            part, chars = [], 0
    if part:
        yield pd.DataFrame(part)


def call_all(requests: DataFrame, provider: Provider, max_attempts: int, wait: Callable[[int], float],
             stop_on_rate_limit: bool = False, retry_if: Callable[[int, str], bool] | None = None,
             sleep: Callable[[float], None] = time.sleep, concurrency: int | None = None,
             stop_on_failure: bool = True) -> DataFrame:
    """Call ``provider`` for every request row; one output row per attempt.

    ``requests`` must have ``request_id`` (the call order within a run) and
    ``symbol`` (the run: a stop ends the rest of that symbol's requests); all
    its columns are passed to the provider.  ``retry_if(status, body)`` decides
    whether an answer is a failure worth retrying (default: status other than 200).
    ``concurrency`` is the number of tasks that call at once (default: the cluster's task slots).  Without
    ``stop_on_failure`` a failed request does not end its symbol's run.  List columns of a request are not saved with it.
    """
    retry_if = retry_if or (lambda status, body: status != 200)
    columns = requests.columns
    concurrency = min(concurrency or requests.sparkSession.sparkContext.defaultParallelism, 1 << PARTITION_BITS)
    load = _next_load() << PARTITION_BITS + CALL_BITS

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        stopped: set[str] = set()
        limited, reply_id = False, load + (TaskContext.get().partitionId() << CALL_BITS)
        for batch in batches:
            for request in batch.sort_values(["symbol", "request_id"]).to_dict("records"):
                symbol = request["symbol"]
                if limited or symbol in stopped:
                    continue
                payload = {c: request[c] for c in columns}
                shown = str({c: value for c, value in payload.items() if not isinstance(value, (list, np.ndarray))})
                for attempt in range(1, max_attempts + 1):
                    try:
                        status, body, *when = provider(payload | {"attempt": attempt})
                    except Exception as exc:  # a transport error counts as a failed attempt
                        status, body, when = 599, f"{type(exc).__name__}: {exc}", []
                    reply_id += 1
                    yield {"reply_id": reply_id, "request_id": request["request_id"], "symbol": symbol, "attempt": attempt,
                           "status": int(status), "fetched_at": when[0] if when else dt.datetime.now(dt.timezone.utc),
                           "body": body, "request": shown}
                    if status == 429 and stop_on_rate_limit:
                        limited = True
                        break
                    if not retry_if(status, body):
                        break
                    if attempt < max_attempts:
                        sleep(wait(attempt))
                    elif stop_on_failure:
                        stopped.add(symbol)

    ship_package(requests.sparkSession)
    ordered = requests.repartition(concurrency, "symbol").sortWithinPartitions("symbol", "request_id")
    return ordered.mapInPandas(lambda batches: in_parts(answers(batches)), REPLY_SCHEMA)


def call_saved(requests: DataFrame, provider: Provider, path: str, max_attempts: int, wait: Callable[[int], float],
               group: int = 20, stop_on_rate_limit: bool = False,
               retry_if: Callable[[int, str], bool] | None = None, stop_on_failure: bool = True, **options) -> DataFrame:
    """:func:`call_all` whose replies are saved to the table at ``path`` while the calls go on; returns that table.

    Calls are made in rounds of at most ``group`` requests for each symbol, and each round's replies are added to the table
    before the next begins.  Started again with the same table, it goes on after the last saved round, so a stop costs
    one round of repeated calls at most.  A request that failed, and those it stopped, are final as well: a later download
    gets a table of its own.
    """
    spark = requests.sparkSession
    requests = materialize(spark, requests, "requests")
    retry = F.udf(lambda status, body: bool((retry_if or (lambda s, _: s != 200))(status, body)), "boolean", useArrow=False)
    while True:
        saved = read_written(spark, path, REPLY_SCHEMA)
        if stop_on_rate_limit and not saved.filter("status = 429").isEmpty():
            return saved
        failed = saved.filter(F.lit(stop_on_failure) & (F.col("attempt") == max_attempts) & retry("status", "body")).select("symbol").distinct()
        open_ = requests.join(saved.select("symbol", "request_id").distinct(), ["symbol", "request_id"], "left_anti") \
            .join(failed, "symbol", "left_anti")
        place = F.row_number().over(Window.partitionBy("symbol").orderBy("request_id"))
        now = open_.withColumn("_place", place).filter(F.col("_place") <= group).select(*requests.columns)
        replies = call_all(now, provider, max_attempts, wait, stop_on_rate_limit, retry_if, stop_on_failure=stop_on_failure,
                           **options)
        if not append_rows(replies, path):
            return saved


def successful_prefix(replies: DataFrame, order: str = "request_id") -> DataFrame:
    """Keep each symbol's successful replies that come before its first failed request.

    A request fails when none of its attempts succeeded; results after it are
    dropped so that resuming from the last kept result leaves no hole.
    """
    per_request = replies.groupBy("symbol", order).agg(F.max(F.col("status") == 200).alias("ok"))
    first_fail = per_request.filter(~F.col("ok")).groupBy("symbol").agg(F.min(order).alias("first_fail"))
    good = replies.filter(F.col("status") == 200).join(first_fail, "symbol", "left")
    return good.filter(F.col("first_fail").isNull() | (F.col(order) < F.col("first_fail"))).drop("first_fail")
