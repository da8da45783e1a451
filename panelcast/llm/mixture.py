"""Mix sources to target weights by taking whole documents, some of them more than once.

Each source gets a budget of words.  Documents are counted by source and exact length, and those counts decide how many
documents of each length the mix takes: an even share of every length first, then, for the words that are left, the
bounded knapsack that comes nearest.  Which documents of a length are taken follows from a seeded hash of theirs, so a
rerun takes the same ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import numbered, read_corpus_table, stored
from panelcast.session import ship_package

# Words that the knapsack fills at most; an even share and single long documents use up what is beyond.
KNAPSACK_WORDS = 1 << 20


def targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """``sources`` (``size`` and ``weight`` of each) with the ``target`` in words.

    The targets add up to ``share`` times all sizes, by weight; one that would be more than ``repeats`` times its source
    stops there, and the other sources share the excess by weight.  ``share`` must not exceed ``repeats``.
    """
    # One row for each source.  Full sources come first in this order, so sums over it find where they end.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    earlier, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rows = sources.withColumn("cap", F.col("size") * F.lit(float(repeats))).select(
        "*", (F.sum("size").over(Window.partitionBy()) * F.lit(share)
              - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))).alias("left"), F.sum("weight").over(rest).alias("weights"))
    full = F.col("cap") * F.col("weights") <= F.col("left") * F.col("weight")
    level = F.max(F.when(~full, F.struct(-F.col("cap") / F.col("weight"), F.col("left") / F.col("weights")))) \
        .over(Window.partitionBy())["col2"]
    return rows.select(*sources.columns, F.when(full, F.col("cap")).otherwise(level * F.col("weight")).alias("target"))


def chosen_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, so that their words come near ``budget``."""
    total = int(lengths @ counts)
    if not total:
        return np.zeros_like(counts)
    taken = np.array([int(n) * budget // total for n in counts], np.int64)
    left = budget - int(lengths @ taken)
    longest = np.argsort(-lengths, kind="stable")
    for i in longest:
        if left <= KNAPSACK_WORDS:
            break
        if taken[i] < counts[i] and lengths[i] <= left:
            taken[i] += 1
            left -= int(lengths[i])
    if left > KNAPSACK_WORDS:
        # All that remain are longer than that, so a single one comes nearest, or none.
        near = min((i for i in longest if taken[i] < counts[i]), key=lambda i: abs(int(lengths[i]) - left), default=None)
        if near is not None and abs(int(lengths[near]) - left) < left:
            taken[near] += 1
        return taken
    # By which length each sum was reached first; sums beyond twice the budget are further from it than nothing.
    by = np.full(2 * left + 1, -1, np.int32)
    by[0] = len(lengths)
    for i in longest:
        size = int(lengths[i])
        if by[left] >= 0:
            break
        if not 0 < size <= 2 * left:
            continue
        reached = np.flatnonzero(by >= 0)
        for _ in range(int(counts[i] - taken[i])):
            reached = reached[reached + size < len(by)] + size
            reached = reached[by[reached] < 0]
            if not len(reached):
                break
            by[reached] = i
    sums = np.flatnonzero(by >= 0)
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        taken[by[at]] += 1
        at -= int(lengths[by[at]])
    return taken


def _picks(lengths: DataFrame) -> DataFrame:
    """``lengths`` (``source``, ``size``, ``documents`` and the source's budget in ``words``) with ``picked`` of the documents."""

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        size, n = (table[c].to_numpy() for c in ("size", "documents"))
        picked = chosen_counts(size, n, table["words"][0].as_py())
        return pa.table([table["source"], table["size"], pa.array(picked, pa.int64())], ["source", "size", "picked"])

    ship_package(lengths.sparkSession)
    # A source has fewer distinct lengths than the root of twice its words, so its counts fit in a task.
    return lengths.groupBy("source").applyInArrow(work, "source string, size long, picked long")


def mix(docs: DataFrame, weight: Column, share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``weight`` gives a source's weight from ``source`` and ``rank`` (its place among all sources by code point, from 0,
    null last).  Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (see :func:`targets`) and
    ``copies``, at most ``repeats``.  Texts without words, null ones too, are never taken.  Every row counts as a document
    of its own, also if an id repeats.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    # "-" marks a null source; others start with "=".
    rows = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("source"), words.alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    rows = numbered(rows, ["source", "size"], ["draw", "doc_id"], "document-sizes")
    lengths = stored(rows.groupBy("source", "size").agg(F.count("*").alias("documents")), "source-lengths")
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("size"))
    rank = F.row_number().over(Window.orderBy(F.col("source") == "-", "source")) - 1
    sources = targets(sources.withColumn("rank", rank).withColumn("weight", weight.cast("double")), share, repeats)
    passes = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    sources = stored(sources.select("source", F.col("size").alias("source_size"), "target", passes.alias("passes"),
                                    F.round(F.col("target") - passes * F.col("size")).cast("long").alias("words")), "source-targets")
    picks = stored(_picks(lengths.join(sources, "source")), "picked-lengths").join(sources, "source")
    copies = F.when(F.col("size") > 0, F.col("passes") + (F.col("place") < F.col("picked")).cast("long")).otherwise(0)
    return rows.join(picks, ["source", "size"]).select(
        "doc_id", F.when(F.col("source") != "-", F.substring("source", 2, 1 << 30)).alias("source"), "size", "source_size",
        "target", copies.cast("int").alias("copies"))


def corpus_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with weights 3, 1 and 2 over the sources in turn."""
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("rank") % 3 + 1).cast("int"))
    return mix(read_corpus_table(spark, folder, "documents"), weight) \
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
