import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.mixture import chosen_counts, corpus_mixture, mix, targets


def shared(sizes, weights, share, repeats):
    """Targets by sharing out again and again, as one would by hand."""
    out, open_ = {}, set(range(len(sizes)))
    while open_:
        left = share * sum(sizes) - sum(out.values())
        parts = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = {i for i in open_ if parts[i] > repeats * sizes[i]}
        if not over:
            return out | parts
        out |= {i: repeats * sizes[i] for i in over}
        open_ -= over
    return out


def test_targets_share_the_excess(spark):
    pick = random.Random(5)
    for share, repeats in ((1.5, 2), (0.7, 1), (2.0, 2)):
        sizes = [0, 0, *(pick.choice([10, 400, 5000, 100_000]) * pick.randint(1, 9) for _ in range(25))]
        weights = [pick.randint(1, 4) for _ in sizes]
        rows = [(f"{i:02}", size, float(w)) for i, (size, w) in enumerate(zip(sizes, weights))]
        found = targets(spark.createDataFrame(rows, "source string, size long, weight double"), share, repeats)
        assert {int(r.source): r.target for r in found.collect()} == pytest.approx(shared(sizes, weights, share, repeats))


def test_counts_come_as_near_as_possible():
    pick = random.Random(3)
    for _ in range(200):
        lengths = np.array(sorted(pick.sample(range(1, 40), 4)))
        counts = np.array([pick.randint(1, 3) for _ in lengths])
        budget = pick.randint(0, int(lengths @ counts))
        taken = chosen_counts(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        even = counts * budget // (lengths @ counts)
        reachable = [lengths @ x for x in itertools.product(*(range(a, b + 1) for a, b in zip(even, counts)))]
        assert abs(lengths @ taken - budget) == min(abs(x - budget) for x in reachable)
    # Texts too long for the knapsack: the mix is off by less than one of them.
    lengths = np.array([3, 7_000_000, 9_000_000])
    assert abs(lengths @ chosen_counts(lengths, np.array([1, 1, 1]), 8_600_000) - 8_600_000) < 7_000_000


def test_sources_meet_their_targets(spark, tmp_path):
    pick = random.Random(9)
    # Made-up texts: a hot source whose documents mostly have one length, a null source, one without words, one long text.
    rows = [(i, " ".join("w" * pick.randint(1, 9) for _ in range(50 if i % 3 else pick.randint(1, 90))),
             "big" if i % 3 else pick.choice(["a", "b", None])) for i in range(900)]
    rows += [(900, None, "z"), (901, " \t\n", "z"), (902, "x " * 30_000, "é"), (5, rows[5][1], "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    docs.withColumn("rank", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_mixture(spark, str(tmp_path)).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id, r["size"]) for r in found) == sorted((i, size(text)) for i, text, _ in rows)
    source = {i: s for i, _, s in rows}
    names = ["a", "b", "big", "z", "é", None]
    sizes = [sum(size(t) for _, t, s in rows if s == name) for name in names]
    wanted = shared(sizes, [3, 1, 2, 3, 1, 2], 1.5, 2)
    taken = dict.fromkeys(names, 0)
    for r in found:
        k = names.index(source[r.doc_id])
        assert (r.source_size, r.target) == (sizes[k], pytest.approx(wanted[k]))
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[source[r.doc_id]] += r.taken
    for k, name in enumerate(names):
        # One long text can only be taken whole, and texts of 50 words in steps of 50.
        assert abs(taken[name] - wanted[k]) <= {"é": 15_000, "big": 25}.get(name, 2), name
    assert sorted(map(tuple, corpus_mixture(spark, str(tmp_path)).collect())) == sorted(map(tuple, found))


def test_odd_tables(spark, docs, no_docs):
    assert mix(no_docs, F.lit(1)).count() == 0
    assert mix(docs, F.lit(1)).count() == docs.count()
