import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import quality as quality_module
from panelcast.llm.common import held_out, read_corpus_table
from panelcast.llm.labelled import labelled_texts
from panelcast.llm.quality import corpus_quality, keep_good, quality
from panelcast.llm.quality_rules import DIRECTIONS, features, quality_rules, statistics
from panelcast.llm.toxicity import corpus_toxicity, toxicity
from panelcast.llm.trees import BoostedTrees, isotonic


def test_trees_learn_and_keep_directions():
    pick = np.random.default_rng(1)
    x = pick.normal(size=(3000, 3))
    y = ((x[:, 0] + np.sin(3 * x[:, 1]) > 0) ^ (pick.random(3000) < 0.05)).astype(float)
    model = BoostedTrees(x[:2000], y[:2000], [1, 0, 0])
    assert ((model.margin(x[2000:]) > 0) == y[2000:]).mean() > 0.88
    grid = np.repeat(x[:50], 40, axis=0)
    grid[:, 0] = np.tile(np.linspace(-3, 3, 40), 50)
    assert (np.diff(model.margin(grid).reshape(50, 40), axis=1) >= -1e-12).all()


def test_isotonic_rises():
    pick = np.random.default_rng(2)
    scores = pick.random(500)
    knots = isotonic(scores, (pick.random(500) < scores).astype(float))
    assert (np.diff(knots[0]) > 0).all() and (np.diff(knots[1]) >= 0).all()
    assert abs(np.interp(0.5, *knots) - 0.5) < 0.2


def test_isotonic_pools_equal_scores():
    x, share = isotonic(np.array([1.0, 1, 1, 1, 2, 2]), np.array([0.0, 1, 0, 0, 1, 1]))
    assert x[0] == 1 and (x[1:] == 2).all() and share[0] == 1.5 / 5


def test_statistics_equal_a_plain_count():
    pick = random.Random(4)
    for _ in range(200):
        text = "".join(pick.choice("ab  \n#|é\t") for _ in range(pick.randint(0, 80)))
        words = text.split()
        lines = [line for line in text.split("\n") if line.split()]
        triples = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        wanted = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                  sum(line in lines[:i] for i, line in enumerate(lines)), len(again)]
        assert statistics(text)[:5].tolist() == wanted


@pytest.mark.parametrize("query, label, rarer", [(corpus_quality, "quality", 0), (corpus_toxicity, "toxic", 1)])
def test_held_out_documents(spark, query, label, rarer):
    # The smaller tables hold out a dozen toxic documents only.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_corpus_table(spark, folder, "labels")
    rows = query(spark, folder).join(labels, "doc_id").filter("held_out").select("predicted", label).collect()
    told, true = ({i for i, row in enumerate(rows) if row[k] == rarer} for k in (0, 1))
    assert len(told & true) > 0.85 * len(true) > 0 and len(told & true) > 0.85 * len(told)


def test_contexts_equal_a_plain_sum(monkeypatch):
    monkeypatch.setattr(quality_module, "STRETCH", 7)
    pick, fixed = np.random.default_rng(3), np.vstack([quality_module.random_vectors(), np.zeros(quality_module.SIZE)])
    for n in (0, 1, 2, 7, 30):
        ids = pick.integers(0, 5, n)
        total, wanted = (np.zeros((quality_module.VECTORS + 1, quality_module.SIZE)) for _ in range(2))
        quality_module.add_contexts(total, ids, fixed)
        for i in range(n):
            for j in range(max(0, i - 2), min(n, i + 3)):
                wanted[ids[i]] += fixed[ids[j]] * (i != j)
        assert (total[:-1] == wanted[:-1]).all()


def test_rules_on_held_out_documents(spark, sf_mid):
    docs, labels = (read_corpus_table(spark, sf_mid, name) for name in ("documents", "labels"))
    out = held_out(F.col("doc_id"), 5, 0)
    found = quality_rules(docs, labelled_texts(docs, labels, "quality", ~out)).join(labels, "doc_id").filter(out)
    assert np.mean([row[0] == row[1] for row in found.select(F.col("passed").cast("int"), "quality").collect()]) > 0.9
    assert features(np.zeros((1, 9))).shape == (1, len(DIRECTIONS))


def test_odd_tables(spark, docs, no_docs, corpus):
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(40)] * 2, "doc_id long, quality int, toxic int")
    good = labelled_texts(docs, labels, "quality", F.lit(True))
    none = labelled_texts(docs, labels, "toxic", F.lit(True))
    assert good.count() == 40 and none.count() == 0
    for classify in (quality, toxicity, quality_rules):
        assert classify(docs, good).filter("score between 0 and 1").count() == len(corpus)
        assert classify(docs, none).filter("score = 0.5").count() == len(corpus)
        assert classify(no_docs, good).count() == 0
    kept = keep_good(docs, none)
    assert kept.columns == docs.columns and kept.count() == len(corpus)
