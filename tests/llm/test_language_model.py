import math
import random
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm.language_model import (
    DISCOUNT, PARENT_DISCOUNT, PARENT_STRENGTH, STRENGTH, corpus_scores, distinct, draw_tables, score_corpus,
    table_chances,
)


def test_tables_follow_their_distribution():
    ways, pull, seats = table_chances(), 0.7, {}
    # All ways to seat five customers one after another: a table of n customers weighs n less the discount.
    frontier = Counter({(1,): pull})
    for _ in range(4):
        grown = Counter()
        for tables, weight in frontier.items():
            grown[tables + (1,)] += weight * pull
            for i, n in enumerate(tables):
                grown[tables[:i] + (n + 1,) + tables[i + 1:]] += weight * (n - DISCOUNT)
        frontier = grown
    for tables, weight in frontier.items():
        seats[len(tables)] = seats.get(len(tables), 0) + weight
    mean = sum(t * w for t, w in seats.items()) / sum(seats.values())
    keys = np.random.default_rng(0).integers(0, 2 ** 63, 40000).astype(np.uint64)
    drawn = draw_tables(np.full(40000, 5.0), np.full(40000, pull), keys, ways, 0)
    assert abs(drawn.mean() - mean) < 0.02
    assert draw_tables(np.array([0.0, 1, 1e6]), np.full(3, pull), keys[:3], ways, 0)[:2].tolist() == [0, 1]


def test_frequent_dishes_have_as_many_tables_as_their_distribution():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 5000).astype(np.uint64)
    tables = np.arange(3001)
    for discount in (DISCOUNT, PARENT_DISCOUNT):
        seating, ways = table_chances(discount), np.where(tables == 1, 0, -np.inf)
        for customers in range(1, 3001):
            if customers in (49, 200, 3000):
                for pull in (0.1, 10, 100, 1000, 1e5):
                    odds = ways + tables * np.log(pull)
                    share = np.exp(odds - odds.max()) / np.exp(odds - odds.max()).sum()
                    mean = share @ tables
                    spread = (share @ (tables - mean) ** 2) ** 0.5
                    drawn = draw_tables(np.full(5000, float(customers)), np.full(5000, pull), keys, seating, 0)
                    assert abs(drawn.mean() - mean) < 0.05 * spread, (discount, customers, pull)
                    assert abs(drawn.std() - spread) < 0.1 * spread, (discount, customers, pull)
            stay = np.log(np.maximum(customers - discount * tables, 1e-300))
            stay[customers + 1:] = -np.inf
            ways = np.logaddexp(np.append(-np.inf, ways[:-1]), ways + stay)


def test_probabilities_of_all_texts_add_up_to_one(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choice("aab") + pick.choice("  c ") for _ in range(pick.randint(0, 4))) for _ in range(40)]
    # Every text of up to six words over the three known ones and an unknown one.
    known = sorted({w for t in texts for w in t.split()})
    every = [" ".join(words) for n in range(6) for words in product([*known, "new"], repeat=n)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + every)], "doc_id long, text string").repartition(3)
    found = score_corpus(docs, F.col("doc_id") < len(texts)).collect()
    counts = Counter(w for t in texts for w in [*t.split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for row in found:
        words = [*(texts + every)[row.doc_id].split(), None]
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(w in counts for w in words)
        assert abs(row.base_score - sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)) < 1e-9
    share = sum(10 ** row.score for row in found if row.doc_id >= len(texts))
    assert 0.75 < share < 1


def plain_scores(train, texts, sweeps=60):
    """Scores by a sampler that takes one customer at a time from its table and seats it again."""
    pick, kinds = random.Random(3), len({w for text in train for w in text})
    rooms, parent = {}, {}

    def parent_chance(w):
        tables = [n for sizes in parent.values() for n in sizes]
        own = parent.get(w, [])
        new = (PARENT_STRENGTH + PARENT_DISCOUNT * len(tables)) / (kinds + 1)
        return (sum(own) - PARENT_DISCOUNT * len(own) + new) / (PARENT_STRENGTH + sum(tables))

    def chance(u, w):
        room = rooms.get(u, {})
        own, tables = room.get(w, []), [n for sizes in room.values() for n in sizes]
        left = (STRENGTH + DISCOUNT * len(tables)) * parent_chance(w)
        return (sum(own) - DISCOUNT * len(own) + left) / (STRENGTH + sum(tables)), left

    def sit(sizes, discount, left):
        at = pick.choices(range(len(sizes) + 1), [*(n - discount for n in sizes), left])[0]
        if at == len(sizes):
            sizes.append(0)
        sizes[at] += 1
        return sizes[at] == 1

    def leave(sizes):
        at = pick.choices(range(len(sizes)), sizes)[0]
        sizes[at] -= 1
        return not sizes[at] and sizes.pop(at) == 0

    def parent_left():
        return (PARENT_STRENGTH + PARENT_DISCOUNT * sum(map(len, parent.values()))) / (kinds + 1)

    customers, total = [(u, w) for text in train for u, w in zip([None, *text], text)], np.zeros(len(texts))
    for sweep in range(sweeps):
        for u, w in customers:
            sizes = rooms.setdefault(u, {}).setdefault(w, [])
            if sweep and leave(sizes):
                leave(parent[w])
            if sit(sizes, DISCOUNT, chance(u, w)[1]):
                sit(parent.setdefault(w, []), PARENT_DISCOUNT, parent_left())
        if sweep >= sweeps // 2:
            total += [sum(math.log10(chance(u, w)[0]) for u, w in zip([None, *text], text)) for text in texts]
    return total / (sweeps - sweeps // 2)


def test_scores_are_near_those_of_a_plain_sampler(spark):
    pick = random.Random(2)
    texts = []
    for _ in range(60):
        words = ["w0"]
        while len(words) < 12:
            # Each word is mostly followed by the next two.
            words.append(f"w{(int(words[-1][1:]) + pick.choice([1, 1, 1, 2, 7])) % 15}")
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = [r.score for r in score_corpus(docs, F.col("doc_id") < 40).orderBy("doc_id").collect()]
    plain = plain_scores([[*t, None] for t in texts[:40]], [[*t, None] for t in texts])
    assert abs(sum(found[40:]) / sum(plain[40:]) - 1) < 0.02
    assert np.mean(np.abs(found - plain)) < 0.03 * abs(np.mean(plain))


def test_held_out_texts(spark, sf_mid):
    rows = corpus_scores(spark, sf_mid).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > 0.95 * rows[1]


def test_odd_tables(spark, docs, no_docs, corpus):
    assert score_corpus(no_docs, F.lit(True)).count() == 0
    assert score_corpus(docs, F.lit(True)).filter("score < 0").count() == len(corpus)
    assert score_corpus(docs, F.lit(False)).filter("n_known = 0 and train_tokens = 0").count() == len(corpus)


def test_distinct_keys_equal_numpys():
    pick = np.random.default_rng(5)
    # Small numbers agree in all leading bits.
    for top, n in ((5, 0), (5, 1), (5, 3000), (2 ** 40, 3000), (2 ** 64, 3000)):
        keys = pick.integers(0, top, n, dtype=np.uint64)[pick.integers(0, max(n, 1), 2 * n)]
        for found, wanted in zip(distinct(keys), np.unique(keys, return_index=True, return_inverse=True)):
            assert found.tolist() == wanted.tolist()
