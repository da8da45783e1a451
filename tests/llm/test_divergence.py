import random
import re
from collections import Counter, defaultdict

import numpy as np

from panelcast.llm.divergence import corpus_source_divergence, probability, source_divergence, terms

SCALE = 1_000_000_000


def brute(rows, least, top):
    """All rows of the audit, by plain sums over every term."""
    words, having = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        words[lang or "", source or ""].update(found)
        having[lang or ""].update(set(found))
    out = set()
    for lang in {key[0] for key in words}:
        kept = [t for t, n in having[lang].items() if n >= least]
        sources = {s: c for (of, s), c in words.items() if of == lang}

        def p(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + SCALE * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q, ps = p(sum(sources.values(), Counter())), {s: p(c) for s, c in sources.items()}
        for s, counts in sources.items():
            pairs = [(-sum((ps[s][t] - ps[o][t]) ** 2 // (ps[s][t] + ps[o][t]) for t in kept), o) for o in sources if o != s]
            best = [(-((ps[s][t] - q[t]) ** 2 // (ps[s][t] + q[t])), t) for t in kept if counts[t] and ps[s][t] > q[t]]
            order = lambda x: (x[0], x[1].encode())
            for part, found in (("pair", sorted(pairs, key=order)), ("term", sorted(best, key=order)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def made_up_rows():
    pick = random.Random(2)
    words = ["the", "The", "ÉTÉ", "été", "日本", "a1b", "x-ray", "o'er"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = [(pick.choice(["en", "en", "de", None]), pick.choice(["hot", "hot", "hot", "b", "c", None]),
             " ".join(pick.choices(words, k=pick.randint(0, 60), weights=[1 / (i + 1) for i in range(len(words))]))) for _ in range(300)]
    return rows + [("en", "empty", None), ("fr", "few", "one two"), ("fr", "more", "one"), ("it", "alone", ""), rows[0], rows[0]]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, source string, text string, n long, terms string")
    for least, top in ((10, 10), (1, 3)):
        found = source_divergence(docs.repartition(5), least, top)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        found = list(map(tuple, found.collect()))
        assert len(found) == len(set(found)) and set(found) == brute(rows, least, top)


def test_terms_and_exact_probabilities():
    assert terms("The ÉTÉ, x2y _日本_\x85 [Z]") == [x.encode() for x in ("the", "ÉtÉ", "x", "y", "日本", "\x85", "z")]
    pick = random.Random(1)
    for _ in range(200):
        whole = pick.randint(1, 10 ** 13)
        n, v = pick.randint(0, whole), pick.randint(1, 10 ** 7)
        assert probability(np.int64(n), np.int64(whole), v) == 1 + SCALE * (n + 2) // (whole + 2 * v)


def test_odd_tables(spark, docs, no_docs, tmp_path):
    assert source_divergence(no_docs).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # A single source has no other to compare with, and does not differ from its language.
    assert corpus_source_divergence(spark, str(tmp_path)).count() == 0
