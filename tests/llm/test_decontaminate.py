import re

import pytest

from panelcast.llm.decontaminate import cut_words, decontaminate, find_contamination


def brute(text, items, size=13):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, names = set(), set()
    for name, item in items:
        own = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        n = min(size, len(own))
        for a in range(len(own) - n + 1 if own else 0):
            for b in range(len(words) - n + 1):
                if words[b: b + n] == own[a: a + n]:
                    hit |= set(range(b, b + n))
                    names.add(name)
    return len(words), hit, sorted(names)


@pytest.fixture
def benchmark(corpus):
    long = [t for t in corpus if t and 40 < len(t.split()) < 200]
    return [("10", " ".join(long[0].split()[5:30])), ("9", long[1].upper()), ("short", "a B; c"), ("none", "..."),
            ("null", None), ("9", long[1].upper()), ("both", " ".join(long[0].split()[10:26]))]


def test_equals_brute_force(spark, docs, corpus, benchmark, monkeypatch):
    table = spark.createDataFrame(benchmark, "item_id string, text string")
    for limit in (4 << 20, 400):  # one pass, then several
        monkeypatch.setattr("panelcast.llm.decontaminate.PASS_BYTES", limit)
        found = {row.doc_id: row._found for row in find_contamination(docs, table).collect()}
        assert len(found) == len(corpus)
        for i, text in enumerate(corpus):
            if text is None or len(text) < 20000:
                n, hit, names = brute(text, benchmark)
                spans = {w for h in found[i]["hits"] for w in range(h["first"], h["last"] + 1)}
                assert (found[i].n_words, spans, found[i]["items"]) == (n, hit, names)


def test_removal(spark, docs, no_docs, corpus, benchmark):
    table = spark.createDataFrame(benchmark, "item_id string, text string")
    left = decontaminate(docs, table)
    bad = {i for i, t in enumerate(corpus) if len(t or "") < 20000
           and 0 < 20 * len(brute(t, benchmark)[1]) >= brute(t, benchmark)[0]}
    assert left.columns == docs.columns and bad
    assert {row.doc_id for row in left.collect()} == set(range(len(corpus))) - bad
    clash = docs.withColumn("_found", docs.lang)
    assert {tuple(row) for row in decontaminate(clash, table).select("doc_id", "_found").collect()} == \
        {(row.doc_id, "en") for row in left.collect()}
    cut = {row.doc_id: row.text for row in decontaminate(docs, table, spans=True).collect()}
    assert len(cut) == len(corpus) and all(not brute(cut[i], benchmark)[1] for i in bad)
    assert decontaminate(no_docs, table).count() == 0
    assert decontaminate(docs, table.limit(0)).count() == len(corpus)


def test_cut_words():
    assert cut_words("Keep this, drop THESE words. And stay", [{"first": 2, "last": 4}]) == "Keep this, . And stay"
