import random
import re

from xxhash import xxh64_intdigest

from panelcast.llm.simhash import forest, keep_one_of_each, near_duplicates, near_links


def brute(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=4):
    """Smallest key reachable over links, by repeated passes over all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_documents(spark, docs, no_docs, corpus):
    prints = {i: brute(text) for i, text in enumerate(corpus)}
    wanted = components(prints)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == wanted
    kept = keep_one_of_each(docs.union(docs.filter("doc_id < 30")))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted.values()))
    assert near_duplicates(no_docs).count() == 0


def test_links_connect_all_near_fingerprints(spark):
    pick = random.Random(5)
    prints = [pick.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        prints.append(prints[pick.randrange(len(prints))] ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))))
    keys = sorted(set(prints))
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in keys], "fingerprint long")
    label = {p: p for p in keys}
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in near_links(table).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    for _ in keys:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components({p: p for p in keys})


def test_forest_is_no_larger_than_its_group():
    import numpy as np

    prints = np.array([7 ^ 1 << b for b in range(60)], np.uint64)
    assert len(forest(prints, 4)) == 59
