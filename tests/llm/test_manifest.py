import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from panelcast.llm import manifest


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout, i=None):
    """The top of a tree, and the siblings on the way up from node ``i``."""
    beside = []
    while len(nodes) > 1:
        if i is not None:
            start = i - i % fanout
            beside += nodes[start:i] + nodes[i + 1:start + fanout]
            i //= fanout
        nodes = [hashed(*nodes[at:at + fanout]) for at in range(0, len(nodes), fanout)]
    return nodes[0], beside


def brute(leaves, fanout):
    """(doc_id, part, leaf, found) rows to (subroot, root, proof, root with the found leaf)."""
    parts = {}
    for row in sorted(leaves, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], r[2], r[3])):
        parts.setdefault(row[1], []).append(row)
    tops = [climb([r[2] for r in rows], fanout)[0] for rows in parts.values()]
    out = []
    for k, rows in enumerate(parts.values()):
        nodes = [r[2] for r in rows]
        root, upper = climb(tops, fanout, k)
        for i, row in enumerate(rows):
            changed = climb([*nodes[:i], row[3], *nodes[i + 1:]], fanout)[0]
            proof = hashed(*climb(nodes, fanout, i)[1], *upper)
            folded = climb([*tops[:k], changed, *tops[k + 1:]], fanout)[0]
            out.append((row[0], row[2], tops[k], root, proof, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("fanout, block", [(2, 8), (3, 10)])
def test_equals_brute_force(spark, fanout, block):
    # Made-up parts of many sizes, some of several blocks.
    sizes = {None: 5, "": 1, "de": 2, "en": 131, "é": 64, "fr": 17}
    rows = [(i * 7 % 1009, part, hashed(str(part), str(i)), hashed(str(part), str(i), "x" * (i % 3 == 0)))
            for part, n in sizes.items() for i in range(n)]
    rows += rows[10:12]
    leaves = spark.createDataFrame(rows, "doc_id long, part string, leaf string, found string").repartition(5)
    found = manifest.proofs(leaves, fanout, block)
    assert sorted(map(tuple, found.collect())) == brute(rows, fanout)


def test_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("é", None)], "a string, b string")
    found = [r[0] for r in rows.select(manifest.digest([F.col("a"), F.col("b")])).collect()]
    assert found == [hashed(x) for x in ("-2:ab", "0:2:ab", "1:a1:b", "2:é-")]


def test_changed_documents_fail(spark, docs, no_docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.corpus_manifest(spark, str(tmp_path)).collect()
    assert len(found) == docs.count() and len({r.root for r in found}) == 1
    has_length = {r.doc_id for r in docs.filter("n_chars is not null").collect()}
    for row in found:
        assert row.verified == (row.doc_id not in has_length or zlib.crc32(str(row.doc_id).encode()) % 7 != 0)
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert manifest.corpus_manifest(spark, f"{tmp_path}/none").count() == 0
