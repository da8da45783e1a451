"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by multi-index hashing: the 64 bits are cut into segments, and two
fingerprints within the distance must be closer still in at least one of them.  Each fingerprint is listed under every
value in a small ball around its segments, and the full distance is checked only among those that share a value.
Equal fingerprints are merged first, and each list passes on a spanning forest of its links, never all pairs, so large
groups of copies stay cheap.  The documents reachable from one another form a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import map_arrow, read_corpus_table, stored, texts
from panelcast.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; A-Z are lower-cased, and a text without words has 0."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - size + 1)].tolist()
    ends = (ends[size - 1:] if len(words) > size else ends[-1:]).tolist()
    hashes = np.array([xxh64_intdigest(joined[a: b - 1], 42) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at: at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every whole text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), size) for text in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_arrow(texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")), work,
                     "doc_id long, fingerprint long")


def ball(distance: int) -> list[tuple[int, int]]:
    """Shift and bit change of every key that a fingerprint is listed under.

    Of two fingerprints within ``distance``, one half of the bits differs in at most ``distance // 2`` places.  Both
    sides list the values around their own half, so that they meet in the middle and small balls are enough.
    """
    radius = (distance // 2 + 1) // 2
    return [(shift, sum(1 << bit for bit in bits)) for shift in (0, 32) for r in range(radius + 1)
            for bits in combinations(range(32), r)]


def forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all links within ``distance`` do, fewer than fingerprints."""
    label, links = np.arange(len(prints)), []
    for at in range(len(prints)):
        others = np.flatnonzero(label != label[at])
        if not len(others):
            break
        near = others[np.bitwise_count(prints[others] ^ prints[at]) <= distance]
        if len(near):
            joined, first = np.unique(label[near], return_index=True)
            links.extend((at, int(near[i])) for i in first)
            label[np.isin(label, joined)] = label[at]
    return links


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints, enough to connect all that lie within ``distance`` bits of one
    another directly or through others."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            for shift, change in ball(distance):
                key = (own >> np.uint64(shift) & np.uint64(0xFFFFFFFF)) ^ np.uint64(change | (shift << 32))
                yield pa.record_batch([pa.array(key.view(np.int64)), batch["fingerprint"]], ["key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = own = np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                key, own = (np.append(held, batch[name].to_numpy(zero_copy_only=False))
                            for held, name in ((key, "key"), (own, "fingerprint")))
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
            sizes = np.diff(np.append(starts, len(key)))
            # The last list may go on in the next batch.
            done = len(starts) - (batch is not None and len(starts) > 0)
            whole = int(starts[done]) if done < len(starts) else len(key)
            starts, sizes, prints = starts[:done], sizes[:done], own.view(np.uint64)
            two = starts[sizes == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance]
            links = [np.stack([own[two], own[two + 1]])]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                pairs = forest(prints[start: start + size], distance)
                links.append(own[start + np.array(pairs, np.int64).reshape(-1, 2).T])
            a, b = np.unique(np.sort(np.concatenate(links, axis=1), axis=0), axis=1)
            key, own = key[whole:], own[whole:]
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = map_arrow(prints.select("fingerprint").distinct(), listed, "key long, fingerprint long")
    return map_arrow(keyed.repartition("key").sortWithinPartitions("key"), linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest ``doc_id`` reachable over links) of every document.

    Texts without words share fingerprint 0, which links like any other.  A null ``doc_id`` is never a component's id
    unless all of its documents lack one.
    """
    own = stored(fingerprints(docs, size), "document-fingerprints")
    first = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(own, distance))
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    component = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return own.join(rooted.join(component, "root").select("fingerprint", "component_id"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` count as one document, of which one row stays; rows without one all stay.
    """
    extra = near_duplicates(docs, size, distance).filter("doc_id != component_id").select("doc_id")
    row = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.uuid())).orderBy("text")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns, F.row_number().over(row).alias("_row")) \
        .filter("_row = 1").drop("_row")


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read_corpus_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
