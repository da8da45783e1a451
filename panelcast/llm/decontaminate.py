"""Find and remove benchmark passages in training documents.

The benchmark's word windows go to every worker as a hash set.  Each document is scanned once: only stretches of words
that all occur in the benchmark are hashed, and every hash that is found is verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm.common import map_arrow, read_corpus_table, renamed, stored
from panelcast.session import ship_package

# Words are runs of a-z, 0-9 and all characters beyond ASCII, after lower-casing A-Z.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
WINDOW = 13
# Benchmark text that one pass sends to the workers; larger benchmarks take several passes over the documents.
PASS_BYTES = 4 << 20
WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                   ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])


def words(text: str) -> list[bytes]:
    return text.encode().translate(WORDS).split()


class Windows:
    """Hash set of the windows of benchmark items, grouped by their length in words."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.ids: dict[bytes, int] = {}
        grouped: dict[int, dict[bytes, set[str]]] = {}
        for name, text in items:
            found = [self.ids.setdefault(word, len(self.ids) + 1) for word in words(text)]
            length = min(size, len(found))
            for at in range(len(found) - length + 1 if found else 0):
                key = np.array(found[at: at + length], np.uint32).tobytes()
                grouped.setdefault(length, {}).setdefault(key, set()).add(name)
        self.by_length = {n: (np.unique(self.hashes(np.frombuffer(b"".join(w), np.uint32), n)[::n]), w)
                          for n, w in grouped.items()}

    @staticmethod
    def hashes(ids: np.ndarray, length: int) -> np.ndarray:
        """A hash of each window of ``length`` ids."""
        out = np.zeros(len(ids) - length + 1, np.uint64)
        for at in range(length):
            out = out * np.uint64(0x9E3779B97F4A7C15) + ids[at: at + len(out)]
        return out

    def scan(self, text: str) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which of them lie in a window of the benchmark, and the items whose windows occur."""
        found = words(text)
        ids = np.fromiter(map(self.ids.get, found, [0] * len(found)), np.uint32, len(found))
        hit, items = np.zeros(len(ids), bool), set()
        known = np.flatnonzero(np.diff(np.concatenate([[0], ids != 0, [0]]).astype(np.int8)))
        for first, last in known.reshape(-1, 2):
            for length, (hashes, windows) in self.by_length.items():
                if last - first < length:
                    continue
                stretch = ids[first:last]
                wanted = self.hashes(stretch, length)
                place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
                for at in np.flatnonzero(hashes[place] == wanted):
                    if names := windows.get(stretch[at: at + length].tobytes()):
                        hit[first + at: first + at + length] = True
                        items |= names
        return len(ids), hit, items


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of bounded size, one at a time, each small enough to send to every worker."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce("text", F.lit("")).alias("text")).dropDuplicates()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PASS_BYTES) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for n in range(parts):
        yield [tuple(row) for row in (items.filter(part == n) if parts > 1 else items).collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``_found``: its number of words, the stretches of words that lie
    in occurrences of benchmark windows (``hits``, first and last word, counted from 0), and the ids of the ``items``
    they come from, sorted as strings.

    A window is ``window`` consecutive words of one item; a shorter item is one window.  Null texts have no words, and
    items without words or an empty benchmark hit nothing.  A null item id counts as an empty one.
    """
    out = docs.drop("_found")
    for n, items in enumerate(_passes(benchmark)):
        if n:
            # Each pass is a job of its own, so that no worker holds the windows of two.
            out = stored(out, "contamination")
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast(Windows(items, window))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, later=n > 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for at, text in enumerate(batch["text"]):
                    count, hit, names = shared.value.scan(text.as_py() or "")
                    if later:
                        before = batch["_found"][at].as_py()
                        names |= set(before["items"])
                        for x in before["hits"]:
                            hit[x["first"]: x["last"] + 1] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))).reshape(-1, 2)
                    found.append({"n_words": count, "items": sorted(names),
                                  "hits": [{"first": int(a), "last": int(b) - 1} for a, b in edges]})
                kept = [name for name in batch.schema.names if name != "_found"]
                yield pa.record_batch([*(batch[name] for name in kept), pa.array(found, FOUND)], [*kept, "_found"])

        schema = T.StructType([*docs.drop("_found").schema.fields, T.StructField("_found", from_arrow_type(FOUND))])
        out = map_arrow(out, scan, schema)
    return out


def n_hit():
    """Number of hit words that :func:`find_contamination` reports."""
    return F.aggregate("_found.hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)


def is_contaminated():
    """A document is contaminated if a twentieth of its words or more are hit."""
    return (n_hit() > 0) & (n_hit() * 20 >= F.col("_found.n_words"))


def cut_words(text: str | None, hits: list[dict]) -> str | None:
    """The text without the given stretches of words, with one space in place of each."""
    if not hits:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for hit in hits:
        out.append(text[at: places[hit["first"]][0]].rstrip(" "))
        at = places[hit["last"]][1]
    return " ".join([*out, text[at:].lstrip(" ")]).strip(" ")


def decontaminate(docs: DataFrame, benchmark: DataFrame, spans: bool = False) -> DataFrame:
    """Remove contaminated documents, or with ``spans`` cut the hit words out of every text and keep all documents.

    Returns the columns of ``docs``; texts without hits stay as they are.
    """
    found = find_contamination(renamed(docs), benchmark)
    if not spans:
        return found.filter(~is_contaminated()).drop("_found").toDF(*docs.columns)
    ship_package(docs.sparkSession)
    cut = F.udf(lambda text, hits: cut_words(text, hits), "string")
    return found.withColumn("text", cut("text", "_found.hits")).drop("_found").toDF(*docs.columns)


def corpus_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark passages, how many of their words do, and a digest of the items concerned."""
    found = find_contamination(read_corpus_table(spark, folder, "documents").select("doc_id", "text"),
                               read_corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "_found.n_words", n_hit().alias("n_hit"),
                        F.size("_found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "_found.items"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
