"""How far the sources of each language differ in their words.

Texts are indexed in memory in one pass: a task counts terms by language and source until its counts fill the memory
they may take, then writes them out as a run sorted by term and starts anew.  Runs are dealt by a hash of the term, and
a heap merges those of each shard into the final frequencies.  Term probabilities are smoothed, so a term that neither
of two sources has adds the same amount for every such term; the terms that occur are then streamed once more to correct
that sum for each pair of sources.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import map_arrow, read_corpus_table, stored

# Counts, and bytes of text behind them, that a task keeps before it writes a run.
RUN_COUNTS, RUN_BYTES = 500_000, 256 << 20
# Terms of a merged block; merged postings of a block that are laid out as a table at once.
BLOCK_TERMS, TABLE_CELLS = 4096, 1 << 20
# Hash shards for each shuffle partition: a shard's runs are merged in memory.
SHARDS = 8
# Probabilities are in units of one in this many.
SCALE = 1_000_000_000

# Small ASCII letters and all bytes of other characters stay; everything else becomes a space.
TERM_BYTES = bytes(b if b > 127 or ord("a") <= b <= ord("z") else ord(" ") for b in range(256))

# Postings of sorted terms: how many documents have each term, and for `width` of the sources in turn, the source (an index
# into `names`) and the term's occurrences there.
POSTINGS = ("lang string, terms array<binary>, documents array<long>, width array<int>, names array<string>, "
            "source array<int>, n array<long>")
POSTINGS_ARROW = [("lang", pa.string()), ("terms", pa.list_(pa.binary())), ("documents", pa.list_(pa.int64())),
                  ("width", pa.list_(pa.int32())), ("names", pa.list_(pa.string())), ("source", pa.list_(pa.int32())),
                  ("n", pa.list_(pa.int64()))]


def terms(text: str) -> list[bytes]:
    """The runs of ASCII letters and other non-ASCII characters, in UTF-8, with A to Z in lower case."""
    return text.encode().lower().translate(TERM_BYTES).split()


def packed(lang: str, postings: list[tuple[bytes, int, dict[str, int]]]) -> dict:
    """A row of postings from (term, documents, occurrences by source)."""
    names = sorted({name for _, _, counts in postings for name in counts})
    index = {name: i for i, name in enumerate(names)}
    return {"lang": lang, "terms": [p[0] for p in postings], "documents": [p[1] for p in postings],
            "width": [len(p[2]) for p in postings], "names": names,
            "source": [index[name] for _, _, counts in postings for name in counts],
            "n": [n for _, _, counts in postings for n in counts.values()]}


def unpacked(row: dict) -> Iterator[tuple[bytes, int, dict[str, int]]]:
    at, names = 0, row["names"]
    for term, documents, width in zip(row["terms"], row["documents"], row["width"]):
        yield term, documents, {names[row["source"][i]]: row["n"][i] for i in range(at, at + width)}
        at += width


def _runs(docs: DataFrame, shards: int) -> DataFrame:
    """Sorted runs of postings, one row for each shard, language and run."""
    kind = pa.schema([("shard", pa.int32()), *POSTINGS_ARROW])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, size, held = defaultdict(Counter), defaultdict(Counter), 0, 0

        def run() -> Iterator[pa.RecordBatch]:
            for lang, having in documents.items():
                found, parts = {term: {} for term in sorted(having)}, defaultdict(list)
                for (of, source), n in counts.items():
                    if of == lang:
                        for term, times in n.items():
                            found[term][source] = times
                for term, by_source in found.items():
                    parts[zlib.crc32(term) % shards].append((term, having[term], by_source))
                for shard, postings in parts.items():
                    yield pa.RecordBatch.from_pylist([{"shard": shard, **packed(lang, postings)}], kind)

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                found, group = terms(text), counts[lang, source]
                held -= len(group)
                group.update(found)
                documents[lang].update(set(found))
                held, size = held + len(group), size + len(text)
                if held > RUN_COUNTS or size > RUN_BYTES:
                    yield from run()
                    counts, documents, size, held = defaultdict(Counter), defaultdict(Counter), 0, 0
        yield from run()

    return map_arrow(docs, work, f"shard int, {POSTINGS}")


def _frequencies(runs: DataFrame, least: int) -> DataFrame:
    """Merged postings of the terms that ``least`` documents of their language have."""
    kind = pa.schema(POSTINGS_ARROW)

    def merged(rows: list[dict]) -> Iterator[tuple[bytes, int, dict[str, int]]]:
        for term, same in groupby(heapq.merge(*map(unpacked, rows), key=lambda p: p[0]), key=lambda p: p[0]):
            documents, counts = 0, Counter()
            for _, more, by_source in same:
                documents += more
                counts.update(by_source)
            if documents >= least:
                yield term, documents, counts

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield {name: batch[name][i].as_py() for name in batch.schema.names}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, last = [], None
        for (lang, _), same in groupby(rows(batches), key=lambda r: (r["lang"], r["shard"])):
            if kept and lang != last:
                yield pa.RecordBatch.from_pylist([packed(last, kept)], kind)
                kept = []
            last = lang
            for posting in merged(list(same)):
                kept.append(posting)
                if len(kept) == BLOCK_TERMS:
                    yield pa.RecordBatch.from_pylist([packed(lang, kept)], kind)
                    kept = []
        if kept:
            yield pa.RecordBatch.from_pylist([packed(last, kept)], kind)

    return map_arrow(runs.repartition("shard").sortWithinPartitions("lang", "shard"), work, POSTINGS)


def probability(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)), exact: three digits at a time, so nothing outgrows 64 bits."""
    rest, whole = n + 2, total + 2 * terms
    out = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _streamed(frequencies: DataFrame, langs: DataFrame, top: int) -> DataFrame:
    """Partial results of each task: twice the corrections of source pairs, and the leading terms of each source.

    ``kind`` 0: ``value`` is the correction for ``source`` and ``other``, indexes into the language's sources.  ``kind``
    1: ``value`` is what ``term`` adds to the divergence of ``source`` from its language.
    """
    kind = pa.schema([("kind", pa.int32()), ("lang", pa.string()), ("source", pa.int32()), ("other", pa.int32()),
                      ("term", pa.binary()), ("value", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        leading: dict[tuple[str, int], list] = defaultdict(list)

        def pairs() -> Iterator[pa.RecordBatch]:
            for (lang, source), row in sums.items():
                other = np.flatnonzero(row)
                yield pa.record_batch([pa.array(np.zeros(len(other), np.int32)), pa.array([lang] * len(other), pa.string()),
                                       pa.array(np.full(len(other), source, np.int32)), pa.array(other.astype(np.int32)),
                                       pa.nulls(len(other), pa.binary()), pa.array(row[other])], schema=kind)
            sums.clear()

        for batch in batches:
            for r in range(batch.num_rows):
                row = {name: batch[name][r].as_py() for name in batch.schema.names}
                lang, totals, v = row["lang"], np.array(row["totals"], np.int64), row["kept"]
                index = {name: i for i, name in enumerate(row["sources"])}
                source = np.array([index[name] for name in row["names"]])[row["source"]]
                at = np.repeat(np.arange(len(row["terms"])), row["width"])
                n = np.array(row["n"], np.int64)
                none = probability(np.int64(0), totals, v)
                step = max(1, TABLE_CELLS // len(totals))
                for first in range(0, len(row["terms"]), step):
                    here = slice(*np.searchsorted(at, [first, first + step]))
                    table = np.zeros((min(step, len(row["terms"]) - first), len(totals)), np.int64)
                    table[at[here] - first, source[here]] = n[here]
                    p = probability(table, totals, v)
                    q = probability(table.sum(axis=1), totals.sum(), v)
                    for s in np.flatnonzero(table.any(axis=0)):
                        having = np.flatnonzero(table[:, s])
                        # A pair of sources that both have a term meets it twice.
                        found = divergence(p[having, s, None], p[having]) - divergence(none[s], none)
                        found = (found * np.where(table[having] > 0, 1, 2)).sum(axis=0)
                        sums[lang, s] = sums[lang, s] + found if (lang, s) in sums else found
                        above = having[p[having, s] > q[having]]
                        value = divergence(p[above, s], q[above])
                        if len(above) > top:
                            enough = value >= np.partition(value, -top)[-top]
                            above, value = above[enough], value[enough]
                        leading[lang, s] = heapq.nsmallest(top, leading[lang, s] + [
                            (-int(x), row["terms"][first + i]) for x, i in zip(value, above)])
                    if len(sums) * len(totals) > 8 * TABLE_CELLS:
                        yield from pairs()
        yield from pairs()
        found = [{"kind": 1, "lang": lang, "source": s, "other": None, "term": term, "value": -value}
                 for (lang, s), best in leading.items() for value, term in best]
        yield pa.RecordBatch.from_pylist(found, kind)

    return map_arrow(frequencies.join(langs, "lang"), work,
                     "kind int, lang string, source int, other int, term binary, value long")


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Compare every source with the other sources of its language and with the language.

    Terms are runs of letters (see :func:`terms`) that at least ``least`` documents of the language have.  With p and q
    the smoothed probabilities of a term, in units of 1 / ``SCALE``, it adds floor((p - q)^2 / (p + q)) to a divergence.
    Rows of ``part`` ``pair`` hold the divergence from each other source (``item``), summed over all terms; those of
    ``part`` ``term`` the ``top`` terms that are more frequent in the source than in its language.  ``rank`` orders both
    by ``value``, the largest first, then by ``item``.  Null texts, languages and sources count as empty ones.
    """
    named = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shards = SHARDS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequencies = stored(_frequencies(_runs(named, shards), least), "term-frequencies")
    totals = frequencies.select("lang", F.inline(F.transform(F.arrays_zip("source", "n"), lambda x: F.struct(
        F.get("names", x["source"]).alias("source"), x["n"].alias("n"))))).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = frequencies.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left") \
        .select("lang", F.struct("source", F.coalesce("total", F.lit(0)).alias("total")).alias("group"))
    langs = groups.groupBy("lang").agg(F.array_sort(F.collect_list("group")).alias("groups")).join(kept, "lang", "left") \
        .select("lang", F.col("groups.source").alias("sources"), F.col("groups.total").alias("totals"),
                F.coalesce("kept", F.lit(0)).alias("kept"))
    langs = stored(langs, "language-totals")
    found = stored(_streamed(frequencies, langs, top), "source-corrections")

    # A pair's sum if no term occurred in either source, and what the terms that do occur change about it.
    none = F.transform("totals", lambda n: F.lit(1) + _quotient(F.lit(2 * SCALE), n + 2 * F.col("kept")))
    pairs = langs.select("lang", "kept", "sources", none.alias("none"), F.posexplode("sources").alias("i", "source")) \
        .select("*", F.posexplode("sources").alias("j", "item")).filter("i != j")
    p, q = F.get("none", F.col("i")), F.get("none", F.col("j"))
    mirrored = F.array(F.struct(F.col("source").alias("i"), F.col("other").alias("j"), "value"),
                       F.struct(F.col("other").alias("i"), F.col("source").alias("j"), "value"))
    corrections = found.filter("kind = 0").select("lang", F.inline(mirrored)).groupBy("lang", "i", "j") \
        .agg(F.sum("value").alias("twice"))
    pairs = pairs.join(corrections, ["lang", "i", "j"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.col("kept") * _quotient((p - q) * (p - q), p + q) + _quotient(F.coalesce("twice", F.lit(0)), F.lit(2))).alias("value"))
    leading = found.filter("kind = 1").withColumnRenamed("source", "i").join(langs.select("lang", "sources"), "lang").select(
        "lang", F.get("sources", F.col("i")).alias("source"), F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.unionByName(leading).withColumn("rank", place).filter(f"part = 'pair' or rank <= {int(top)}")


def _quotient(a: Column, b: Column) -> Column:
    """a / b in whole numbers; a division by zero counts as one by 1."""
    return F.call_function("div", a.cast("long"), F.greatest(b, F.lit(1)).cast("long"))


def corpus_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of a language differ most, and by which words."""
    return source_divergence(read_corpus_table(spark, folder, "documents"))
