"""Remove passages of several lines that occur more than once in a corpus.

A chunk starts at every line, so text inserted before a passage does not shift its chunks: one runs from each line to the
first line that fills it, and one back from each line likewise.  A chunk is full when it has more than ``MIN_WORDS``
words.  Any repeated run of full lines that is longer than that is therefore covered by chunks that repeat too.
Chunks that share a rolling hash over line hashes are compared byte by byte; of each text the first in ``doc_id`` order
stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus_table, renamed, stored

MIN_WORDS = 50


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows that agree in ``doc_id`` and ``text`` are one document; its key also tells apart those that share an id."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every chunk: its document (``doc_id``, ``_key``), first and last line (from 0) and ``hash``."""
    lines = _keyed(docs).filter("text is not null").dropDuplicates(["_key"]) \
        .select("doc_id", "_key", F.posexplode(F.transform(F.split("text", "\n"), lambda x: F.struct(
            F.xxhash64(x).alias("h"), F.regexp_count(x, F.lit(r"\S+")).cast("long").alias("n")))).alias("line", "x")) \
        .select("doc_id", "_key", "line", "x.*")
    doc = Window.partitionBy("_key")
    upto = doc.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    # "end" counts the words up to and with a line, "rolled" folds the hashes of neighbouring lines up to it.
    lines = lines.withColumn("pair", F.xxhash64(F.lag("h").over(doc.orderBy("line")), "h")) \
        .select("*", F.sum("n").over(upto).alias("end"), F.bit_xor("pair").over(upto).alias("rolled"))
    at = F.struct("line", "h", "end", "rolled")
    full = min_words + 1
    start = F.col("end") - F.col("n")
    # The first line that ends with enough words after this one's start, and the last that starts early enough.  Both
    # windows only grow from row to row, so that the work stays in proportion to the lines of a document.
    forward = F.min(F.when(F.col("mark") == 1, F.col("at"))).over(
        doc.orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, -full))
    backward = F.max(F.when(F.col("mark") == 0, F.col("at"))).over(
        doc.orderBy("offset").rangeBetween(Window.unboundedPreceding, -full))
    edges = lines.select("doc_id", "_key", at.alias("at"), F.explode(F.array(
        F.struct(F.lit(0).alias("mark"), start.alias("offset")), F.struct(F.lit(1).alias("mark"), F.col("end").alias("offset")))).alias("e")) \
        .select("doc_id", "_key", "at", F.col("e.mark").alias("mark"), F.col("e.offset").alias("offset"))
    spans = edges.withColumn("other", F.when(F.col("mark") == 0, forward).otherwise(backward)).filter("other is not null") \
        .select("doc_id", "_key", F.when(F.col("mark") == 0, F.col("at")).otherwise(F.col("other")).alias("a"),
                F.when(F.col("mark") == 0, F.col("other")).otherwise(F.col("at")).alias("b"))
    return spans.select("doc_id", "_key", F.col("a.line").alias("first"), F.col("b.line").alias("last"), F.xxhash64(
        "a.h", "b.h", F.col("a.rolled").bitwiseXOR(F.col("b.rolled")), F.col("b.line") - F.col("a.line")).alias("hash")) \
        .distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``_key`` of each document that repeats earlier chunks, with the array ``repeats`` of the lines they cover."""
    found = stored(chunks(docs, min_words), "line-chunks")
    groups = found.groupBy("hash").agg(F.count("*").alias("times")).filter("times > 1")
    again = found.join(groups.select("hash"), "hash")
    wanted = again.groupBy("_key").agg(F.collect_list(F.struct("hash", "first", "last")).alias("spans"))
    texts = _keyed(docs).select("doc_id", "_key", "text").join(wanted, "_key").dropDuplicates(["_key"]) \
        .select("doc_id", "_key", F.split("text", "\n").alias("lines"), F.explode("spans").alias("s")) \
        .select("doc_id", "_key", "s.*", F.array_join(F.slice("lines", F.col("s.first") + 1, F.col("s.last") - F.col("s.first") + 1),
                                            "\n").alias("bytes"))
    texts = stored(texts, "repeated-chunks")
    # Lines in another order can share a hash, so each text keeps a chunk of its own.
    kept = texts.groupBy("hash", "bytes").agg(F.min(F.struct("doc_id", "_key", "first", "last")).alias("kept"),
                                              F.count("*").alias("times")).filter("times > 1")
    kept = stored(kept.select("hash", "bytes", "kept"), "first-chunks")
    # Chunks of one document that overlap the kept one are part of it.
    same = texts.join(kept, ["hash", "bytes"]).filter("_key != kept._key or first > kept.last")
    return same.select("_key", F.explode(F.sequence("first", "last")).alias("line")).groupBy("_key") \
        .agg(F.collect_set("line").alias("repeats"))


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, whose ``text`` lacks the lines of passages that occurred before.

    A text that only repeats others becomes empty; null texts stay null.  Repeated lines in shorter passages stay.
    """
    plain = renamed(docs)
    return _without_repeats(plain, min_words).select(*plain.columns).toDF(*docs.columns)


def _without_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("repeats", i))
    return _keyed(docs).join(repeated_lines(docs, min_words), "_key", "left") \
        .withColumn("text", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))


def corpus_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that occurred before, and how many lines each lost."""
    return _without_repeats(read_corpus_table(spark, folder, "documents").select("doc_id", "text"), MIN_WORDS) \
        .select("doc_id", "text", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_removed_lines"))
