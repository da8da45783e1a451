"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.session import scratch_path, ship_package


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows once to the shared scratch folder and read them back.

    Cuts the lineage: a lost executor costs a re-read of a file instead of the work before it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """:func:`stored` for rows that nothing reads after the ``with`` block: their folder is then deleted."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with nulls as empty texts."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for the name of every column but ``doc_id`` and ``text``, so that none can clash with an
    operator's own columns; ``toDF(*docs.columns)`` gives the names back."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)])


def map_arrow(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``mapInArrow`` whose function may use this package on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def held_out(doc_id, folds: int, fold: int):
    """True for documents of one fold: crc32 of the id's decimal text modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def numbered(rows: DataFrame, groups: list[str], order: list[str], label: str) -> DataFrame:
    """Stored ``rows`` with ``place``, counted from 0 within each group, and ``members``, the group's size.

    No group has to fit in a task: rows are dealt by ranges of groups and order, and each range starts where the
    ranges before it end.  Group columns must not be null.
    """
    keys = [*groups, *order]
    at = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("_at", F.monotonically_increasing_id()), label).withColumn("_range", F.shiftrightunsigned("_at", 33))
    group = Window.partitionBy(*groups)
    before = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = at.groupBy(*groups, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")) \
        .select(*groups, "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                F.sum("_n").over(group).alias("members"))
    return at.join(ranges, [*groups, "_range"]).withColumn("place", F.col("_at") + F.col("_shift")) \
        .select(*rows.columns, "place", "members")
