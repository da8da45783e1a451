"""Keyed tables maintained by streaming queries.

Pattern shared by every stream here: a stateless projection of each arriving
row, then ``groupBy(key).agg(min|max(struct(order..., values...)))`` in update
mode.  The state store (checkpointed with the query) keeps each key's winner,
so rows may arrive late and in any order and the outcome equals the batch
job's.  Each micro-batch carries only the keys whose winner changed.

The maintained table is merge-on-read, so a micro-batch costs what it changed,
not the size of the table:

    path/changes/batch=<id>/   the changed rows of micro-batch <id> (overwritten on replay)
    path/base/                 a compacted version (atomic commit) covering batches <= its mark

Readers take, per key, the row of the newest batch (a grouped max that
aggregates partially before its shuffle).  Every ``COMPACT_EVERY`` batches the
sink commits a new base, so reads only scan the changes since then.  Rows may
carry ``_live = false`` to delete a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.schemas import struct
from panelcast.sources.tables import read_written, write_table

COMPACT_EVERY = 20


def _columns(schema: str) -> list[str]:
    return [f.name for f in struct(schema).fields]


def _period(path: str, batch_id: int) -> str:
    """Folder of the changes since the last compaction, the only one that readers list."""
    return f"{path.rstrip('/')}/changes/period={max(0, batch_id - 1) // COMPACT_EVERY:09d}"


def record_changes(batch: DataFrame, batch_id: int, path: str, schema: str) -> None:
    """Write one micro-batch's changed rows; a replay of the same batch overwrites the same folder.

    A ``_live`` column, when present, marks deleted keys with false.
    """
    live = F.col("_live") if "_live" in batch.columns else F.lit(True)
    rows = batch.select(*_columns(schema), live.alias("_live"))
    rows.write.mode("overwrite").parquet(f"{_period(path, batch_id)}/batch={batch_id:012d}")


def read_batch(spark: SparkSession, batch_id: int, path: str, schema: str) -> DataFrame:
    """The changed rows that a micro-batch recorded."""
    return spark.read.schema(struct(schema)).parquet(f"{_period(path, batch_id)}/batch={batch_id:012d}")


def _changes(spark: SparkSession, path: str, schema: str, after: int) -> DataFrame:
    cols = struct(schema).add("_live", "boolean").add("batch", "long")
    try:
        return spark.read.schema(cols).parquet(_period(path, after + 1))
    except Exception as exc:  # no micro-batch has written yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], cols)
        raise


def read_maintained(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The current table: per key, the row of the newest batch (base rows count as their mark)."""
    base_schema = struct(schema).add("_live", "boolean").add("batch", "long")
    base = read_written(spark, f"{path.rstrip('/')}/base", base_schema)
    mark = base.agg(F.max("batch")).first()[0]
    changes = _changes(spark, path, schema, 0 if mark is None else mark)
    if mark is not None:
        changes = changes.filter(F.col("batch") > F.lit(mark))
    values = [c for c in _columns(schema) if c not in keys]
    newest = F.max(F.struct("batch", "_live", *values)).alias("w")
    merged = base.unionByName(changes).groupBy(*keys).agg(newest)
    return merged.filter(F.col("w._live")).select(*keys, *[F.col(f"w.{c}").alias(c) for c in values]).select(
        *_columns(schema))


def compact(spark: SparkSession, path: str, schema: str, keys: list[str], upto: int) -> None:
    """Commit a base version holding the current table as of batch ``upto``."""
    current = read_maintained(spark, path, schema, keys)
    write_table(current.withColumn("_live", F.lit(True)).withColumn("batch", F.lit(upto).cast("long")),
                f"{path.rstrip('/')}/base")


def upsert(batch: DataFrame, batch_id: int, path: str, keys: list[str], schema: str) -> None:
    """Record a micro-batch's changed rows, compacting every ``COMPACT_EVERY`` batches."""
    record_changes(batch, batch_id, path, schema)
    if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
        compact(batch.sparkSession, path, schema, keys, batch_id)


def file_stream(spark: SparkSession, folder: str, schema: str, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A file-source stream of Parquet files under ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def run_until_caught_up(query) -> None:
    """Block until an ``availableNow`` query has consumed everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
