"""Parquet tables with explicit schemas, and atomic table replacement.

A table lives at ``<folder>/<name>.parquet`` (a file or a directory of part
files).  Reading a table that does not exist yields an empty frame of the
right schema, so a first run is a cold start; any other read error is raised,
never mistaken for "no history".
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.schemas import RAW_TABLES, struct
from panelcast.session import scratch_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Scan a Parquet table with an explicit schema; a missing path reads as empty."""
    schema = struct(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or "") or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the raw input tables from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name), RAW_TABLES[name])


def coarse_type(data_type: T.DataType) -> str:
    """The coarse type recorded in a table's sidecar."""
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "int"
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    if isinstance(data_type, T.StringType):
        return "string"
    return "unknown"


def schema_sidecar(df: DataFrame) -> dict[str, str]:
    return {field.name: coarse_type(field.dataType) for field in df.schema.fields}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` and write a ``{column: coarse type}`` sidecar beside it.

    The rows are first written to a new version folder; a commit row naming it
    is appended to the table's commit log only after that write finished, so
    readers and a restarted job see either the old or the new table, never a
    half-written one.  Returns the folder holding the new version.
    """
    from panelcast.sources.versioned import commit_version, new_version_path

    target = new_version_path(path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    commit_version(path, target, sidecar=schema_sidecar(df))
    return target


def append_rows(df: DataFrame, path: str, most_parts: int = 100) -> bool:
    """Add rows to the table at ``path`` as a part of its own; returns whether there were any.

    Stored rows are neither read nor written again, until the table has more than ``most_parts`` parts: then it is
    rewritten as one.  Readers see the table with all of the rows or with none.
    """
    from panelcast.sources.versioned import commit_version, current_folders, new_version_path

    spark, target = df.sparkSession, new_version_path(path)
    df.write.parquet(target)
    if spark.read.schema(df.schema).parquet(target).isEmpty():
        return False
    parts = current_folders(path)
    commit_version(path, target, sidecar=None if parts else schema_sidecar(df), adds=True)
    if len(parts) >= most_parts:
        write_table(read_written(spark, path), path)
    return True


def unknown_rows(spark: SparkSession, fresh: DataFrame, table: DataFrame, keys: list[str], label: str) -> DataFrame:
    """The rows of ``fresh`` whose keys ``table`` does not have yet.

    The table's keys are first cut down to those of the fresh rows, so that Spark can send the few fresh ones to a large
    table instead of shuffling it.
    """
    fresh = materialize(spark, fresh, label)
    known = table.select(*keys).join(fresh.select(*keys), keys, "left_semi")
    return fresh.join(known, keys, "left_anti").select(*fresh.columns)


def read_written(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read the table that :func:`write_table` and :func:`append_rows` keep at ``path``."""
    from panelcast.sources.versioned import current_folders

    folders = current_folders(path)
    if not folders:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], struct(schema) if isinstance(schema, str) else schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(struct(schema) if isinstance(schema, str) else schema)
    return reader.parquet(*folders)


def read_sidecar(path: str) -> dict[str, str]:
    """The ``{column: coarse type}`` sidecar written beside a table."""
    from panelcast.sources.versioned import read_sidecar as _read

    return _read(path)


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write an expensive result once to the shared scratch folder and read it back."""
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
