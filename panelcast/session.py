"""Spark session defaults and the shared scratch location.

Jobs never pick a machine-local folder on their own: intermediate tables and
streaming checkpoints go under the folder named by ``spark.checkpoint.dir``,
which a cluster points at shared storage.  Only when that setting is absent
(a laptop or a test) does :func:`scratch_root` create a local folder and
register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults for sessions built here.  Adaptive execution sizes shuffle partitions
# from measured bytes and splits skewed join partitions; streaming state (one
# winner per key) lives in RocksDB so it can exceed executor memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def get_spark(app_name: str = "panelcast", master: str | None = None,
              shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Return the active session, or build one with the library defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    When the session has none (local runs), create one and register it so the
    rest of the run, including ``DataFrame.checkpoint()``, uses the same place.
    """
    directory = _checkpoint_dir(spark)
    if not directory:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        directory = tempfile.mkdtemp(prefix="panelcast-checkpoints-")
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir() or directory
    return directory


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique sub-folder of the scratch root for one job run."""
    root = scratch_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can use ``os`` on the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Workers start from Spark's own Python path, which need not include this
    package.  The package is zipped on the driver and added with
    ``addPyFile``, Spark's standard way to distribute Python code; Spark copies
    it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="panelcast-pyfiles-"), "panelcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("panelcast", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
