"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution re-plans joins and shuffle
# sizes at runtime and splits skewed join partitions; ANSI mode stays on so bad
# casts fail loudly, and the session clock is UTC because dates are calendar
# dates, not instants.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Let joins and windows reuse a partitioning on a subset of their keys:
    # the ledger is shuffled once by account and per-account steps reuse it.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# Deletes the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# A task that writes to folders by key keeps up to this many files open instead of sorting its rows.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Change a session setting for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass the cluster master and a shuffle partition count sized so
    one partition holds roughly 128-256 MB of shuffle data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach. Only when the setting is
    unset (local runs and tests) is a private folder created and set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    folder = tempfile.mkdtemp(prefix="ledgerlens-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _written(df, path: str):
    """``df``, written as Parquet to ``path`` and read back."""
    spark = df.sparkSession
    with setting(spark, FREE_SHUFFLES, "true"):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage(df, name: str):
    """Write ``df`` as Parquet under a new folder in the shared checkpoint
    folder and return it read back.

    This cuts the lineage (a lost executor re-reads files instead of
    replaying the plan) in one job, and later readers prune columns and push
    filters into the scan, which an RDD checkpoint cannot offer. The shuffle
    files behind ``df`` are freed once it is written, so a job of many steps
    holds those of one step at a time.
    """
    return _written(df, new_folder(df.sparkSession, name))


class Steps:
    """Written steps that only later steps of the same job read.

    ``stage`` works like the function of that name. ``free`` deletes what this
    object has written, so that a job of many steps holds no more than it still
    needs.
    """

    def __init__(self):
        self._written = []

    def stage(self, df, name: str):
        path = new_folder(df.sparkSession, name)
        step = _written(df, path)
        self._written.append((step, path))
        return step

    def free(self, *keep) -> None:
        """Delete the files of all steps but those in ``keep``; nothing may read them any more."""
        for step, path in self._written:
            if not any(step is one for one in keep):
                spark = step.sparkSession
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        self._written = [(step, path) for step, path in self._written if any(step is one for one in keep)]
