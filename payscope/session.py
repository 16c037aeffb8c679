"""Spark session helpers."""

from __future__ import annotations

import hashlib
import os
import threading
import uuid

from pyspark.sql import SparkSession

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS = threading.Lock()


def get_spark(master: str | None = None, shuffle_partitions: int | None = None,
              scratch_dir: str | None = None, app_name: str = "payscope") -> SparkSession:
    """A session with the settings the jobs assume: UTC session time zone,
    adaptive execution with partition coalescing and skew-join splitting, and
    no web UI. On a cluster, leave ``master`` unset and let spark-submit decide.
    ``scratch_dir`` names a checkpoint folder only when the cluster names none
    in ``spark.checkpoint.dir`` (as in local tests)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if scratch_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(os.path.join(scratch_dir, "checkpoints"))
    return spark


def small_batches(spark: SparkSession) -> None:
    """From now on, hand rows to Python workers a few megabytes at a time,
    unless the session has a limit of its own. Spark and the worker each hold a
    batch several times over, and ten thousand texts can be tens of megabytes."""
    if _BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(_BATCH_LIMIT, "4m")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    path = _configured_checkpoint_dir(spark)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new shared folder for the tables of one run of ``job``."""
    return os.path.join(checkpoint_dir(spark), "outputs", f"{job}-{uuid.uuid4()}")


def folder_key(path: str) -> str:
    """A stable short name for an input folder, for per-input output folders."""
    return hashlib.md5(os.path.abspath(path).encode()).hexdigest()[:16]


def run_once(df):
    """The same rows as a query of its own, whose shuffle files are deleted as
    soon as it has run. Otherwise they stay until the driver collects its
    garbage, so the steps of a long job fill the disks together. For results
    that are read once: running the query again repeats its shuffles."""
    conf = df.sparkSession.conf
    with _SETTINGS:  # a query takes the setting when it is made
        before = conf.get(_DROP_SHUFFLES, "false")
        conf.set(_DROP_SHUFFLES, "true")
        try:
            return df.select("*")
        finally:
            conf.set(_DROP_SHUFFLES, before)


def cut_lineage(df):
    """Materialize ``df`` into the shared checkpoint folder and continue from
    the written copy, so later jobs neither recompute nor re-serialize the plan
    that produced it; without a checkpoint folder, keep it in memory instead."""
    if _configured_checkpoint_dir(df.sparkSession):
        if not df.sparkSession.sparkContext.getCheckpointDir():
            df.sparkSession.sparkContext.setCheckpointDir(_configured_checkpoint_dir(df.sparkSession))
        return run_once(df).checkpoint(eager=True)
    out = df.persist()
    out.count()
    return out
