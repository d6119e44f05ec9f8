"""Spark session and shared work-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "tagloom",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for the library's jobs.

    Adaptive execution (partition coalescing and skew-join splitting) stays
    on; timestamps are interpreted in UTC; the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots, stream checkpoints and lineage cuts.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    one gets a fresh local folder; a cluster session without one is an
    error, because executors could not share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagloom-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach "
        "(HDFS, S3, ...) before running tagloom jobs"
    )


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work root, named for what it will hold."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
