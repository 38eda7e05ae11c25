"""Session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive query execution
# (coalescing small shuffles, splitting skewed joins), checkpoints removed once
# they are out of use, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "exitpulse",
                  shuffle_partitions: int | None = None,
                  max_partition_bytes: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` as None so spark-submit decides, and size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB
    (adaptive execution coalesces the surplus); ``max_partition_bytes``
    (e.g. "256m") sets the size of a scan split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_bytes:
        conf["spark.sql.files.maxPartitionBytes"] = str(max_partition_bytes)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the writing jobs depend on."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint directory); a job never invents a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running writing jobs")
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def new_staging_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for an intermediate result, removed when the session's process ends."""
    path = new_run_dir(spark, label)
    staging = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = staging.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Only an existing folder can be marked.
    files.mkdirs(staging)
    files.deleteOnExit(staging)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for the few local file-system calls we make."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
