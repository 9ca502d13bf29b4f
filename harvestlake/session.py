"""Session construction and the shared working folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "harvestlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so spark-submit decides. Timestamps are
    interpreted in UTC; adaptive execution coalesces small shuffles and splits
    skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only
    when neither is set and Spark runs in local mode, as in tests, a fresh
    local folder is created and registered. On a cluster an unset folder is an
    error: a folder on one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (HDFS, S3, ...)")
    local = tempfile.mkdtemp(prefix="harvestlake-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    root = checkpoint_root(spark)
    # The checkpoint root from SparkContext is a unique per-application subfolder
    # already; a run id keeps repeated runs of a job apart within it.
    return f"{root}/harvestlake/{name}/run-{uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """The folder one run of a job writes to.

    Under ``out_dir`` when the caller gives one, else under the shared
    checkpoint folder; either way a new ``run-<id>`` folder, so a run never
    touches what earlier runs wrote.
    """
    if out_dir:
        return f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    return new_work_dir(spark, name)
