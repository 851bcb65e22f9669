"""Spark session settings and shared storage locations.

Iterative jobs (PageRank, breadth-first search) cut their lineage with
``DataFrame.checkpoint``, which writes to the reliable folder the cluster
names in ``spark.checkpoint.dir``.  Jobs that write files of their own use a
fresh sub-folder of the same shared location.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins at run time: it turns a
# join into a broadcast only when the measured size of one side is below
# ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and splits skewed
# partitions (a hub title can hold a large share of all links).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "linkrank",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a
    private temporary folder; on a cluster the setting is required, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before "
            "running iterative linkrank jobs on a cluster")
    local = tempfile.mkdtemp(prefix="linkrank-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


_CACHED_PARTITIONING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@contextmanager
def fixed_cache_partitioning(spark: SparkSession):
    """Within the block, cached plans keep the partitioning they were built
    with, so later joins on the same key reuse it instead of shuffling."""
    previous = spark.conf.get(_CACHED_PARTITIONING, None)
    spark.conf.set(_CACHED_PARTITIONING, "false")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_CACHED_PARTITIONING)
        else:
            spark.conf.set(_CACHED_PARTITIONING, previous)


@contextmanager
def adaptive_disabled(spark: SparkSession):
    """Run a block without adaptive re-planning.

    Iterative loops whose joins are already co-partitioned gain nothing from
    AQE, while re-optimizing their ever deeper plans after every stage costs
    more than the rounds themselves.
    """
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
