"""Session settings and the shared work folder.

Jobs that keep state between runs (incremental tables, streaming checkpoints,
published table versions) store it under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, which every executor can reach.  The setting is read
from the session.  Only a local-mode session that has none gets a fresh
private folder, so tests and single-machine runs work out of the box; on a
cluster the setting must be given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job of this library expects; on a cluster they usually come from
# spark-defaults, and tests pass them to the builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rankings per group keep only their first k rows before the shuffle, up to this k.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Spark removes its own checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "citysift", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext).  A
    local-mode session without one gets a fresh private folder, registered as
    its checkpoint folder; any other session must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors "
                "before running stateful or incremental jobs"
            )
        configured = tempfile.mkdtemp(prefix="citysift-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Writes a table to a new folder under the shared checkpoint folder and reads it back.

    What was computed is not computed again, also after executors are lost.
    Unlike checkpoint files, Parquet keeps narrow tables small.  The folder stays
    for as long as results may be read from it; the cluster's retention of its
    checkpoint folder ends it.
    """
    path = fresh_work_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
