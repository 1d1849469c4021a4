"""Session helpers: building a session and computing a DataFrame once.

Jobs that reuse an intermediate result write it into the folder the
cluster names in ``spark.checkpoint.dir``; that folder is reachable from
every executor, so a lost executor never takes the result with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# By default Spark looks up files in one task each, which takes a stream over many small
# files longer than reading them.
LOOKUP_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LOOKUP_TASKS = "64"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once so that several later jobs see the very same rows.

    With a checkpoint folder the rows are written there (reliable, and the
    lineage is cut); without one they are persisted, and a lost block is
    recomputed from the same lineage, which gives the same rows.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    materialized = df.persist()
    materialized.count()
    return materialized


def shared_folder(spark: SparkSession, label: str) -> str:
    """A fresh path under the session's checkpoint folder for a job's own tables.

    The checkpoint folder is the one the cluster names in
    ``spark.checkpoint.dir``, reachable from every executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit path or set it to a shared folder"
        )
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def build_session(master: str | None = None, app_name: str = "quotelens") -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the time zone is pinned to UTC so day boundaries do
    not depend on the machine.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(LOOKUP_TASKS_SETTING, LOOKUP_TASKS)
        # Checkpoint files of materialized results go once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
