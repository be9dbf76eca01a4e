"""Session helpers: a tuned SparkSession and durable scratch locations.

Jobs that cut lineage or write intermediate folders use the cluster's shared
checkpoint folder (``spark.checkpoint.dir``); they never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Intermediate results are stored compressed and go once nothing refers to them.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "loglens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, ANSI mode with ``try_*`` functions where input is dirty,
    and adaptive execution for runtime broadcast, coalescing and skew splits.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set (``spark.checkpoint.dir``). A local session
    without one, such as a notebook or a test, uses a folder in its warehouse.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # SparkContext appends a per-application folder; keep the shared parent.
        return root.rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root
    if _is_local(spark):
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from there.

    Used where several later steps read the same rows, or where they must see
    exactly the same rows (partition-dependent numbering); it also cuts the
    lineage, so a lost executor does not recompute everything before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/loglens/{name}-{uuid.uuid4().hex[:12]}"
