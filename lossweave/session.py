"""Spark session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime partition coalescing, skew-join
# splitting of hot keys, runtime broadcast only when the measured side is small), UTC for any
# zone-aware value, and Arrow for the grouped fits.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "lossweave",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep streaming state, intermediate tables and lineage cuts there.  In a local session
    without the setting, a folder under the SQL warehouse takes its place; on a cluster that
    would be a folder only one machine sees, so the missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = _join(_local_warehouse(spark, "spark.checkpoint.dir"), "_lossweave_checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs publish Parquet folders when the caller gives no path.

    ``lossweave.output.dir`` if set, else a folder in ``spark.checkpoint.dir``, else (local
    sessions only) ``<warehouse>/lossweave``.
    """
    root = spark.conf.get("lossweave.output.dir", None)
    if root:
        return root
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return _join(shared, "lossweave")
    return _join(_local_warehouse(spark, "lossweave.output.dir"), "lossweave")


def fresh_path(root: str, name: str) -> str:
    """A new, unique sub-folder name under ``root`` (nothing is created)."""
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def _local_warehouse(spark: SparkSession, setting: str) -> str:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {setting} to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"
