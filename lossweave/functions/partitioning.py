"""Partition counts for steps that multiply rows.

Adaptive execution sizes shuffle partitions by their input bytes.  That is right for joins and
aggregates whose output is no larger than their input, but wrong ahead of a step whose output
is hundreds of times its input (draws exploded into simulations, brackets joined to every
component, cells fitted by a sampler): the tiny input is coalesced into one partition and the
whole expansion then runs in one task.  Hash-partitioning such an input into an explicit
number of partitions pins the count, because adaptive execution never coalesces a
repartition whose number was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Session setting that overrides the partition count of row-multiplying steps.
EXPANSION_PARTITIONS_CONF = "lossweave.expansion.partitions"


def expansion_partitions(spark: SparkSession, per_core: int = 4, least: int | None = None) -> int:
    """``lossweave.expansion.partitions`` if set, else ``per_core`` partitions per core.

    Never fewer than ``least``, by default ``spark.sql.shuffle.partitions``, which is sized for
    the data.
    """
    configured = spark.conf.get(EXPANSION_PARTITIONS_CONF, None)
    if configured:
        return int(configured)
    least = least or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(per_core * spark.sparkContext.defaultParallelism, least)


def spread(df: DataFrame, *cols: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` into a pinned number of partitions.

    Two inputs spread on the same join keys with the same count are co-partitioned, so their
    join needs no further shuffle.
    """
    return df.repartition(partitions or expansion_partitions(df.sparkSession), *cols)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and continue from the files.

    For a small intermediate that later steps read several times (bracket rounds, grids,
    simulations): without the cut each reuse re-plans and re-runs everything upstream of it.
    The checkpoint is reliable (shared storage), so a lost executor costs no recomputation.
    """
    from lossweave.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
