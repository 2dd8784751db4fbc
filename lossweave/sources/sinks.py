"""Writing inputs, intermediate tables and draw exports as Parquet folders.

Every writer replaces what an earlier run wrote at the same place (``mode("overwrite")``), so a
rerun never appends to stale output.  Tables that others may be reading meanwhile go through
``snapshots`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossweave.session import checkpoint_root, fresh_path

# Parquet writer settings for every write.  Each concurrent write task buffers one row group in
# heap before flushing it; draw-level score tables are wide and long, so the default 128 MiB row
# group times the task slots of an executor can exceed its heap.  16 MiB row groups keep the
# buffer small, and the writers' shared memory pool is capped at a fifth of the heap.
WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.memory.pool.ratio": "0.2",
}
# Wide tables of continuous doubles (scores, variable tables): a dictionary never pays off for
# them, and each column's dictionary buffer plus its fallback copy, times a hundred columns and
# the task slots of an executor, is what exhausts the heap.  Plain encoding writes them directly.
NO_DICTIONARY = {"parquet.enable.dictionary": "false"}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  dictionary: bool = True) -> str:
    """Write ``df`` as a Parquet folder, replacing earlier output; returns ``path``.

    ``dictionary=False`` turns dictionary encoding off, for wide tables of continuous values.
    """
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if not dictionary:
        writer = writer.options(**NO_DICTIONARY)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_once(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write an intermediate table to a fresh shared folder and continue from the files.

    For a table that later steps read more than once.  Each call takes a new folder under
    ``spark.checkpoint.dir``, so earlier results and concurrent jobs keep theirs; all executors
    can read it, so losing one costs no recomputation.
    """
    spark = df.sparkSession
    path = fresh_path(checkpoint_root(spark), name)
    df.write.options(**WRITE_OPTIONS).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def write_inputs(premium: DataFrame, triangles: dict[str, DataFrame], root: str,
                 provenance: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Write premium, each triangle and its provenance under ``root`` as Parquet folders.

    The accident year is always a real column (``ay``), never an index.
    """
    paths = {"premium": write_parquet(premium, f"{root}/premium")}
    for measure, wide in triangles.items():
        if "ay" not in wide.columns:
            raise ValueError(f"triangle {measure} has no 'ay' column")
        paths[measure] = write_parquet(wide, f"{root}/{measure}")
    for measure, prov in (provenance or {}).items():
        paths[f"{measure}_source"] = write_parquet(prov, f"{root}/{measure}_source")
    return paths
