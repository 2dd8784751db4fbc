"""Wide loss triangles and earned premium: the inputs of the reserving model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.sources.tables import table_path


def read_triangle(spark: SparkSession, path: str) -> DataFrame:
    """Scan a wide reported or paid triangle: keys, ``ay``, ``lag_1`` .. ``lag_D``, ``source``."""
    df = spark.read.parquet(path)
    if "ay" not in df.columns:
        raise ValueError(f"triangle at {path} has no 'ay' column")
    return df


def read_premium(spark: SparkSession, path: str) -> DataFrame:
    """Scan premium by accident year; the accident year must be a real column named ``ay``."""
    df = spark.read.parquet(path)
    if "ay" not in df.columns:
        raise ValueError(
            f"premium at {path} has no 'ay' column; write the accident year as a column, "
            "not as an index")
    return df


def read_portfolio_triangles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame,
                                                                           DataFrame]:
    """The reported triangle, the paid triangle and earned premium of a data folder."""
    return (read_triangle(spark, table_path(data_dir, "rpt_triangles")),
            read_triangle(spark, table_path(data_dir, "paid_triangles")),
            read_premium(spark, table_path(data_dir, "earned_premium")))


def latest_premium(earned_premium: DataFrame, keys: Sequence[str] = ("segment_id",)) -> DataFrame:
    """Current premium per segment and accident year: the row with the latest ``as_of``.

    Ties on ``as_of`` go to the larger premium.  A plain grouped ``max`` of the struct
    ``(as_of, premium)`` does this with map-side partial aggregation, so restatements never
    need a sort or a window.  Returns ``(keys, acc int, premium double)``.
    """
    keys = list(keys)
    latest = F.max(F.struct(F.col("as_of"), F.col("premium").cast("double").alias("premium")))
    return (earned_premium
            .select(*keys, F.col("ay").cast("int").alias("acc"), "as_of", "premium")
            .groupBy(*keys, "acc")
            .agg(latest.alias("latest"))
            .select(*keys, "acc", F.col("latest.premium").alias("premium")))
