"""Reading the portfolio's Parquet tables from a folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one table; selecting ``columns`` here lets the scan read only those columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
