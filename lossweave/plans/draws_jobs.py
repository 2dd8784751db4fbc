"""Jobs over the stored posterior draws alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossweave.operators import draws as P
from lossweave.plans.inputs import portfolio_draws
from lossweave.session import fresh_path, output_root
from lossweave.sources import sinks

KEYS = ("segment_id",)


def _draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_draws(spark, data_dir).dropDuplicates([*KEYS, *P.DRAW_KEYS])


def anchor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and lag effects completed with their zero anchors."""
    return P.anchor_effects(portfolio_draws(spark, data_dir), KEYS)


def lag_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag standard deviations of every draw."""
    return P.lag_sigma(portfolio_draws(spark, data_dir), KEYS)


def monotone_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag variances that never rise with lag, from per-lag increments."""
    return P.monotone_variance(portfolio_draws(spark, data_dir), KEYS)


def select_variables(spark: SparkSession, data_dir: str,
                     variables: Sequence[str] | None = None) -> DataFrame:
    """The named variables of every draw in long form (all five by default)."""
    return P.select_variables(_draws(spark, data_dir), variables, KEYS)


def draws_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per draw, one ``name[i]`` column per element."""
    return P.draws_wide(_draws(spark, data_dir), keys=KEYS)


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide draws with table-safe ``name__i`` column names."""
    return P.sanitize_columns(draws_wide(spark, data_dir))


def summarize_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd and quantiles of every parameter element of every segment."""
    long = P.select_variables(_draws(spark, data_dir), P.SUMMARY_VARIABLES, KEYS)
    return P.summarize_draws(long, KEYS)


def split_rhat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split R-hat of every parameter element of every segment."""
    long = P.select_variables(_draws(spark, data_dir), P.SUMMARY_VARIABLES, KEYS)
    return P.split_rhat(long, KEYS)


def export_draws(spark: SparkSession, data_dir: str, path: str | None = None,
                 wide: bool = False) -> DataFrame:
    """Write every variable of every draw to Parquet and return the rows read back.

    Long form by default, partitioned by variable; ``wide=True`` writes the sanitized wide
    layout instead.  A rerun replaces the earlier export.
    """
    path = path or fresh_path(output_root(spark), "draws_export")
    if wide:
        sinks.write_parquet(sanitize_columns(spark, data_dir), path)
        return spark.read.parquet(path)
    long = select_variables(spark, data_dir)
    sinks.write_parquet(long, path)
    return spark.read.parquet(path).select(*long.columns)
