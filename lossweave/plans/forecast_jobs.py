"""Jobs that summarize predictive distributions: quantiles, reserves, back-tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.operators import quantiles as Q
from lossweave.operators.transactions import normalized_line
from lossweave.plans.inputs import portfolio_clean_cells, portfolio_draws
from lossweave.sources.tables import read_table

KEYS = ("segment_id",)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return portfolio_clean_cells(spark, data_dir), portfolio_draws(spark, data_dir)


def expected_ultimate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles over draws of the noise-free ultimate exp(mu) per segment and year."""
    return Q.expected_ultimate_quantiles(*_inputs(spark, data_dir), keys=KEYS)


def approx_full_mu_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles over draws of every grid cell's mu."""
    return Q.approx_full_mu_quantiles(*_inputs(spark, data_dir), keys=KEYS)


def ultimate_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of predictive ultimate loss per segment and year."""
    return Q.ultimate_loss_quantiles(*_inputs(spark, data_dir), keys=KEYS)


def reserve_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the outstanding reserve per segment and year."""
    return Q.reserve_quantiles(*_inputs(spark, data_dir), keys=KEYS)


def next_diagonal_forecast_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of next year's cumulative loss per segment and year."""
    return Q.next_diagonal_forecast_quantiles(*_inputs(spark, data_dir), keys=KEYS)


def holdout_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test: share of held-out cells inside their 90% predictive interval."""
    return Q.holdout_interval_coverage(*_inputs(spark, data_dir), keys=KEYS)


def segment_total_ultimate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of each segment's predictive total ultimate loss."""
    return Q.segment_total_ultimate_quantiles(*_inputs(spark, data_dir), keys=KEYS)


def portfolio_reserve_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the outstanding reserve per line of business and currency."""
    portfolios = read_table(spark, data_dir, "segments",
                            ["segment_id", "line_of_business", "currency"])
    portfolios = portfolios.withColumn("line_of_business", normalized_line(F.col("line_of_business")))
    return Q.portfolio_reserve_quantiles(*_inputs(spark, data_dir), portfolios,
                                         ["line_of_business", "currency"], keys=KEYS)


def reserve_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the loss expected to emerge per segment and future calendar year."""
    return Q.reserve_runoff(*_inputs(spark, data_dir), keys=KEYS)
