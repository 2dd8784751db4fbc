"""Jobs that score the clean cells of every segment under its stored posterior draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossweave.operators import scoring as G
from lossweave.plans.inputs import portfolio_clean_cells, portfolio_draws

KEYS = ("segment_id",)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return portfolio_clean_cells(spark, data_dir), portfolio_draws(spark, data_dir)


def attach_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean cell with each draw of its segment: log premium, effects and lag sigma."""
    return G.attach_parameters(*_inputs(spark, data_dir), KEYS)


def linear_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-scale mean of every clean cell under every draw."""
    return G.linear_predictor(*_inputs(spark, data_dir), KEYS)


def full_mu(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-scale mean of every completed-grid cell under every draw."""
    return G.full_mu(*_inputs(spark, data_dir), KEYS)


def training_mu(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-scale mean of every training cell, numbered as the training vector."""
    return G.training_mu(*_inputs(spark, data_dir), KEYS)


def pointwise_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale normal log likelihood of every grid cell under every draw."""
    return G.pointwise_log_likelihood(*_inputs(spark, data_dir), KEYS)


def lognormal_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money-scale lognormal log likelihood of every grid cell under every draw."""
    return G.lognormal_log_likelihood(*_inputs(spark, data_dir), KEYS)


def predict_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """One predicted cumulative reported loss per grid cell and draw."""
    return G.predict_cumulative(*_inputs(spark, data_dir), keys=KEYS)


def cumulative_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual minus predicted cumulative reported loss per grid cell and draw."""
    return G.cumulative_residuals(*_inputs(spark, data_dir), keys=KEYS)


def predict_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted increments from each draw's predicted cumulative path."""
    return G.predict_incremental(*_inputs(spark, data_dir), keys=KEYS)


def incremental_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual minus predicted incremental reported loss per grid cell and draw."""
    return G.incremental_residuals(*_inputs(spark, data_dir), keys=KEYS)


def predict_current_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted cumulative loss per year on the current valuation diagonal."""
    return G.predict_current_diagonal(*_inputs(spark, data_dir), keys=KEYS)


def predict_next_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted cumulative loss per year on the next calendar diagonal."""
    return G.predict_next_diagonal(*_inputs(spark, data_dir), keys=KEYS)


def predict_ultimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted cumulative loss per year at the last lag."""
    return G.predict_ultimate(*_inputs(spark, data_dir), keys=KEYS)


def score_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-cell score of every grid cell under every draw, in one table."""
    return G.score_cells(*_inputs(spark, data_dir), keys=KEYS)


def total_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per draw, the log likelihood summed over training cells and over all known cells."""
    return G.total_log_likelihood(*_inputs(spark, data_dir), KEYS)


def log_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per draw, the log prior and the training log posterior."""
    return G.log_posterior(*_inputs(spark, data_dir), KEYS)


def predictive_tail_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known cell, the posterior predictive probability of exceeding the actual loss."""
    return G.predictive_tail_probability(*_inputs(spark, data_dir), KEYS)


def residual_by_calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized log residuals by segment and calendar diagonal."""
    return G.residual_by_calendar_year(*_inputs(spark, data_dir), KEYS)


def waic_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widely applicable information criterion of each segment's draws."""
    return G.waic_by_segment(*_inputs(spark, data_dir), KEYS)
