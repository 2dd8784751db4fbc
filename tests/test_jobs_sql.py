"""Scoring, draws, ledger and bordereau jobs agree with their reference SQL.

Each job runs on the small tables and on the odd tables (nulls, repeated rows, repeated keys)
and must return the same rows as its DuckDB SQL over the same Parquet files.
"""

from __future__ import annotations

import pytest

from lossweave.operators import draws_sql, scoring_sql, transactions_sql
from lossweave.plans import (
    bordereau_jobs,
    draws_jobs,
    forecast_jobs,
    ledger_jobs,
    scoring_jobs,
)
from lossweave.sources import bordereau_sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("attach_parameters", scoring_jobs.attach_parameters, scoring_sql.ATTACH_PARAMETERS),
    ("linear_predictor", scoring_jobs.linear_predictor, scoring_sql.LINEAR_PREDICTOR),
    ("full_mu", scoring_jobs.full_mu, scoring_sql.FULL_MU),
    ("training_mu", scoring_jobs.training_mu, scoring_sql.TRAINING_MU),
    ("pointwise_log_likelihood", scoring_jobs.pointwise_log_likelihood,
     scoring_sql.POINTWISE_LOG_LIKELIHOOD),
    ("lognormal_log_likelihood", scoring_jobs.lognormal_log_likelihood,
     scoring_sql.LOGNORMAL_LOG_LIKELIHOOD),
    ("total_log_likelihood", scoring_jobs.total_log_likelihood, scoring_sql.TOTAL_LOG_LIKELIHOOD),
    ("log_posterior", scoring_jobs.log_posterior, scoring_sql.LOG_POSTERIOR),
    ("residual_by_calendar_year", scoring_jobs.residual_by_calendar_year,
     scoring_sql.RESIDUAL_BY_CALENDAR_YEAR),
    ("waic_by_segment", scoring_jobs.waic_by_segment, scoring_sql.WAIC_BY_SEGMENT),
    ("expected_ultimate_quantiles", forecast_jobs.expected_ultimate_quantiles,
     scoring_sql.EXPECTED_ULTIMATE_QUANTILES),
    ("reserve_runoff", forecast_jobs.reserve_runoff, scoring_sql.RESERVE_RUNOFF),
    ("anchor_effects", draws_jobs.anchor_effects, draws_sql.ANCHOR_EFFECTS),
    ("lag_sigma", draws_jobs.lag_sigma, draws_sql.LAG_SIGMA),
    ("monotone_variance", draws_jobs.monotone_variance, draws_sql.MONOTONE_VARIANCE),
    ("select_variables", draws_jobs.select_variables, draws_sql.SELECT_VARIABLES),
    ("sanitize_columns", draws_jobs.sanitize_columns, draws_sql.SANITIZE_COLUMNS),
    ("summarize_draws", draws_jobs.summarize_draws, draws_sql.SUMMARIZE_DRAWS),
    ("split_rhat", draws_jobs.split_rhat, draws_sql.SPLIT_RHAT),
    ("export_draws", draws_jobs.export_draws, draws_sql.EXPORT_DRAWS),
    ("cells_from_transactions", ledger_jobs.cells_from_transactions,
     transactions_sql.CELLS_FROM_TRANSACTIONS),
    ("cells_by_line_of_business", ledger_jobs.cells_by_line_of_business,
     transactions_sql.CELLS_BY_LINE_OF_BUSINESS),
    ("late_transaction_audit", ledger_jobs.late_transaction_audit,
     transactions_sql.LATE_TRANSACTION_AUDIT),
    ("validate_transactions", ledger_jobs.validate_transactions,
     transactions_sql.VALIDATE_TRANSACTIONS),
    ("ingest_bordereau_text", bordereau_jobs.ingest_bordereau_text,
     bordereau_sql.INGEST_BORDEREAU_TEXT),
    ("bordereau_cells", bordereau_jobs.bordereau_cells, bordereau_sql.BORDEREAU_CELLS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duckdb_frame(sql, data_dir), rel=1e-6)
