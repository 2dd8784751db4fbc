"""Results of earlier calls stay readable, and wide draws keep every element."""

from __future__ import annotations

from lossweave.operators import draws as P
from lossweave.plans import triangle_jobs


def test_two_results_of_one_job_are_both_readable(spark, small_dir, odd_dir):
    first = triangle_jobs.assemble_cells(spark, small_dir)
    second = triangle_jobs.assemble_cells(spark, odd_dir)
    assert first.count() > 0 and second.count() > 0


def test_a_twelve_year_triangle_keeps_twelve_elements(spark):
    row = (1, 1, 1, -0.4, [0.1] * 11, [0.2] * 11, [0.5] * 12)
    draws = spark.createDataFrame([row], "segment_id long, chain int, draw int, log_elr double, "
                                  "r_alpha array<double>, r_beta array<double>, sig2 array<double>")
    wide = P.draws_wide(draws, variables=("alpha", "sig2"))
    assert wide.first()["sig2[12]"] == 0.5 and wide.first()["alpha[12]"] == 0.1


def test_paid_to_reported_ratio(spark, odd_dir):
    rows = triangle_jobs.paid_to_reported_ratio(spark, odd_dir).collect()
    assert rows
    for row in rows:
        if row.paid_loss is None or not row.rpt_loss:
            assert row.paid_to_rpt is None
        else:
            assert row.paid_to_rpt == row.paid_loss / row.rpt_loss
