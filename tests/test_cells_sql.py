"""The cell-table jobs agree with their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from lossweave.operators import cells_sql as S
from lossweave.plans import triangle_jobs as J
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("assemble_cells", J.assemble_cells, S.ASSEMBLE_CELLS, None),
    ("validate_cells", J.validate_cells, S.VALIDATE_CELLS, ["segment_id", "rule"]),
    ("triangle_dimensions", J.triangle_dimensions, S.TRIANGLE_DIMENSIONS, ["segment_id"]),
    ("accident_index", J.accident_index, S.ACCIDENT_INDEX, ["segment_id", "acc", "dev"]),
    ("calendar_index", J.calendar_index, S.CALENDAR_INDEX, ["segment_id", "acc", "dev"]),
    ("valuation_bounds", J.valuation_bounds, S.VALUATION_BOUNDS, ["segment_id"]),
    ("upper_triangle", J.upper_triangle, S.UPPER_TRIANGLE, ["segment_id", "acc", "dev"]),
    ("period_counts", J.period_counts, S.PERIOD_COUNTS, ["segment_id"]),
    ("log_amounts", J.log_amounts, S.LOG_AMOUNTS, ["segment_id", "acc", "dev"]),
    ("cell_row_id", J.cell_row_id, S.CELL_ROW_ID, ["segment_id", "acc", "dev"]),
    ("complete_grid", J.complete_grid, S.COMPLETE_GRID, ["segment_id", "acc", "dev"]),
    ("matrix_to_cells", J.matrix_to_cells, S.MATRIX_TO_CELLS, ["segment_id", "acc", "dev"]),
    ("to_incremental", J.to_incremental, S.TO_INCREMENTAL, ["segment_id", "acc", "dev"]),
    ("to_cumulative", J.to_cumulative, S.TO_CUMULATIVE, ["segment_id", "acc", "dev"]),
    ("chain_ladder_reserves", J.chain_ladder_reserves, S.CHAIN_LADDER_RESERVES,
     ["segment_id", "acc"]),
    ("write_inputs", J.write_inputs, S.WRITE_INPUTS, ["segment_id", "ay"]),
    ("save_cells", J.save_cells, S.SAVE_CELLS, ["segment_id", "rowid"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duckdb_frame(sql, data_dir), key, rel=1e-9)
