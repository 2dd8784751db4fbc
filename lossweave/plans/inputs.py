"""Loading the model's inputs from a folder of portfolio tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossweave.operators import cells as C
from lossweave.sources.tables import read_table
from lossweave.sources.triangles import read_portfolio_triangles

DRAW_COLUMNS = ["segment_id", "chain", "draw", "log_elr", "r_alpha", "r_beta", "sig2"]


def portfolio_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All assembled cells of the folder's reported and paid triangles and earned premium."""
    rpt, paid, premium = read_portfolio_triangles(spark, data_dir)
    return C.assemble_cells(rpt, paid, premium)


def portfolio_clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of segments that pass every validation rule."""
    return C.clean_cells(portfolio_cells(spark, data_dir))


def portfolio_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored posterior draws."""
    return read_table(spark, data_dir, "param_draws", DRAW_COLUMNS)
