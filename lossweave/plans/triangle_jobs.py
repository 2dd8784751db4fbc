"""Jobs over the cell table built from the wide triangles and earned premium."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.operators import cells as C
from lossweave.operators import development as D
from lossweave.operators.chain_ladder import chain_ladder_reserves as project_years
from lossweave.plans.inputs import portfolio_cells, portfolio_clean_cells
from lossweave.session import fresh_path, output_root
from lossweave.sources import sinks, snapshots
from lossweave.sources.triangles import latest_premium, read_portfolio_triangles

KEYS = ("segment_id",)


def assemble_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the cell table, write it and a report of unreadable values, and return the cells.

    Writes ``<out>/cells`` (the cell table) and ``<out>/cell_parse_report`` (per segment and
    measure, the number of unreadable years and amounts), replacing earlier output.
    """
    out_dir = out_dir or fresh_path(output_root(spark), "run")
    rpt, paid, premium = read_portfolio_triangles(spark, data_dir)
    cells = C.assemble_cells(rpt, paid, premium, KEYS)
    report = C.triangle_parse_report(rpt, "rpt_loss", KEYS).unionByName(
        C.triangle_parse_report(paid, "paid_loss", KEYS))
    sinks.write_parquet(report, f"{out_dir}/cell_parse_report")
    path = sinks.write_parquet(cells, f"{out_dir}/cells")
    return spark.read.parquet(path)


def validate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, the rules its cells break and how many rows break them."""
    return C.validate_cells(portfolio_cells(spark, data_dir), KEYS)


def triangle_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, distinct years and distinct lags per segment, over all assembled cells."""
    return C.triangle_dimensions(portfolio_cells(spark, data_dir), KEYS)


def accident_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean cell's 1-based accident-year index within its segment."""
    return C.accident_index(portfolio_clean_cells(spark, data_dir), KEYS)


def calendar_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean cell's calendar diagonal."""
    return C.calendar_index(portfolio_clean_cells(spark, data_dir), KEYS)


def valuation_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First accident year, current and next valuation diagonal per clean segment."""
    return C.valuation_bounds(portfolio_clean_cells(spark, data_dir), KEYS)


def upper_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training cells known at each segment's valuation diagonal."""
    return C.upper_triangle(portfolio_clean_cells(spark, data_dir), KEYS)


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known, next-diagonal and future cells per clean segment."""
    return C.period_counts(portfolio_clean_cells(spark, data_dir), KEYS)


def log_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs of premium and cumulative reported and paid loss per clean cell."""
    return C.log_amounts(portfolio_clean_cells(spark, data_dir), KEYS)


def cell_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids by lag, then accident year, per clean segment."""
    return C.cell_row_id(portfolio_clean_cells(spark, data_dir), KEYS).select(
        *KEYS, "acc", "dev", "rowid")


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accident year by lag cell of every clean segment."""
    return C.complete_grid(portfolio_clean_cells(spark, data_dir), KEYS)


def matrix_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells read back from each segment's premium vector and loss matrix."""
    grid = C.complete_grid(portfolio_clean_cells(spark, data_dir), KEYS)
    return C.matrix_to_cells(C.triangle_matrix(grid, KEYS), KEYS)


def to_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental reported and paid loss of segments without duplicate cells."""
    cells = C.cells_without_duplicates(portfolio_cells(spark, data_dir), KEYS)
    return D.to_incremental(cells, KEYS)


def to_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative loss rebuilt from the increments."""
    return D.to_cumulative(to_incremental(spark, data_dir), KEYS)


def save_cells(spark: SparkSession, data_dir: str, table: str = "data") -> DataFrame:
    """Store the clean cells with row ids as table ``data``; returns the table read back."""
    numbered = C.cell_row_id(portfolio_clean_cells(spark, data_dir), KEYS)
    return snapshots.save_cells(spark, numbered, table, KEYS)


def split_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provenance rows (segment, measure, year, source year) of both triangles."""
    rpt, paid, _ = read_portfolio_triangles(spark, data_dir)
    parts = []
    for measure, wide in (("rpt_loss", rpt), ("paid_loss", paid)):
        _, prov = C.split_provenance(wide.distinct(), KEYS)
        parts.append(prov.select(*KEYS, F.lit(measure).alias("measure"),
                                 C.parse_year(F.col("ay")).alias("ay"), "source"))
    return parts[0].unionByName(parts[1])


def paid_to_reported_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid over reported cumulative loss of every cell, a check of case-reserve adequacy.

    Equal rows count once; conflicting values of one cell stay apart.  The ratio is null where a
    loss is unknown or nothing is reported.
    """
    cells = portfolio_cells(spark, data_dir).select(*KEYS, "acc", "dev", "rpt_loss", "paid_loss")
    return cells.distinct().withColumn("paid_to_rpt", F.try_divide("paid_loss", "rpt_loss"))


def chain_ladder_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-ladder ultimates and reserves of every segment, a benchmark for the model's."""
    return project_years(portfolio_cells(spark, data_dir), KEYS)


def write_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the model's input tables and return the premium table as read back.

    ``<out>/premium`` has the current premium per accident year, ``<out>/rpt_loss`` and
    ``<out>/paid_loss`` the triangles without their source, ``<out>/rpt_loss_source`` and
    ``<out>/paid_loss_source`` the source of each row.  A rerun replaces them all.
    """
    out_dir = out_dir or f"{output_root(spark)}/inputs"
    rpt, paid, earned = read_portfolio_triangles(spark, data_dir)
    premium = latest_premium(earned, KEYS).select(
        *KEYS, F.col("acc").cast("long").alias("ay"), F.col("premium").cast("long").alias("premium"))
    split = {"rpt_loss": C.split_provenance(rpt, KEYS), "paid_loss": C.split_provenance(paid, KEYS)}
    paths = sinks.write_inputs(premium, {m: wide for m, (wide, _) in split.items()}, out_dir,
                               {m: source for m, (_, source) in split.items()})
    return spark.read.parquet(paths["premium"])
