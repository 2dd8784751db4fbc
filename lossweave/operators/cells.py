"""The cell table: one row per segment, accident year and development lag.

Wide triangles are unpivoted into cells, typed, joined to premium and paid loss, checked for
the defects that make a triangle unfit for the model, and enriched with the indices the model
uses (accident index, calendar diagonal, valuation diagonal).

Every per-segment statistic is a window over the segment.  A segment holds at most a few
hundred cells, so the windows are small, and they reuse one hash partitioning by the segment
keys instead of adding an aggregate-and-join per statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossweave.sources.triangles import latest_premium

DEFAULT_KEYS = ("segment_id",)
# A cell value counts when, after trimming, it is a decimal number, optionally negative.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
CELL_COLUMNS = ("acc", "dev", "premium", "rpt_loss", "paid_loss")
VALIDATION_RULES = ("duplicate_cell", "year_gap", "lag_gap", "null_premium",
                    "nonpositive_amount")


def lag_columns(wide: DataFrame) -> list[str]:
    """The ``lag_<d>`` columns of a wide triangle in lag order."""
    lags = [c for c in wide.columns if c.startswith("lag_") and c[4:].isdigit()]
    return sorted(lags, key=lambda c: int(c[4:]))


def parse_amount(value: Column) -> Column:
    """A trimmed decimal string as a double; null, empty and other text give null."""
    text = F.trim(value.cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def parse_year(value: Column) -> Column:
    """A trimmed accident year as an int, or null when it is not an integer."""
    text = F.trim(value.cast("string"))
    return F.when(text.rlike(r"^-?[0-9]{1,9}$"), text.cast("int"))


def split_provenance(wide: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
                     ) -> tuple[DataFrame, DataFrame]:
    """Separate the ``source`` column: (triangle without source, (keys, ay, source))."""
    keys = list(keys)
    provenance = wide.select(*keys, "ay", "source")
    return wide.drop("source"), provenance


def unpivot_triangle(wide: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                     value_name: str = "value") -> DataFrame:
    """Wide to long, one row per (keys, ay, lag); empty cells are kept as null values."""
    keys = list(keys)
    lags = lag_columns(wide)
    long = wide.unpivot([*keys, "ay"], lags, "lag", value_name)
    return long.select(*keys, "ay", F.substring_index("lag", "_", -1).cast("int").alias("dev"),
                       value_name)


def normalize_cells(long: DataFrame, measure: str, keys: Sequence[str] = DEFAULT_KEYS,
                    value_name: str = "value") -> DataFrame:
    """Type the long rows: ``acc`` int from the trimmed year, the amount as a double.

    Rows whose year is not an integer, and missing or unparseable amounts, give no cell.
    """
    keys = list(keys)
    return (long
            .select(*keys, parse_year(F.col("ay")).alias("acc"), "dev",
                    parse_amount(F.col(value_name)).alias(measure))
            .where(F.col("acc").isNotNull() & F.col(measure).isNotNull()))


def triangle_cells(wide: DataFrame, measure: str, keys: Sequence[str] = DEFAULT_KEYS
                   ) -> DataFrame:
    """A wide triangle to typed cells ``(keys, acc, dev, <measure>)``; exact repeats count once."""
    return normalize_cells(unpivot_triangle(wide.distinct(), keys), measure, keys)


def triangle_parse_report(wide: DataFrame, measure: str,
                          keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per segment, how many years and filled lag values could not be read.

    Returns ``(keys, measure, issue, n)`` with issue ``bad_year`` (rows dropped) or
    ``bad_value`` (non-null lag values that are not numbers), only where n > 0.
    """
    keys = list(keys)
    rows = wide.distinct()
    lags = lag_columns(rows)
    bad_values = sum((F.when(F.col(c).isNotNull() & parse_amount(F.col(c)).isNull(), 1)
                      .otherwise(0) for c in lags), F.lit(0))
    per_segment = rows.groupBy(*keys).agg(
        F.count_if(parse_year(F.col("ay")).isNull()).cast("long").alias("bad_year"),
        F.sum(bad_values).cast("long").alias("bad_value"))
    return (per_segment
            .select(*keys, F.lit(measure).alias("measure"),
                    F.expr("stack(2, 'bad_year', bad_year, 'bad_value', bad_value) as (issue, n)"))
            .where(F.col("n") > 0))


def attach_premium(cells: DataFrame, premium: DataFrame,
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Left join of premium ``(keys, acc, premium)``; years without premium keep a null."""
    return cells.join(premium, [*keys, "acc"], "left")


def attach_paid(cells: DataFrame, paid_cells: DataFrame,
                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Left join of paid loss on the cell key; paid cells without a reported cell are dropped."""
    return cells.join(paid_cells, [*keys, "acc", "dev"], "left")


def assemble_cells(rpt_wide: DataFrame, paid_wide: DataFrame, earned_premium: DataFrame,
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Two wide triangles and earned premium to the cell table, in one lazy plan.

    One row per reported cell and matching paid value; conflicting rows for one key are kept
    (``validate_cells`` reports them).  Columns: keys, acc, dev, premium, rpt_loss, paid_loss.
    """
    keys = list(keys)
    rpt = triangle_cells(rpt_wide, "rpt_loss", keys)
    paid = triangle_cells(paid_wide, "paid_loss", keys)
    cells = attach_paid(attach_premium(rpt, latest_premium(earned_premium, keys), keys),
                        paid, keys)
    return cells.select(*keys, *CELL_COLUMNS)


def flag_cells(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Add each segment's violation counts to every one of its cells.

    Columns added: one per rule in ``VALIDATION_RULES``.  One shuffle by the segment keys
    feeds both windows.
    """
    keys = list(keys)
    seg = Window.partitionBy(*keys)
    cell = Window.partitionBy(*keys, "acc", "dev")
    with_dups = cells.repartition(*keys).withColumn("_n_same", F.count(F.lit(1)).over(cell))
    return with_dups.select(
        *cells.columns,
        F.count_if(F.col("_n_same") > 1).over(seg).cast("long").alias("duplicate_cell"),
        (F.max("acc").over(seg) - F.min("acc").over(seg) + 1
         - F.size(F.collect_set("acc").over(seg))).cast("long").alias("year_gap"),
        (F.max("dev").over(seg) - F.size(F.collect_set("dev").over(seg)))
        .cast("long").alias("lag_gap"),
        F.count_if(F.col("premium").isNull()).over(seg).cast("long").alias("null_premium"),
        F.count_if((F.col("premium") <= 0) | (F.col("rpt_loss") <= 0)).over(seg)
        .cast("long").alias("nonpositive_amount"),
    )


def validate_cells(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Violations that make a triangle unfit for the model: ``(keys, rule, n_rows)``.

    Rules: ``duplicate_cell`` (rows whose (acc, dev) appears more than once), ``year_gap``
    (years between the first and last with no row), ``lag_gap`` (lags from 1 to the largest
    with no row), ``null_premium`` and ``nonpositive_amount`` (premium or reported loss <= 0).
    Only counts above zero are returned; a null paid loss is no violation.
    """
    keys = list(keys)
    per_segment = flag_cells(cells, keys).groupBy(*keys).agg(
        *[F.first(r).alias(r) for r in VALIDATION_RULES])
    stack = "stack({}, {}) as (rule, n_rows)".format(
        len(VALIDATION_RULES), ", ".join(f"'{r}', {r}" for r in VALIDATION_RULES))
    return per_segment.select(*keys, F.expr(stack)).where(F.col("n_rows") > 0)


def clean_cells(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Cells of segments without any violation; the model's input."""
    flagged = flag_cells(cells, keys)
    ok = F.lit(True)
    for rule in VALIDATION_RULES:
        ok = ok & (F.col(rule) == 0)
    return flagged.where(ok).select(*cells.columns)


def cells_without_duplicates(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Cells of segments with no duplicate cell (gaps allowed)."""
    return flag_cells(cells, keys).where(F.col("duplicate_cell") == 0).select(*cells.columns)


def triangle_dimensions(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per segment: n_cells (rows, duplicates included), n_years, n_lags (distinct)."""
    return cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_distinct("acc").alias("n_years"),
        F.count_distinct("dev").alias("n_lags"))


def with_indices(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Add the model's indices to clean cells.

    ``min_acc``; ``acc_idx = acc - min_acc + 1``; ``cal = acc_idx + dev - 1``; the valuation
    diagonal ``current_cal`` = the largest ``acc_idx`` (not the largest ``cal``);
    ``next_cal``; ``n_lags`` = the largest lag (equal to the distinct lag count, as clean
    cells have no lag gap).
    """
    keys = list(keys)
    seg = Window.partitionBy(*keys)
    min_acc = F.min("acc").over(seg)
    out = (cells
           .withColumn("min_acc", min_acc)
           .withColumn("acc_idx", (F.col("acc") - F.col("min_acc") + 1).cast("int"))
           .withColumn("cal", (F.col("acc_idx") + F.col("dev") - 1).cast("int"))
           .withColumn("current_cal", (F.max("acc").over(seg) - F.col("min_acc") + 1).cast("int"))
           .withColumn("n_lags", F.max("dev").over(seg).cast("int")))
    return out.withColumn("next_cal", F.col("current_cal") + 1)


def accident_index(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """``acc_idx = acc - min(acc) + 1`` within each segment."""
    return with_indices(cells, keys).select(*keys, "acc", "dev", "acc_idx")


def calendar_index(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The calendar diagonal ``cal = acc_idx + dev - 1``."""
    return with_indices(cells, keys).select(*keys, "acc", "dev", "acc_idx", "cal")


def valuation_bounds(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per segment: first accident year, current valuation diagonal and the next one."""
    return cells.groupBy(*keys).agg(
        F.min("acc").alias("min_acc"),
        (F.max("acc") - F.min("acc") + 1).cast("int").alias("current_cal"),
        (F.max("acc") - F.min("acc") + 2).cast("int").alias("next_cal"))


def upper_triangle(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The training cells: ``cal <= current_cal``; all input columns unchanged."""
    return with_indices(cells, keys).where(F.col("cal") <= F.col("current_cal")) \
        .select(*cells.columns)


def period_counts(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Known, next-diagonal and future cells per segment; future includes the next diagonal."""
    keys = list(keys)
    return with_indices(cells, keys).groupBy(*keys).agg(
        F.count_if(F.col("cal") <= F.col("current_cal")).alias("n_current"),
        F.count_if(F.col("cal") == F.col("next_cal")).alias("n_next"),
        F.count_if(F.col("cal") > F.col("current_cal")).alias("n_future"))


def positive_log(c: Column) -> Column:
    """ln(x), null when x is null, zero or negative."""
    return F.when(c > 0, F.log(c))


def log_amounts(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Natural logs of premium and of cumulative reported and paid loss."""
    return cells.select(*keys, "acc", "dev",
                        positive_log(F.col("premium")).alias("log_prem"),
                        positive_log(F.col("rpt_loss")).alias("log_rpt_loss"),
                        positive_log(F.col("paid_loss")).alias("log_paid_loss"))


def cell_row_id(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Number each segment's cells from 1 by lag, then accident year (export element names)."""
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy("dev", "acc")
    return cells.withColumn("rowid", F.row_number().over(order).cast("int"))


def grid_frame(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Every accident year by lag cell of each segment, with the model's indices.

    One row per distinct acc and dev in 1..N_d (N_d = the segment's lag count).  The year's
    premium repeats across its lags, unknown losses are null, and ``prev_rpt_loss`` /
    ``prev_paid_loss`` carry the year's values at ``dev - 1`` so increments need no second
    window.  Built from one grouped row per year (a map of lag to amounts), so no join back to
    the cells is needed.
    """
    keys = list(keys)
    seg = Window.partitionBy(*keys)
    per_year = (cells.groupBy(*keys, "acc")
                .agg(F.max("premium").alias("premium"),
                     F.max("dev").alias("_max_dev"),
                     F.map_from_entries(F.collect_list(
                         F.struct("dev", F.struct("rpt_loss", "paid_loss")))).alias("_by_dev")))
    per_year = (per_year
                .withColumn("min_acc", F.min("acc").over(seg))
                .withColumn("current_cal",
                            (F.max("acc").over(seg) - F.col("min_acc") + 1).cast("int"))
                .withColumn("n_lags", F.max("_max_dev").over(seg).cast("int"))
                .withColumn("n_years", F.count(F.lit(1)).over(seg).cast("int")))
    grid = per_year.select(
        *keys, "acc", F.explode(F.sequence(F.lit(1), F.col("n_lags"))).alias("dev"),
        "premium", "_by_dev", "min_acc", "current_cal", "n_lags", "n_years")
    here = F.try_element_at(F.col("_by_dev"), F.col("dev"))
    prev = F.try_element_at(F.col("_by_dev"), F.col("dev") - 1)
    return grid.select(
        *keys, "acc", "dev", "premium",
        here["rpt_loss"].alias("rpt_loss"), here["paid_loss"].alias("paid_loss"),
        prev["rpt_loss"].alias("prev_rpt_loss"), prev["paid_loss"].alias("prev_paid_loss"),
        (F.col("acc") - F.col("min_acc") + 1).cast("int").alias("acc_idx"),
        (F.col("acc") - F.col("min_acc") + F.col("dev")).cast("int").alias("cal"),
        "current_cal", "n_lags", "n_years", "min_acc")


def complete_grid(cells: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Every acc by lag cell of each segment; unknown losses null, premium repeated."""
    return grid_frame(cells, keys).select(*keys, *CELL_COLUMNS)


def triangle_matrix(grid: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per segment: ``prem`` by ascending acc and the ``loss_obs`` matrix (years x lags).

    Input: complete-grid rows.  A segment's matrix is at most the triangle's size, so
    collecting one segment's rows is bounded.
    """
    keys = list(keys)
    rows = grid.groupBy(*keys, "acc").agg(
        F.max("premium").alias("premium"),
        F.transform(F.array_sort(F.collect_list(F.struct("dev", "rpt_loss"))),
                    lambda s: s["rpt_loss"]).alias("row"))
    per_seg = rows.groupBy(*keys).agg(
        F.min("acc").alias("min_acc"),
        F.array_sort(F.collect_list(F.struct("acc", "premium", "row"))).alias("_rows"))
    return per_seg.select(*keys, "min_acc",
                          F.transform("_rows", lambda r: r["premium"]).alias("prem"),
                          F.transform("_rows", lambda r: r["row"]).alias("loss_obs"))


def matrix_to_cells(matrix: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """A premium vector and a years x lags matrix back to cells; position gives year and lag."""
    keys = list(keys)
    rows = matrix.select(*keys, "min_acc", "prem",
                         F.posexplode("loss_obs").alias("_row_pos", "_row"))
    cells = rows.select(*keys, "min_acc", "prem", "_row_pos",
                        F.posexplode("_row").alias("_col_pos", "rpt_loss"))
    return cells.select(
        *keys,
        (F.col("min_acc") + F.col("_row_pos")).cast("int").alias("acc"),
        (F.col("_col_pos") + 1).cast("int").alias("dev"),
        F.element_at("prem", F.col("_row_pos") + 1).alias("premium"),
        "rpt_loss")
