"""Reference SQL for the cell-table jobs, in the DuckDB dialect.

Each constant states in plain SQL what one job returns, over views named after the portfolio
tables (``rpt_triangles``, ``paid_triangles``, ``earned_premium``, ``param_draws``).  The tests
run them with DuckDB and compare the results with the Spark jobs.
"""

# Cells of one wide triangle: exact repeats once, trimmed integer years, trimmed decimal amounts.
_TRIANGLE_CELLS = """
{name} AS (
  SELECT segment_id, TRY_CAST(trim(ay) AS INTEGER) AS acc,
         CAST(substr(lag, 5) AS INTEGER) AS dev, TRY_CAST(trim(raw) AS DOUBLE) AS {measure}
  FROM (UNPIVOT (SELECT DISTINCT * FROM {table}) ON COLUMNS('^lag_[0-9]+$')
        INTO NAME lag VALUE raw)
  WHERE regexp_full_match(trim(ay), '-?[0-9]{{1,9}}')
    AND regexp_full_match(trim(raw), '-?[0-9]+(\\.[0-9]+)?')
)"""

# All assembled cells, the validation rules per segment, and the clean cells.
CELLS_CTE = "WITH " + ",".join([
    _TRIANGLE_CELLS.format(name="rpt", measure="rpt_loss", table="rpt_triangles"),
    _TRIANGLE_CELLS.format(name="paid", measure="paid_loss", table="paid_triangles"),
    """
prem AS (
  SELECT segment_id, CAST(ay AS INTEGER) AS acc, CAST(premium AS DOUBLE) AS premium
  FROM (SELECT *, row_number() OVER (PARTITION BY segment_id, ay
                                     ORDER BY as_of DESC, premium DESC NULLS LAST) AS rn
        FROM earned_premium)
  WHERE rn = 1
)""",
    """
cells AS (
  SELECT r.segment_id, r.acc, r.dev, p.premium, r.rpt_loss, q.paid_loss
  FROM rpt r
  LEFT JOIN prem p ON p.segment_id = r.segment_id AND p.acc = r.acc
  LEFT JOIN paid q ON q.segment_id = r.segment_id AND q.acc = r.acc AND q.dev = r.dev
)""",
    """
per_cell AS (SELECT segment_id, acc, dev, count(*) AS n FROM cells GROUP BY ALL)""",
    """
seg_rules AS (
  SELECT s.segment_id, s.duplicate_cell, s.year_gap, s.lag_gap, r.null_premium,
         r.nonpositive_amount
  FROM (SELECT segment_id,
               sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS duplicate_cell,
               max(acc) - min(acc) + 1 - count(DISTINCT acc) AS year_gap,
               max(dev) - count(DISTINCT dev) AS lag_gap
        FROM per_cell GROUP BY segment_id) s
  JOIN (SELECT segment_id,
               count(*) FILTER (WHERE premium IS NULL) AS null_premium,
               count(*) FILTER (WHERE premium <= 0 OR rpt_loss <= 0) AS nonpositive_amount
        FROM cells GROUP BY segment_id) r USING (segment_id)
)""",
    """
violations AS (
  SELECT segment_id, rule, CAST(n_rows AS BIGINT) AS n_rows
  FROM (UNPIVOT seg_rules ON duplicate_cell, year_gap, lag_gap, null_premium, nonpositive_amount
        INTO NAME rule VALUE n_rows)
  WHERE n_rows > 0
)""",
    """
clean AS (
  SELECT * FROM cells WHERE segment_id NOT IN (SELECT segment_id FROM violations)
)""",
    """
indexed AS (
  SELECT *, acc - min_acc + 1 AS acc_idx, acc - min_acc + dev AS cal,
         max_acc - min_acc + 1 AS current_cal, n_lags
  FROM (SELECT *, min(acc) OVER (PARTITION BY segment_id) AS min_acc,
               max(acc) OVER (PARTITION BY segment_id) AS max_acc,
               max(dev) OVER (PARTITION BY segment_id) AS n_lags
        FROM clean)
)""",
    """
grid AS (
  SELECT y.segment_id, y.acc, g.dev, y.premium, c.rpt_loss, c.paid_loss,
         y.acc - y.min_acc + 1 AS acc_idx, y.acc - y.min_acc + g.dev AS cal,
         y.current_cal, y.n_lags
  FROM (SELECT segment_id, acc, max(premium) AS premium, any_value(min_acc) AS min_acc,
               any_value(current_cal) AS current_cal, any_value(n_lags) AS n_lags
        FROM (SELECT *, min(acc) OVER (PARTITION BY segment_id) AS min_acc,
                     max(acc) OVER (PARTITION BY segment_id)
                       - min(acc) OVER (PARTITION BY segment_id) + 1 AS current_cal,
                     max(dev) OVER (PARTITION BY segment_id) AS n_lags
              FROM clean)
        GROUP BY segment_id, acc) y
  CROSS JOIN LATERAL (SELECT unnest(range(1, y.n_lags + 1)) AS dev) g
  LEFT JOIN clean c ON c.segment_id = y.segment_id AND c.acc = y.acc AND c.dev = g.dev
)""",
]) + "\n"

ASSEMBLE_CELLS = CELLS_CTE + "SELECT * FROM cells"

VALIDATE_CELLS = CELLS_CTE + "SELECT * FROM violations"

TRIANGLE_DIMENSIONS = CELLS_CTE + """
SELECT segment_id, count(*) AS n_cells, count(DISTINCT acc) AS n_years,
       count(DISTINCT dev) AS n_lags
FROM cells GROUP BY segment_id"""

ACCIDENT_INDEX = CELLS_CTE + "SELECT segment_id, acc, dev, acc_idx FROM indexed"

CALENDAR_INDEX = CELLS_CTE + "SELECT segment_id, acc, dev, acc_idx, cal FROM indexed"

VALUATION_BOUNDS = CELLS_CTE + """
SELECT segment_id, min(acc) AS min_acc, max(acc) - min(acc) + 1 AS current_cal,
       max(acc) - min(acc) + 2 AS next_cal
FROM clean GROUP BY segment_id"""

UPPER_TRIANGLE = CELLS_CTE + """
SELECT segment_id, acc, dev, premium, rpt_loss, paid_loss FROM indexed WHERE cal <= current_cal"""

PERIOD_COUNTS = CELLS_CTE + """
SELECT segment_id,
       count(*) FILTER (WHERE cal <= current_cal) AS n_current,
       count(*) FILTER (WHERE cal = current_cal + 1) AS n_next,
       count(*) FILTER (WHERE cal > current_cal) AS n_future
FROM indexed GROUP BY segment_id"""

LOG_AMOUNTS = CELLS_CTE + """
SELECT segment_id, acc, dev,
       CASE WHEN premium > 0 THEN ln(premium) END AS log_prem,
       CASE WHEN rpt_loss > 0 THEN ln(rpt_loss) END AS log_rpt_loss,
       CASE WHEN paid_loss > 0 THEN ln(paid_loss) END AS log_paid_loss
FROM clean"""

CELL_ROW_ID = CELLS_CTE + """
SELECT segment_id, acc, dev,
       CAST(row_number() OVER (PARTITION BY segment_id ORDER BY dev, acc) AS INTEGER) AS rowid
FROM clean"""

SAVE_CELLS = CELLS_CTE + """
SELECT segment_id,
       CAST(row_number() OVER (PARTITION BY segment_id ORDER BY dev, acc) AS INTEGER) AS rowid,
       acc, dev, premium, rpt_loss AS cum_rpt_loss
FROM clean"""

COMPLETE_GRID = CELLS_CTE + """
SELECT segment_id, acc, dev, premium, rpt_loss, paid_loss FROM grid"""

MATRIX_TO_CELLS = CELLS_CTE + "SELECT segment_id, acc, dev, premium, rpt_loss FROM grid"

# Segments with no duplicate cell, gaps allowed.
_NO_DUPLICATES = """,
nodup AS (
  SELECT * FROM cells WHERE segment_id NOT IN
    (SELECT segment_id FROM violations WHERE rule = 'duplicate_cell')
),
inc AS (
  SELECT a.segment_id, a.acc, a.dev,
         CASE WHEN a.dev = 1 THEN a.rpt_loss ELSE a.rpt_loss - b.rpt_loss END AS inc_rpt_loss,
         CASE WHEN a.dev = 1 THEN a.paid_loss ELSE a.paid_loss - b.paid_loss END AS inc_paid_loss
  FROM nodup a
  LEFT JOIN nodup b ON b.segment_id = a.segment_id AND b.acc = a.acc AND b.dev = a.dev - 1
)
"""

TO_INCREMENTAL = CELLS_CTE.rstrip() + _NO_DUPLICATES + "SELECT * FROM inc"

TO_CUMULATIVE = CELLS_CTE.rstrip() + _NO_DUPLICATES + """
SELECT a.segment_id, a.acc, a.dev,
       CASE WHEN count(b.inc_rpt_loss) = a.dev THEN sum(b.inc_rpt_loss) END AS cum_rpt_loss,
       CASE WHEN count(b.inc_paid_loss) = a.dev THEN sum(b.inc_paid_loss) END AS cum_paid_loss
FROM inc a JOIN inc b ON b.segment_id = a.segment_id AND b.acc = a.acc AND b.dev <= a.dev
GROUP BY a.segment_id, a.acc, a.dev"""

CHAIN_LADDER_RESERVES = CELLS_CTE.rstrip() + """,
known AS (
  SELECT segment_id, acc, dev,
         CASE WHEN lo = hi AND acc - min(acc) OVER seg + dev
                           <= max(acc) OVER seg - min(acc) OVER seg + 1 THEN lo END AS loss,
         max(dev) OVER seg AS last_lag
  FROM (SELECT segment_id, acc, dev, min(rpt_loss) AS lo, max(rpt_loss) AS hi
        FROM cells GROUP BY ALL)
  WINDOW seg AS (PARTITION BY segment_id)
),
factor AS (
  SELECT a.segment_id, a.dev, sum(b.loss) / nullif(sum(a.loss), 0) AS f
  FROM known a
  JOIN known b ON b.segment_id = a.segment_id AND b.acc = a.acc AND b.dev = a.dev + 1
  WHERE a.loss IS NOT NULL AND b.loss IS NOT NULL
  GROUP BY ALL
),
years AS (
  SELECT segment_id, acc, any_value(last_lag) AS last_lag,
         max(dev) FILTER (WHERE loss IS NOT NULL) AS latest_dev,
         arg_max(loss, dev) FILTER (WHERE loss IS NOT NULL) AS latest
  FROM known GROUP BY ALL
),
projected AS (
  SELECT y.segment_id, y.acc, y.latest_dev, y.latest,
         CASE WHEN y.latest_dev = y.last_lag THEN y.latest
              WHEN count(f.f) = y.last_lag - y.latest_dev THEN y.latest * product(f.f)
         END AS ultimate
  FROM years y
  LEFT JOIN factor f ON f.segment_id = y.segment_id AND f.dev >= y.latest_dev
  GROUP BY y.segment_id, y.acc, y.latest_dev, y.latest, y.last_lag
)
SELECT *, ultimate - latest AS reserve FROM projected"""

# Current premium per accident year, null where the latest figure is null.
WRITE_INPUTS = """
SELECT segment_id, ay, premium
FROM (SELECT *, row_number() OVER (PARTITION BY segment_id, ay
                                   ORDER BY as_of DESC, premium DESC NULLS LAST) AS rn
      FROM earned_premium)
WHERE rn = 1"""
