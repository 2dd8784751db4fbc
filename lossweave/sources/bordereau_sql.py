"""Reference SQL for the bordereau jobs, in the DuckDB dialect."""

_ACCEPTED_CTE = """
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM triangle_lines),
t AS (
  SELECT file_name, line_no,
         CAST(NULLIF(regexp_extract(file_name, 'seg([0-9]+)', 1), '') AS BIGINT) AS segment_id,
         regexp_extract(file_name, '_(rpt_loss|paid_loss)\\.txt$', 1) AS measure,
         string_split_regex(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '[ \\t]+') AS tok
  FROM l WHERE regexp_replace(value, '^\\s+|\\s+$', '', 'g') <> ''
),
c AS (
  SELECT *, len(tok) = 12 AND len(list_filter(tok, lambda x: NOT regexp_full_match(x, '-?[0-9]+'))) = 0
              AND segment_id IS NOT NULL AND measure <> '' AS good,
         count(*) OVER (PARTITION BY file_name,
                        CASE WHEN regexp_full_match(tok[1], '-?[0-9]+') THEN tok[1] END) AS n_year
  FROM t
),
files AS (
  SELECT file_name FROM c GROUP BY file_name
  HAVING bool_and(good AND (n_year = 1 OR tok[1] IS NULL))
),
acc AS (
  SELECT segment_id, measure, CAST(tok[1] AS INTEGER) AS ay,
         CAST(tok[2] AS DOUBLE) AS lag_1, CAST(tok[3] AS DOUBLE) AS lag_2,
         CAST(tok[4] AS DOUBLE) AS lag_3, CAST(tok[5] AS DOUBLE) AS lag_4,
         CAST(tok[6] AS DOUBLE) AS lag_5, CAST(tok[7] AS DOUBLE) AS lag_6,
         CAST(tok[8] AS DOUBLE) AS lag_7, CAST(tok[9] AS DOUBLE) AS lag_8,
         CAST(tok[10] AS DOUBLE) AS lag_9, CAST(tok[11] AS DOUBLE) AS lag_10,
         CAST(tok[12] AS INTEGER) AS source
  FROM c WHERE file_name IN (SELECT file_name FROM files)
)
"""

INGEST_BORDEREAU_TEXT = _ACCEPTED_CTE + "SELECT * FROM acc"

BORDEREAU_CELLS = _ACCEPTED_CTE + """,
long AS (
  SELECT segment_id, measure, ay AS acc, CAST(substr(lag, 5) AS INTEGER) AS dev, v
  FROM (UNPIVOT acc ON COLUMNS('^lag_[0-9]+$') INTO NAME lag VALUE v)
),
prem AS (
  SELECT segment_id, CAST(ay AS INTEGER) AS acc, CAST(premium AS DOUBLE) AS premium
  FROM (SELECT *, row_number() OVER (PARTITION BY segment_id, ay
                                     ORDER BY as_of DESC, premium DESC NULLS LAST) AS rn
        FROM earned_premium)
  WHERE rn = 1
)
SELECT r.segment_id, r.acc, r.dev, p.premium, r.v AS rpt_loss, q.v AS paid_loss
FROM long r
LEFT JOIN prem p ON p.segment_id = r.segment_id AND p.acc = r.acc
LEFT JOIN long q ON q.measure = 'paid_loss' AND q.segment_id = r.segment_id AND q.acc = r.acc
                AND q.dev = r.dev
WHERE r.measure = 'rpt_loss'"""
