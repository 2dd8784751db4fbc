"""Reference SQL for the draws jobs, in the DuckDB dialect."""

_UNIQUE_DRAWS = "(SELECT DISTINCT ON (segment_id, chain, draw) * FROM param_draws)"

ANCHOR_EFFECTS = """
SELECT segment_id, chain, draw, list_prepend(0.0::DOUBLE, r_alpha) AS alpha,
       list_append(r_beta, 0.0::DOUBLE) AS beta
FROM param_draws"""

LAG_SIGMA = """
SELECT segment_id, chain, draw, list_transform(sig2, lambda v: sqrt(v)) AS sig FROM param_draws"""

MONOTONE_VARIANCE = """
SELECT segment_id, chain, draw,
       list_transform(range(1, len(sig2) + 1), lambda i: list_sum(sig2[i:])) AS sig2_mono
FROM param_draws"""

# All five variables of every draw, one value per row.
LONG_DRAWS_CTE = f"""
WITH d AS {_UNIQUE_DRAWS},
long AS (
  SELECT segment_id, chain, draw, 'log_elr' AS variable, NULL::INTEGER AS idx, log_elr AS value
  FROM d
  UNION ALL
  SELECT segment_id, chain, draw, 'alpha', CAST(i AS INTEGER),
         list_prepend(0.0::DOUBLE, r_alpha)[i]
  FROM d, range(1, len(r_alpha) + 2) t(i)
  UNION ALL
  SELECT segment_id, chain, draw, 'beta', CAST(i AS INTEGER), list_append(r_beta, 0.0::DOUBLE)[i]
  FROM d, range(1, len(r_beta) + 2) t(i)
  UNION ALL
  SELECT segment_id, chain, draw, 'sig2', CAST(i AS INTEGER), sig2[i]
  FROM d, range(1, len(sig2) + 1) t(i)
  UNION ALL
  SELECT segment_id, chain, draw, 'sig', CAST(i AS INTEGER), sqrt(sig2[i])
  FROM d, range(1, len(sig2) + 1) t(i)
)
"""

SELECT_VARIABLES = LONG_DRAWS_CTE + "SELECT * FROM long"

EXPORT_DRAWS = SELECT_VARIABLES

SUMMARIZE_DRAWS = LONG_DRAWS_CTE + """
SELECT segment_id, variable, idx, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) AS sd,
       quantile_cont(value, 0.05) AS q05, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       quantile_cont(value, 0.95) AS q95
FROM long WHERE variable <> 'sig2' GROUP BY segment_id, variable, idx"""

SPLIT_RHAT = LONG_DRAWS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY segment_id, variable, idx, chain ORDER BY draw) AS pos,
         count(*) OVER (PARTITION BY segment_id, variable, idx, chain) AS n
  FROM long WHERE variable <> 'sig2'
),
halves AS (
  SELECT *, floor(n / 2) AS h,
         CASE WHEN pos <= floor(n / 2) THEN 1 WHEN pos > n - floor(n / 2) THEN 2 END AS half
  FROM ranked
),
seqs AS (
  SELECT segment_id, variable, idx, chain, half, avg(value) AS m, var_samp(value) AS v,
         any_value(h) AS h
  FROM halves WHERE half IS NOT NULL GROUP BY ALL
),
stats AS (
  SELECT segment_id, variable, idx, var_samp(m) AS var_means, avg(v) AS w, avg(h) AS h
  FROM seqs GROUP BY segment_id, variable, idx
)
SELECT segment_id, variable, idx,
       CASE WHEN w > 0 THEN sqrt(((h - 1) / h * w + h * var_means / h) / w) END AS rhat
FROM stats"""

_WIDE_COLUMNS = ", ".join(
    ["log_elr"]
    + [f"list_prepend(0.0::DOUBLE, r_alpha)[{i}] AS alpha__{i}" for i in range(1, 11)]
    + [f"list_append(r_beta, 0.0::DOUBLE)[{i}] AS beta__{i}" for i in range(1, 11)]
    + [f"sqrt(sig2[{i}]) AS sig__{i}" for i in range(1, 11)])

SANITIZE_COLUMNS = f"SELECT segment_id, chain, draw, {_WIDE_COLUMNS} FROM {_UNIQUE_DRAWS}"
