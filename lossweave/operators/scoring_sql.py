"""Reference SQL for the deterministic scoring jobs, in the DuckDB dialect.

Builds on the clean cells and completed grid of ``cells_sql`` and pairs them with the draws of
their segment whose arrays fit the triangle.
"""

from lossweave.operators.cells_sql import CELLS_CTE

PAIRS_CTE = CELLS_CTE.rstrip() + """,
dims AS (
  SELECT segment_id, count(DISTINCT acc) AS n_years, count(DISTINCT dev) AS n_dev
  FROM clean GROUP BY segment_id
),
dr AS (
  SELECT d.segment_id, d.chain, d.draw, d.log_elr, d.r_alpha, d.r_beta, d.sig2,
         list_prepend(0.0::DOUBLE, d.r_alpha) AS alpha, list_append(d.r_beta, 0.0::DOUBLE) AS beta,
         list_transform(d.sig2, lambda v: sqrt(v)) AS sig
  FROM (SELECT DISTINCT ON (segment_id, chain, draw) * FROM param_draws) d
  JOIN dims USING (segment_id)
  WHERE len(d.r_alpha) = dims.n_years - 1 AND len(d.r_beta) = dims.n_dev - 1
    AND len(d.sig2) = dims.n_dev
),
gp AS (
  SELECT g.*, dr.chain, dr.draw, dr.log_elr, dr.r_alpha, dr.r_beta, dr.sig2,
         ln(g.premium) AS log_prem, dr.alpha[g.acc_idx] AS alpha_v, dr.beta[g.dev] AS beta_v,
         dr.sig[g.dev] AS sig_v,
         ln(g.premium) + dr.log_elr + dr.alpha[g.acc_idx] + dr.beta[g.dev] AS mu
  FROM grid g JOIN dr USING (segment_id)
),
cp AS (
  SELECT c.*, dr.chain, dr.draw, dr.log_elr,
         ln(c.premium) AS log_prem, dr.alpha[c.acc_idx] AS alpha_v, dr.beta[c.dev] AS beta_v,
         dr.sig[c.dev] AS sig_v,
         ln(c.premium) + dr.log_elr + dr.alpha[c.acc_idx] + dr.beta[c.dev] AS mu
  FROM indexed c JOIN dr USING (segment_id)
),
gll AS (
  SELECT *, CASE WHEN rpt_loss > 0 THEN
              -0.5 * ln(2 * pi()) - ln(sig_v) - 0.5 * pow((ln(rpt_loss) - mu) / sig_v, 2) END
            AS log_lik
  FROM gp
)
"""

ATTACH_PARAMETERS = PAIRS_CTE + """
SELECT segment_id, chain, draw, acc, dev, log_prem, log_elr, alpha_v AS alpha, beta_v AS beta,
       sig_v AS sig
FROM cp"""

LINEAR_PREDICTOR = PAIRS_CTE + """
SELECT segment_id, chain, draw, acc, dev, log_prem, log_elr, alpha_v AS alpha, beta_v AS beta, mu
FROM cp"""

FULL_MU = PAIRS_CTE + "SELECT segment_id, chain, draw, acc, dev, mu FROM gp"

TRAINING_MU = PAIRS_CTE + """
SELECT segment_id, chain, draw, acc, dev,
       CAST(dense_rank() OVER (PARTITION BY segment_id ORDER BY dev, acc) AS INTEGER) AS rowid, mu
FROM cp WHERE cal <= current_cal"""

POINTWISE_LOG_LIKELIHOOD = PAIRS_CTE + """
SELECT segment_id, chain, draw, acc, dev, log_lik FROM gll"""

LOGNORMAL_LOG_LIKELIHOOD = PAIRS_CTE + """
SELECT segment_id, chain, draw, acc, dev,
       CASE WHEN rpt_loss > 0 THEN log_lik - ln(rpt_loss) END AS log_lik_money
FROM gll"""

TOTAL_LOG_LIKELIHOOD = PAIRS_CTE + """
SELECT segment_id, chain, draw,
       sum(log_lik) FILTER (WHERE cal <= current_cal) AS ll_train,
       sum(log_lik) AS ll_all,
       count(log_lik) FILTER (WHERE cal <= current_cal) AS n_train,
       count(log_lik) AS n_all
FROM gll GROUP BY segment_id, chain, draw"""

LOG_POSTERIOR = PAIRS_CTE + """,
tll AS (
  SELECT segment_id, chain, draw, sum(log_lik) FILTER (WHERE cal <= current_cal) AS ll_train
  FROM gll GROUP BY segment_id, chain, draw
),
prior AS (
  SELECT segment_id, chain, draw,
    list_sum(list_transform(r_alpha, lambda x: -0.5 * ln(2 * pi()) - ln(3.162)
                                          - 0.5 * pow(x / 3.162, 2)))
    + list_sum(list_transform(r_beta, lambda x: -0.5 * ln(2 * pi()) - ln(3.162)
                                         - 0.5 * pow(x / 3.162, 2)))
    + (-0.5 * ln(2 * pi()) - ln(3.162) - 0.5 * pow((log_elr + 0.4) / 3.162, 2))
    + list_sum(list_transform(sig2, lambda v: 0.01 * ln(0.01) - lgamma(0.01) - 1.01 * ln(v)
                                         - 0.01 / v)) AS log_prior
  FROM dr
)
SELECT segment_id, chain, draw, log_prior, ll_train + log_prior AS log_post
FROM tll JOIN prior USING (segment_id, chain, draw)"""

RESIDUAL_BY_CALENDAR_YEAR = PAIRS_CTE + """
SELECT segment_id, cal, count(*) AS n, avg((ln(rpt_loss) - mu) / sig_v) AS mean_r,
       stddev_samp((ln(rpt_loss) - mu) / sig_v) AS sd_r
FROM cp WHERE cal <= current_cal GROUP BY segment_id, cal"""

WAIC_BY_SEGMENT = PAIRS_CTE + """,
cll AS (
  SELECT *, -0.5 * ln(2 * pi()) - ln(sig_v) - 0.5 * pow((ln(rpt_loss) - mu) / sig_v, 2) AS ll
  FROM cp WHERE cal <= current_cal
),
cell_ll AS (
  SELECT segment_id, acc, dev, max(ll) + ln(avg(exp(ll - m))) AS lppd_i, var_samp(ll) AS v_i
  FROM (SELECT *, max(ll) OVER (PARTITION BY segment_id, acc, dev) AS m FROM cll)
  GROUP BY segment_id, acc, dev
)
SELECT segment_id, count(*) AS n_cells, sum(lppd_i) AS lppd, sum(v_i) AS p_waic,
       -2 * (sum(lppd_i) - sum(v_i)) AS waic
FROM cell_ll GROUP BY segment_id"""

EXPECTED_ULTIMATE_QUANTILES = PAIRS_CTE + """
SELECT segment_id, acc, count(*) AS n,
       quantile_cont(exp(mu), 0.05) AS q05, quantile_cont(exp(mu), 0.5) AS q50,
       quantile_cont(exp(mu), 0.95) AS q95
FROM gp WHERE dev = n_lags GROUP BY segment_id, acc"""

RESERVE_RUNOFF = PAIRS_CTE + """
SELECT segment_id, cal_year, any_value(n) AS n_cells, quantile_cont(total, 0.05) AS q05,
       quantile_cont(total, 0.5) AS q50, quantile_cont(total, 0.95) AS q95
FROM (SELECT b.segment_id, b.chain, b.draw, CAST(f.first_acc + b.cal - 1 AS INTEGER) AS cal_year,
             count(*) AS n, sum(exp(b.mu) - exp(a.mu)) AS total
      FROM gp b
      JOIN gp a ON a.segment_id = b.segment_id AND a.chain = b.chain AND a.draw = b.draw
               AND a.acc = b.acc AND a.dev = b.dev - 1
      JOIN (SELECT segment_id, min(acc) AS first_acc FROM clean GROUP BY segment_id) f
        ON f.segment_id = b.segment_id
      WHERE b.cal > b.current_cal
      GROUP BY ALL)
GROUP BY segment_id, cal_year"""
