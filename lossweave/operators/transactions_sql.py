"""Reference SQL for the claims-ledger jobs, in the DuckDB dialect."""

_VALID = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM claim_transactions),
cs AS (
  SELECT c.claim_id, c.loss_date, p.segment_id
  FROM claims c JOIN {policies} p ON p.policy_id = c.policy_id
  WHERE c.loss_date IS NOT NULL
),
v AS (
  SELECT t.txn_id, cs.segment_id, year(cs.loss_date) AS acc,
         year(t.txn_ts) - year(cs.loss_date) + 1 AS dev, upper(trim(t.kind)) AS kind,
         CAST(t.amount AS DECIMAL(20,2)) AS amount, t.booked_ts
  FROM t JOIN cs USING (claim_id)
  WHERE t.txn_ts IS NOT NULL AND t.amount IS NOT NULL
    AND upper(trim(t.kind)) IN ('PAID', 'RESERVE', 'RECOVERY')
    AND CAST(t.txn_ts AS DATE) >= cs.loss_date AND t.txn_ts < TIMESTAMP '2025-01-01'
    AND year(cs.loss_date) BETWEEN 2015 AND 2024
)"""

_CELLS = """,
inc AS (
  SELECT {group}, acc, dev, sum(amount) AS rpt,
         sum(CASE WHEN kind IN ('PAID', 'RECOVERY') THEN amount ELSE 0 END) AS paid
  FROM vg GROUP BY ALL
),
g AS (SELECT {group}, acc, unnest(range(1, 2026 - acc)) AS dev
      FROM (SELECT DISTINCT {group}, acc FROM vg)),
prem AS (
  SELECT {group}, year(effective_date) AS acc, sum(CAST(written_premium AS DECIMAL(20,2))) AS premium
  FROM pg WHERE written_premium IS NOT NULL GROUP BY ALL
)
SELECT g.{group}, CAST(g.acc AS INTEGER) AS acc, CAST(g.dev AS INTEGER) AS dev,
       CAST(p.premium AS DOUBLE) AS premium,
       CAST(sum(coalesce(i.rpt, 0)) OVER w AS DOUBLE) AS rpt_loss,
       CAST(sum(coalesce(i.paid, 0)) OVER w AS DOUBLE) AS paid_loss
FROM g
LEFT JOIN inc i ON i.{group} = g.{group} AND i.acc = g.acc AND i.dev = g.dev
LEFT JOIN prem p ON p.{group} = g.{group} AND p.acc = g.acc
WINDOW w AS (PARTITION BY g.{group}, g.acc ORDER BY g.dev ROWS UNBOUNDED PRECEDING)"""

CELLS_FROM_TRANSACTIONS = (
    _VALID.format(policies="policies")
    + ",\nvg AS (SELECT * FROM v),\npg AS (SELECT * FROM policies)"
    + _CELLS.format(group="segment_id"))

CELLS_BY_LINE_OF_BUSINESS = (
    """
WITH lines AS (
  SELECT segment_id, lower(regexp_replace(trim(line_of_business), '\\s+', ' ', 'g'))
         AS line_of_business
  FROM segments
),
kp AS (SELECT p.* FROM policies p JOIN lines USING (segment_id)),"""
    + _VALID.format(policies="kp").replace("WITH t AS", "t AS", 1)
    + ",\nvg AS (SELECT v.*, l.line_of_business FROM v JOIN lines l USING (segment_id)),"
    + "\npg AS (SELECT kp.*, l.line_of_business FROM kp JOIN lines l USING (segment_id))"
    + _CELLS.format(group="line_of_business"))

LATE_TRANSACTION_AUDIT = _VALID.format(policies="policies") + """
SELECT segment_id, CAST(acc AS INTEGER) AS acc, count(*) AS n_late,
       CAST(sum(amount) AS DOUBLE) AS late_rpt_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE kind IN ('PAID', 'RECOVERY')), 0) AS DOUBLE)
         AS late_paid_amount
FROM v WHERE booked_ts >= TIMESTAMP '2025-01-01' GROUP BY segment_id, acc"""

VALIDATE_TRANSACTIONS = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM claim_transactions),
r AS (
  SELECT t.*, c.claim_id IS NOT NULL AS claim_found, c.loss_date,
         p.policy_id IS NOT NULL AS policy_found
  FROM t LEFT JOIN claims c ON c.claim_id = t.claim_id
  LEFT JOIN policies p ON p.policy_id = c.policy_id
),
counts AS (
  SELECT
    (SELECT count(*) FROM claim_transactions) - (SELECT count(DISTINCT txn_id) FROM claim_transactions)
      AS resend,
    count(*) FILTER (WHERE txn_ts IS NULL) AS null_txn_ts,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE kind IS NULL OR upper(trim(kind)) NOT IN ('PAID', 'RESERVE', 'RECOVERY'))
      AS bad_kind,
    count(*) FILTER (WHERE NOT claim_found) AS unknown_claim,
    count(*) FILTER (WHERE claim_found AND loss_date IS NULL) AS null_loss_date,
    count(*) FILTER (WHERE CAST(txn_ts AS DATE) < loss_date) AS before_loss,
    count(*) FILTER (WHERE claim_found AND NOT policy_found) AS unknown_policy,
    count(*) FILTER (WHERE txn_ts >= TIMESTAMP '2025-01-01') AS after_valuation
  FROM r
)
SELECT rule, CAST(n_rows AS BIGINT) AS n_rows
FROM (UNPIVOT counts ON resend, null_txn_ts, null_amount, bad_kind, unknown_claim,
      null_loss_date, before_loss, unknown_policy, after_valuation INTO NAME rule VALUE n_rows)"""
