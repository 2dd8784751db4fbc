"""Cells from the claims ledger: validity rules, incremental amounts, running totals.

Plan shape, chosen for a ledger of billions of rows:

* Filters that need only the transaction row (null and kind checks, the valuation cutoff)
  are applied at the scan, where Parquet pushdown drops row groups.
* The ledger is shuffled once, by ``claim_id``: resent copies are dropped within that
  partitioning (copies share every column, so (claim_id, txn_id) identifies a row), and the
  join to claims reuses it.  Claim ids are never hot; a policy is (one master programme holds
  a tenth of all claims), so the claims-to-policies join runs on the claims table, which is
  much smaller than the ledger, and adaptive skew-join splitting spreads the hot policy.
* Amounts are summed per (segment, accident year) into one fixed-length array of per-lag sums
  with map-side partial aggregation, so a hot segment never concentrates raw rows in one task,
  and the running totals are array expressions, with no window or join back.
* Money is summed as DECIMAL, exact to the cent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUATION_DATE = dt.date(2024, 12, 31)
FIRST_ACCIDENT_YEAR = 2015
KINDS = ("PAID", "RESERVE", "RECOVERY")
PAID_KINDS = ("PAID", "RECOVERY")
MONEY = "decimal(20,2)"
TOTAL = "decimal(30,2)"
TRANSACTION_RULES = ("resend", "null_txn_ts", "null_amount", "bad_kind", "unknown_claim",
                     "null_loss_date", "before_loss", "unknown_policy", "after_valuation")
LEDGER_COLUMNS = ("txn_id", "claim_id", "txn_ts", "booked_ts", "kind", "amount")


def _cutoff(valuation_date: dt.date) -> Column:
    """Midnight after the valuation date as a zone-free timestamp."""
    day = valuation_date + dt.timedelta(days=1)
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def normalized_kind(kind: Column) -> Column:
    """Trimmed, upper-cased transaction kind."""
    return F.upper(F.trim(kind))


def normalized_line(line: Column) -> Column:
    """Line of business trimmed, inner white space runs made one space, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(line), r"\s+", " "))


def claim_segments(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """``(claim_id, loss_date, segment_id)`` for claims with a loss date and a known policy."""
    c = claims.select("claim_id", "policy_id", "loss_date").where(F.col("loss_date").isNotNull())
    p = policies.select("policy_id", "segment_id")
    return c.join(p, "policy_id").select("claim_id", "loss_date", "segment_id")


def row_checks(ledger: DataFrame, valuation_date: dt.date = VALUATION_DATE) -> Column:
    """Conditions a transaction must meet on its own: known date, amount and kind, and dated
    before the day after the valuation date."""
    return (F.col("txn_ts").isNotNull() & F.col("amount").isNotNull()
            & normalized_kind(F.col("kind")).isin(*KINDS)
            & (F.col("txn_ts") < _cutoff(valuation_date)))


def distinct_by_claim(ledger: DataFrame) -> DataFrame:
    """Resent copies once, partitioned by claim for the join that follows."""
    return ledger.repartition("claim_id").dropDuplicates(["claim_id", "txn_id"])


def valid_transactions(ledger: DataFrame, claims: DataFrame, policies: DataFrame,
                       valuation_date: dt.date = VALUATION_DATE,
                       first_year: int = FIRST_ACCIDENT_YEAR) -> DataFrame:
    """Valid ledger rows with their segment, accident year and lag.

    Valid: counted once per txn_id; txn_ts, amount and kind known; kind PAID, RESERVE or
    RECOVERY after trimming and case-folding; the claim exists with a loss date and its
    policy exists; date(txn_ts) >= loss_date; txn_ts before the day after the valuation date.
    Returns ``(txn_id, segment_id, acc, dev, kind, amount, booked_ts)`` for accident years
    ``first_year`` to the valuation year.
    """
    rows = ledger.select(*LEDGER_COLUMNS).where(row_checks(ledger, valuation_date))
    return valid_from_rows(distinct_by_claim(rows), claim_segments(claims, policies),
                           valuation_date, first_year)


def policy_year_premium(policies: DataFrame, group_cols: Sequence[str] = ("segment_id",),
                        ) -> DataFrame:
    """Sum of non-null written premium (negatives included) by group and effective year."""
    return (policies.where(F.col("written_premium").isNotNull())
            .groupBy(*group_cols, F.year("effective_date").cast("int").alias("acc"))
            .agg(F.sum(F.col("written_premium").cast(MONEY)).alias("premium")))


def lag_sums(valid: DataFrame, group_cols: Sequence[str],
             valuation_date: dt.date = VALUATION_DATE,
             first_year: int = FIRST_ACCIDENT_YEAR) -> DataFrame:
    """Per (group, acc): arrays ``_rpt`` and ``_paid`` of summed amounts at lags 1..L.

    L = valuation year - first year + 1 bounds every lag, so one grouped row holds a whole
    accident year.  Reported sums all kinds; paid sums PAID and RECOVERY.
    """
    max_lag = valuation_date.year - first_year + 1
    amount = F.col("amount").cast(MONEY)
    paid = F.when(F.col("kind").isin(*PAID_KINDS), amount).otherwise(F.lit(0).cast(MONEY))
    return valid.groupBy(*group_cols, "acc").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("dev") == d, amount)), F.lit(0).cast(TOTAL))
                  for d in range(1, max_lag + 1)]).alias("_rpt"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("dev") == d, paid)), F.lit(0).cast(TOTAL))
                  for d in range(1, max_lag + 1)]).alias("_paid"))


def cells_from_lag_sums(per_lag: DataFrame, group_cols: Sequence[str],
                        valuation_date: dt.date = VALUATION_DATE) -> DataFrame:
    """Cumulative cells (group, acc, dev, rpt_loss, paid_loss), dev 1..valuation_year+1-acc."""
    group_cols = list(group_cols)
    last = F.lit(valuation_date.year + 1) - F.col("acc")
    rows = per_lag.select(*group_cols, "acc", "_rpt", "_paid",
                          F.explode(F.sequence(F.lit(1), last)).alias("dev"))

    def running(arr: str) -> Column:
        return F.aggregate(F.slice(arr, 1, F.col("dev")), F.lit(0).cast(TOTAL),
                           lambda acc, x: (acc + x).cast(TOTAL))

    return rows.select(*group_cols, "acc", F.col("dev").cast("int").alias("dev"),
                       running("_rpt").cast("double").alias("rpt_loss"),
                       running("_paid").cast("double").alias("paid_loss"))


def with_premium(cells: DataFrame, premium: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Attach premium by (group, acc); null where there is none."""
    group_cols = list(group_cols)
    prem = premium.select(*group_cols, "acc", F.col("premium").cast("double").alias("premium"))
    return cells.join(prem, [*group_cols, "acc"], "left").select(
        *group_cols, "acc", "dev", "premium", "rpt_loss", "paid_loss")


def ledger_cells(valid: DataFrame, premium: DataFrame, group_cols: Sequence[str],
                 valuation_date: dt.date = VALUATION_DATE,
                 first_year: int = FIRST_ACCIDENT_YEAR) -> DataFrame:
    """Cumulative reported and paid loss per (group, acc, dev), dev 1..valuation_year+1-acc.

    Every (group, acc) with a valid transaction gets all its lags up to the valuation
    diagonal, including lags without transactions.
    """
    per_lag = lag_sums(valid, group_cols, valuation_date, first_year)
    return with_premium(cells_from_lag_sums(per_lag, group_cols, valuation_date), premium,
                        group_cols)


def valid_from_rows(rows: DataFrame, claim_info: DataFrame,
                    valuation_date: dt.date = VALUATION_DATE,
                    first_year: int = FIRST_ACCIDENT_YEAR) -> DataFrame:
    """Deduplicated, row-checked ledger rows joined to ``claim_segments``: the valid rows."""
    joined = rows.join(claim_info, "claim_id")
    acc = F.year("loss_date")
    out = joined.where(F.to_date("txn_ts") >= F.col("loss_date")).select(
        "txn_id", "segment_id", acc.cast("int").alias("acc"),
        (F.year("txn_ts") - acc + 1).cast("int").alias("dev"),
        normalized_kind(F.col("kind")).alias("kind"), "amount", "booked_ts")
    return out.where(F.col("acc").between(first_year, valuation_date.year))


def cells_from_transactions(ledger: DataFrame, claims: DataFrame, policies: DataFrame,
                            valuation_date: dt.date = VALUATION_DATE,
                            first_year: int = FIRST_ACCIDENT_YEAR) -> DataFrame:
    """Cumulative cells per segment, accident year and lag from the claims ledger.

    Premium is the segment's written premium of policies effective in the accident year.
    """
    valid = valid_transactions(ledger, claims, policies, valuation_date, first_year)
    return ledger_cells(valid, policy_year_premium(policies), ["segment_id"], valuation_date,
                        first_year)


def cells_by_line_of_business(ledger: DataFrame, claims: DataFrame, policies: DataFrame,
                              segments: DataFrame, valuation_date: dt.date = VALUATION_DATE,
                              first_year: int = FIRST_ACCIDENT_YEAR) -> DataFrame:
    """As ``cells_from_transactions`` but pooled over all segments of a line of business.

    Policies and transactions of segments missing from ``segments`` are left out.
    """
    lines = segments.select("segment_id",
                            normalized_line(F.col("line_of_business")).alias("line_of_business"))
    known_policies = policies.join(lines, "segment_id")
    valid = valid_transactions(ledger, claims, known_policies, valuation_date, first_year)
    valid = valid.join(lines, "segment_id")
    premium = policy_year_premium(known_policies, ["line_of_business"])
    return ledger_cells(valid, premium, ["line_of_business"], valuation_date, first_year)


def late_transaction_audit(ledger: DataFrame, claims: DataFrame, policies: DataFrame,
                           valuation_date: dt.date = VALUATION_DATE,
                           first_year: int = FIRST_ACCIDENT_YEAR) -> DataFrame:
    """Valid transactions dated by the valuation date but booked after it, per segment and year."""
    valid = valid_transactions(ledger, claims, policies, valuation_date, first_year)
    late = valid.where(F.col("booked_ts") >= _cutoff(valuation_date))
    amount = F.col("amount").cast(MONEY)
    return late.groupBy("segment_id", "acc").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.sum(amount).cast("double").alias("late_rpt_amount"),
        F.coalesce(F.sum(F.when(F.col("kind").isin(*PAID_KINDS), amount)),
                   F.lit(0).cast(TOTAL)).cast("double").alias("late_paid_amount"))


def classify_transactions(ledger: DataFrame, claims: DataFrame, policies: DataFrame,
                          valuation_date: dt.date = VALUATION_DATE) -> DataFrame:
    """Every distinct ledger row with the list of rules it breaks (``reasons``) and ``copies``.

    ``copies`` is how many times the row arrived.  The rules are those of
    ``TRANSACTION_RULES`` except ``resend``, which is a count of extra copies.
    """
    counted = ledger.repartition("claim_id").groupBy("claim_id", "txn_id").agg(
        *[F.first(c).alias(c) for c in ledger.columns if c not in ("claim_id", "txn_id")],
        F.count(F.lit(1)).alias("copies"))
    claim_info = claims.select("claim_id", "policy_id", "loss_date").withColumnRenamed(
        "policy_id", "_claim_policy_id").withColumn("_claim_found", F.lit(True))
    known = policies.select(F.col("policy_id").alias("_claim_policy_id"),
                            F.lit(True).alias("_policy_found"))
    info = claim_info.join(known, "_claim_policy_id", "left")
    rows = counted.join(info, "claim_id", "left")
    claim_found = F.col("_claim_found").isNotNull()
    checks = {
        "null_txn_ts": F.col("txn_ts").isNull(),
        "null_amount": F.col("amount").isNull(),
        "bad_kind": F.col("kind").isNull() | ~normalized_kind(F.col("kind")).isin(*KINDS),
        "unknown_claim": ~claim_found,
        "null_loss_date": claim_found & F.col("loss_date").isNull(),
        "before_loss": F.to_date("txn_ts") < F.col("loss_date"),
        "unknown_policy": claim_found & F.col("_policy_found").isNull(),
        "after_valuation": F.col("txn_ts") >= _cutoff(valuation_date),
    }
    reasons = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks.items()]),
                       lambda r: r.isNotNull())
    return rows.select(*ledger.columns, "copies", reasons.alias("reasons"))


def transaction_rule_counts(classified: DataFrame) -> DataFrame:
    """One row per rule, all of them, zero counts included: ``(rule, n_rows)``."""
    aggs = [F.sum(F.col("copies") - 1).cast("long").alias("resend")]
    aggs += [F.count_if(F.array_contains("reasons", r)).cast("long").alias(r)
             for r in TRANSACTION_RULES[1:]]
    stack = "stack({}, {}) as (rule, n_rows)".format(
        len(TRANSACTION_RULES), ", ".join(f"'{r}', coalesce({r}, 0L)" for r in TRANSACTION_RULES))
    return classified.agg(*aggs).select(F.expr(stack))
