"""Jobs over the claims ledger: validity, cells per segment or line, late bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.operators import transactions as T
from lossweave.session import fresh_path, output_root
from lossweave.sources import sinks
from lossweave.sources.tables import read_table

POLICY_COLUMNS = ["policy_id", "segment_id", "effective_date", "written_premium"]
CLAIM_COLUMNS = ["claim_id", "policy_id", "loss_date"]


def ledger_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ledger, claims and policies, each pruned to the columns the cells need."""
    return (read_table(spark, data_dir, "claim_transactions", list(T.LEDGER_COLUMNS)),
            read_table(spark, data_dir, "claims", CLAIM_COLUMNS),
            read_table(spark, data_dir, "policies", POLICY_COLUMNS))


def cells_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative reported and paid cells per segment, accident year and lag."""
    return T.cells_from_transactions(*ledger_tables(spark, data_dir))


def cells_by_line_of_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative cells pooled per line of business."""
    segments = read_table(spark, data_dir, "segments", ["segment_id", "line_of_business"])
    return T.cells_by_line_of_business(*ledger_tables(spark, data_dir), segments)


def late_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions booked after the valuation date, per segment and accident year."""
    return T.late_transaction_audit(*ledger_tables(spark, data_dir))


def validate_transactions(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Counts of ledger rows breaking each rule; writes the quarantine and the accepted rows.

    ``<out>/ledger_quarantine`` holds each rejected distinct row with all its reasons and
    ``<out>/ledger_accepted`` each accepted row once; both replace earlier output.  The
    counts are computed from the classified rows after they are written, so the ledger is
    classified once.
    """
    out_dir = out_dir or fresh_path(output_root(spark), "run")
    ledger = read_table(spark, data_dir, "claim_transactions")
    claims = read_table(spark, data_dir, "claims", CLAIM_COLUMNS)
    policies = read_table(spark, data_dir, "policies", ["policy_id"])
    classified = T.classify_transactions(ledger, claims, policies)
    path = sinks.write_parquet(classified, f"{out_dir}/ledger_classified")
    stored = spark.read.parquet(path)
    sinks.write_parquet(stored.where(F.size("reasons") > 0).drop("copies"),
                        f"{out_dir}/ledger_quarantine")
    sinks.write_parquet(stored.where(F.size("reasons") == 0).drop("copies", "reasons"),
                        f"{out_dir}/ledger_accepted")
    return T.transaction_rule_counts(stored)
