"""The ledger-to-cells job as a restartable Structured Streaming query.

The claims ledger arrives as a stream of files, roughly in booking order.  The query:

1. applies the row checks of ``transactions.row_checks`` (no watermark: rows booked long
   after their date, even after the valuation date, still count);
2. drops resent copies across batches with streaming ``dropDuplicates("txn_id")``, whose
   state lives in the checkpoint;
3. joins the static claims-and-policies lookup (a stream-static join);
4. keeps, per (segment, accident year), the running per-lag sums as streaming aggregation
   state, emitted in ``update`` mode whenever a year changes;
5. in ``foreachBatch``, turns each changed year into its full set of cumulative cells and
   writes them to a folder named by the batch id; ``current_cells`` takes each year's cells
   from the latest batch that changed it;
6. every few batches, publishes all current cells as a snapshot, so that a reader of the table
   needs that and the batches since, however long the stream has run.

The aggregation state holds totals, not deltas, and a batch only writes its own folder, so
replaying a batch after a failure replaces whatever its first attempt left: together with the
checkpointed offsets and state this gives exactly-once output.  Earlier batches are never
touched.  Stopping and restarting at any point resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.functions.partitioning import expansion_partitions
from lossweave.operators import transactions as T
from lossweave.session import checkpoint_root, output_root
from lossweave.sources import sinks, snapshots
from lossweave.sources.tables import read_table, table_path

KEYS = ["segment_id"]
COMPACT_EVERY = 20  # batches
BATCH_BYTES = 1 << 30  # of ledger files that a batch takes at most, or one larger file
CHANGES_SCHEMA = ("segment_id long, acc int, dev int, premium double, rpt_loss double, "
                  "paid_loss double, batch long")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ledger_schema(spark: SparkSession, source: str):
    """Schema of the ledger files (streaming file sources need it up front)."""
    return spark.read.parquet(source).schema


def ledger_reader(spark: SparkSession, source: str,
                  max_files_per_trigger: int | None) -> DataFrame:
    """A streaming scan of the ledger folder; a single file is watched through its folder.

    Without a number of files, batches are cut by size: each has a fixed cost, which many small
    files would multiply.
    """
    reader = spark.readStream.schema(ledger_schema(spark, source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if not snapshots.is_directory(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def stream_locations(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Checkpoint and output folders for one ledger source, stable across restarts."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return {"checkpoint": f"{checkpoint_root(spark)}/ledger_stream_{tag}",
            "output": f"{output_root(spark)}/ledger_stream_{tag}/cells"}


def _write_changes(premium: DataFrame, output: str, valuation_date: dt.date,
                   compact_every: int):
    def write_batch(changed: DataFrame, batch_id: int) -> None:
        cells = T.with_premium(T.cells_from_lag_sums(changed, KEYS, valuation_date), premium, KEYS)
        sinks.write_parquet(cells, f"{output}/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            snapshots.publish(current_cells(changed.sparkSession, output), f"{output}_snapshots",
                              number=batch_id)
    return write_batch


def current_cells(spark: SparkSession, output: str) -> DataFrame:
    """The maintained cell table: every cell as its latest batch wrote it.

    Reads the newest snapshot and the batches since.
    """
    values = ["premium", "rpt_loss", "paid_loss"]
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(output)
    if versions := snapshots.published_versions(spark, f"{output}_snapshots"):
        through, path = versions[-1]
        changes = changes.where(F.col("batch") > through).unionByName(
            spark.read.parquet(path).withColumn("batch", F.lit(through).cast("long")))
    latest = F.max_by(F.struct(*values), "batch").alias("_latest")
    return (changes.groupBy(*KEYS, "acc", "dev").agg(latest)
            .select(*KEYS, "acc", "dev", *[f"_latest.{v}" for v in values]))


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Start a query with two state partitions per core.

    Every batch opens and saves the store of each partition, even where it changes nothing.  A
    restarted query keeps the number in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, expansion_partitions(spark, per_core=2, least=1))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_ledger_stream(spark: SparkSession, data_dir: str, *,
                        max_files_per_trigger: int | None = 1,
                        ledger_path: str | None = None,
                        valuation_date: dt.date = T.VALUATION_DATE,
                        first_year: int = T.FIRST_ACCIDENT_YEAR,
                        available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the streaming query; returns ``(query, output folder)`` for ``current_cells``.

    ``ledger_path`` is the folder (or file) the ledger files arrive in; by default the
    folder's ``claim_transactions`` table.  Claims and policies are read once as static
    lookups from ``data_dir``.
    """
    source = ledger_path or table_path(data_dir, "claim_transactions")
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    where = stream_locations(spark, ledger_path or data_dir)
    claims = read_table(spark, data_dir, "claims", ["claim_id", "policy_id", "loss_date"])
    policies = read_table(spark, data_dir, "policies",
                          ["policy_id", "segment_id", "effective_date", "written_premium"])
    rows = ledger_reader(spark, source, max_files_per_trigger).select(*T.LEDGER_COLUMNS)
    checked = rows.where(T.row_checks(rows, valuation_date)).dropDuplicates(["txn_id"])
    valid = T.valid_from_rows(checked, T.claim_segments(claims, policies), valuation_date,
                              first_year)
    per_year = T.lag_sums(valid, KEYS, valuation_date, first_year)
    premium = T.policy_year_premium(policies)
    writer = (per_year.writeStream.outputMode("update")
              .option("checkpointLocation", where["checkpoint"])
              .foreachBatch(_write_changes(premium, where["output"], valuation_date, compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_partitions(spark):
        return writer.start(), where["output"]


def stream_transactions_to_cells(spark: SparkSession, data_dir: str,
                                 ledger_path: str | None = None) -> DataFrame:
    """Run the stream over everything available, then return the maintained cell table."""
    query, output = start_ledger_stream(spark, data_dir, ledger_path=ledger_path,
                                        max_files_per_trigger=None)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_cells(spark, output)
