"""The streaming ledger job: after a stop and a restart it holds the batch job's cells."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from lossweave.plans import ledger_jobs
from lossweave.streaming import ledger_stream as LS
from tests.compare import assert_same_rows

CELL_COLUMNS = ["segment_id", "acc", "dev", "premium", "rpt_loss", "paid_loss"]


def _write_part(frame: pd.DataFrame, folder: str, name: str) -> None:
    frame.to_parquet(os.path.join(folder, name), index=False)


def test_stream_survives_restart_and_matches_batch(spark, small_dir):
    ledger = pd.read_parquet(os.path.join(small_dir, "claim_transactions.parquet"))
    arrivals = tempfile.mkdtemp(prefix="ledger-arrivals-")
    first, second, third = (ledger.iloc[i::3] for i in range(3))
    # The second delivery resends some rows of the first: copies must count once.
    resent = pd.concat([second, first.head(25)])
    _write_part(first, arrivals, "part-0.parquet")

    query, output = LS.start_ledger_stream(spark, small_dir, ledger_path=arrivals)
    query.awaitTermination()
    assert query.exception() is None

    _write_part(resent, arrivals, "part-1.parquet")
    _write_part(third, arrivals, "part-2.parquet")
    query, output_again = LS.start_ledger_stream(spark, small_dir, ledger_path=arrivals)
    query.awaitTermination()
    assert query.exception() is None
    assert output_again == output

    streamed = LS.current_cells(spark, output)
    batch = ledger_jobs.cells_from_transactions(spark, small_dir).select(*CELL_COLUMNS)
    assert_same_rows(streamed, batch.toPandas(), ["segment_id", "acc", "dev"])


def test_a_batch_that_fails_halfway_is_replaced(spark, small_dir, monkeypatch):
    ledger = pd.read_parquet(os.path.join(small_dir, "claim_transactions.parquet"))
    arrivals = tempfile.mkdtemp(prefix="ledger-arrivals-")
    _write_part(ledger.iloc[::2], arrivals, "part-0.parquet")
    query, output = LS.start_ledger_stream(spark, small_dir, ledger_path=arrivals)
    query.awaitTermination()

    _write_part(ledger.iloc[1::2], arrivals, "part-1.parquet")
    write = LS.sinks.write_parquet

    def write_half(df, path):
        write(df.where("acc % 2 = 0").selectExpr("segment_id", "acc", "dev", "premium",
                                                 "rpt_loss * 0 as rpt_loss", "paid_loss"), path)
        raise OSError("the disk went away")

    with monkeypatch.context() as broken:
        broken.setattr(LS.sinks, "write_parquet", write_half)
        query, _ = LS.start_ledger_stream(spark, small_dir, ledger_path=arrivals)
        with pytest.raises(StreamingQueryException):
            query.awaitTermination()

    query, _ = LS.start_ledger_stream(spark, small_dir, ledger_path=arrivals)
    query.awaitTermination()
    batch = ledger_jobs.cells_from_transactions(spark, small_dir).select(*CELL_COLUMNS)
    assert_same_rows(LS.current_cells(spark, output), batch.toPandas(),
                     ["segment_id", "acc", "dev"])


def test_small_files_share_a_batch(spark, small_dir):
    ledger = pd.read_parquet(os.path.join(small_dir, "claim_transactions.parquet"))
    arrivals = tempfile.mkdtemp(prefix="ledger-arrivals-")
    for i in range(6):
        _write_part(ledger.iloc[i::6], arrivals, f"part-{i}.parquet")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    query, output = LS.start_ledger_stream(spark, small_dir, ledger_path=arrivals,
                                           max_files_per_trigger=None)
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [len(ledger)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    batch = ledger_jobs.cells_from_transactions(spark, small_dir).select(*CELL_COLUMNS)
    assert_same_rows(LS.current_cells(spark, output), batch.toPandas(),
                     ["segment_id", "acc", "dev"])
