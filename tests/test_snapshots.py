"""Tables that are replaced while they are read, the stream's snapshots, and text files."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd
import pytest

from lossweave.plans import bordereau_jobs
from lossweave.sources import bordereau
from tests.compare import assert_same_rows
from tests.test_ledger_stream import CELL_COLUMNS


def test_text_files_give_the_rows_of_their_lines(spark, small_dir, tmp_path):
    lines = pd.read_parquet(os.path.join(small_dir, "triangle_lines.parquet"))
    for name, rows in lines.groupby("file_name"):
        path = tmp_path / "in box+1" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(rows.sort_values("line_no")["value"]) + "\n")
    folder = str(tmp_path / "in box+1")
    read = {(r.file_name, r.line_no): r.value for r in bordereau.read_text_files(spark, folder).collect()}
    assert read == {(r.file_name, r.line_no): r.value for r in lines.itertuples()}
    from_files = bordereau_jobs.ingest_bordereau_files(spark, folder)
    from_table = bordereau_jobs.ingest_bordereau_text(spark, small_dir)
    assert_same_rows(from_files, from_table.toPandas(), ["segment_id", "measure", "ay"])


def test_lines_keep_their_order_when_a_file_is_read_in_blocks(spark, tmp_path):
    folder = tmp_path / "long"
    folder.mkdir()
    (folder / "a.txt").write_text("".join(f"line {k}\n" for k in range(1, 20_001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = bordereau.read_text_files(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 20_000 and all(r.value == f"line {r.line_no}" for r in rows)
