"""Shuffling into shards: the law of the drawn counts, exact sizes, and that no row is lost."""

from __future__ import annotations

import zlib
from math import comb

import pytest
from pyspark.sql import functions as F

from lossweave.llm.uniform_shards import (
    communication_matrix,
    hypergeometric,
    sharded_corpus,
    shuffle_into_shards,
)


@pytest.mark.parametrize(("total", "marked", "drawn"),
                         [(50, 12, 9), (40, 35, 30), (1000, 300, 170), (3, 1, 1), (7, 7, 4), (9, 0, 4)])
def test_drawn_counts_follow_the_hypergeometric_law(spark, total, marked, drawn):
    draws = 20_000
    counts = {row["k"]: row["count"] for row in spark.range(draws).select(hypergeometric(
        F.lit(total), F.lit(marked), F.lit(drawn), F.col("id")).alias("k")).groupBy("k").count().collect()}
    law = {k: draws * comb(marked, k) * comb(total - marked, drawn - k) / comb(total, drawn)
           for k in range(max(0, drawn + marked - total), min(drawn, marked) + 1)}
    assert set(counts) <= set(law)
    common = [k for k, expected in law.items() if expected > 5]
    distance = sum((counts.get(k, 0) - law[k]) ** 2 / law[k] for k in common)
    assert distance < len(common) + 5 * (2 * len(common)) ** 0.5


def test_matrix_adds_up_to_partitions_and_shards(spark):
    sizes = spark.range(300).selectExpr("id * 7 AS part", "id % 41 AS rows")
    matrix = {row["part"]: row["counts"] for row in communication_matrix(sizes, 5, 2).collect()}
    assert {part: sum(counts) for part, counts in matrix.items()} == {
        k * 7: k % 41 for k in range(300)}
    shards = [sum(column) for column in zip(*matrix.values(), strict=True)]
    assert max(shards) - min(shards) <= 1
    assert min(min(counts) for counts in matrix.values()) >= 0


@pytest.mark.parametrize("rows", [0, 3, 2500])
def test_each_row_takes_one_slot(spark, rows):
    docs = spark.range(rows).selectExpr(
        "if(id % 9 = 0, null, id % 5) AS doc_id", "if(id % 4 = 0, null, repeat('x', id % 3)) AS text",
        "id AS shard", "id AS Slot", "id AS at", "id AS part", "id AS key").repartition(7)
    found = shuffle_into_shards(docs, 4).collect()
    assert len(found) == len({row["at"] for row in found}) == rows
    slots = [sorted(row["slot"] for row in found if row["shard"] == k) for k in range(4)]
    assert sum(map(len, slots)) == rows
    assert all(taken == list(range(len(taken))) for taken in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_places_are_uniform(spark):
    """Whichever half of the input a row comes from, each half of a shard is as likely."""
    found = shuffle_into_shards(spark.range(40_000).withColumnRenamed("id", "doc_id"), 4, seed=5)
    table = found.groupBy((F.col("doc_id") < 20_000).alias("early"), "shard",
                          (F.col("slot") < 5_000).alias("front")).count().collect()
    assert len(table) == 16
    assert all(abs(row["count"] - 2_500) < 5 * 50 for row in table)


def test_corpus_job_describes_each_text(spark, odd_dir):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in
             spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = sharded_corpus(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert row["law"] == "rows" and row["grown_shard"] is None
