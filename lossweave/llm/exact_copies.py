"""Exact duplicate documents, found through an extendible hash index kept on shared files.

Texts are equal when they are identical after removing white space.  Each text has a SHA-256
digest, and its leading bits are the hash key.  A *directory* of key prefixes leads to buckets;
where a bucket would hold more than ``capacity`` texts, the directory doubles and the bucket is
split by one more bit.  Each bucket's entries are built from their key range alone: texts that
share a key are chained and told apart by comparing all 32 digest bytes.  Copies are merged
before anything is shuffled, so a text that fills a third of the corpus is one entry per task.

All steps are DataFrame operations on digests; the texts themselves are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY_BITS = 60  # 15 hexadecimal digits of the digest

# Reference SQL for copies_in_corpus (DuckDB).
EXACT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept,
       text_sha256
FROM texts
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space (null counts as empty), in hexadecimal."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Which bucket each key prefix leads to (``slot, bucket``), and the prefix length in bits.

    The directory is as deep as its fullest buckets need: a bucket takes the shortest prefix
    that leaves it at most ``capacity`` distinct keys.
    """
    distinct = keys.select("key").distinct()
    expected = max(1.0, distinct.count() / capacity)
    shallow = max(0, math.floor(math.log2(expected)) - 1)
    depth = shallow + 4
    cells = distinct.groupBy(F.shiftright("key", KEY_BITS - depth).alias("slot")).agg(
        F.count("key").alias("n"))
    splits = []
    for bits in range(shallow, depth):
        prefix = F.shiftright("slot", depth - bits)
        load = F.sum("n").over(Window.partitionBy(prefix))
        splits.append(F.when(load <= capacity, F.shiftleft(prefix, depth - bits)))
    return cells.select("slot", F.coalesce(*splits, "slot").alias("bucket")), depth


def build_index(keys: DataFrame, capacity: int) -> DataFrame:
    """One entry per distinct text: ``bucket, key, text_sha256, group_size, best``.

    ``best`` is the copy that stays: most characters, then smallest doc_id, then first row.
    The entries are written in bucket order, so that a lookup reads the files of its range only.
    """
    buckets, depth = directory(keys, capacity)
    best = F.struct((-F.col("n_chars")).alias("size"), F.col("doc_id").isNull().alias("unnamed"),
                    "doc_id", "row_no")
    entries = keys.groupBy("key", "text_sha256").agg(F.count("row_no").alias("group_size"),
                                                     F.min(best).alias("best"))
    placed = entries.withColumn("slot", F.shiftright("key", KEY_BITS - depth)).join(buckets, "slot")
    return write_once(placed.drop("slot").repartitionByRange("bucket", "key")
                      .sortWithinPartitions("bucket", "key"), "text_index")


def _decide(texts: DataFrame, capacity: int) -> DataFrame:
    digest = text_digest(texts["text"])
    keys = write_once(texts.select("row_no", "doc_id", F.char_length(
        F.coalesce("text", F.lit(""))).alias("n_chars"), digest.alias("text_sha256")).withColumn(
        "key", F.conv(F.substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long")),
        "text_keys")
    index = build_index(keys, capacity).drop("bucket")
    return keys.join(index, ["key", "text_sha256"]).select(
        "row_no", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("best.row_no")).alias("kept"), "text_sha256")


def find_copies(docs: DataFrame, capacity: int = 1 << 16) -> DataFrame:
    """Group documents with equal texts and pick the one of each group that stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (doc_id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space).  Null texts
    count as empty; empty texts are copies of each other.  A null doc_id ranks last.  Of
    repeated rows exactly one is kept.  Other columns of ``docs`` are ignored.
    """
    return _decide(docs.select(F.monotonically_increasing_id().alias("row_no"), docs["doc_id"],
                               docs["text"]), capacity).drop("row_no")


def drop_copies(docs: DataFrame, capacity: int = 1 << 16) -> DataFrame:
    """``docs`` with its own columns, without the rows that ``find_copies`` does not keep."""
    number = "row_no"
    while number in docs.columns:
        number += "_"
    numbered = write_once(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    texts = numbered.select(F.col(number).alias("row_no"), "doc_id", "text")
    dropped = _decide(texts, capacity).where("not kept").select(F.col("row_no").alias("_dropped"))
    return numbered.join(dropped, numbered[number] == dropped["_dropped"], "left_anti").drop(number)


def copies_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies among all documents of a folder."""
    return find_copies(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
