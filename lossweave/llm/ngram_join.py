"""Similarity join of documents on their word n-grams, by filters under many token orders.

Two documents are linked when the Jaccard similarity of their sets of word n-grams reaches a
threshold.  A *token order* is a random but global order of all n-grams.  If two sets are
similar, their first n-grams under an order are equal with a probability equal to their
similarity.  A candidate pair must share that one-token prefix under six orders at once: the six
filters are intersected in one join key, before any text is compared.  Enough such keys are
built from further orders that a pair exactly at the threshold escapes all of them with a
probability below 1e-12.

1. Each document gets its set size, a digest of its set and its keys.  Equal sets are merged
   first, so exact copies cost nothing later on.
2. Each key links its documents to the smallest one, never to each other.  Connected documents
   form a *block*; every pair above the threshold lies in one block.
3. Blocks are compared exactly, n-gram by n-gram.  A large block is cut into tiles of bounded
   size that are compared tile against tile, so no task holds a whole block.  A tile returns one
   link per document to its local group, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.llm.components import connected_components
from lossweave.llm.groups import consecutive_groups
from lossweave.llm.words import MULTIPLIER, mix, shingles, slices, split_words
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

ORDERS_PER_KEY = 6
MISSED_PAIRS = 1e-12
TILE = 1024  # documents on one side of a comparison


def n_keys(percent: int) -> int:
    """Keys needed so that a pair at the threshold misses all with probability MISSED_PAIRS."""
    return math.ceil(math.log(MISSED_PAIRS) / math.log1p(-(percent / 100) ** ORDERS_PER_KEY))


def first_tokens(tokens: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The rank of the first token of a set under each order."""
    ranks = np.full(len(flips), 0xFFFFFFFF, np.uint32)
    tokens = tokens.astype(np.uint32)
    for start in range(0, len(tokens), 1024):
        part = (tokens[start:start + 1024] ^ flips[:, None]) * factors[:, None]
        np.minimum(ranks, part.min(axis=1), out=ranks)
    return ranks


def ngram_sets(batches: Iterable[pa.RecordBatch], size: int, percent: int
               ) -> Iterator[pa.RecordBatch]:
    """``node, doc_id, n_shingles, set_id, keys`` of each document."""
    keys = n_keys(percent)
    rng = np.random.default_rng(11)
    flips, factors = rng.integers(0, 1 << 32, (2, keys * ORDERS_PER_KEY), np.uint32)
    factors |= np.uint32(1)
    for batch in batches:
        for part in slices(batch, "text"):
            tokens, bounds = shingles(split_words(part.column("text")), size)
            counts, ids = np.zeros(part.num_rows, np.int64), []
            ranks = np.zeros((part.num_rows, len(flips)), np.uint64)
            for row in range(part.num_rows):
                found = np.unique(tokens[bounds[row]:bounds[row + 1]])
                counts[row] = len(found)
                ids.append(xxhash.xxh3_128_digest(found) if len(found) else None)
                if len(found):
                    ranks[row] = first_tokens(found, flips, factors)
            ranks = ranks.reshape(part.num_rows, keys, ORDERS_PER_KEY)
            joined = np.broadcast_to(np.arange(keys, dtype=np.uint64), ranks.shape[:2])
            for order in range(ORDERS_PER_KEY):
                joined = mix(joined * MULTIPLIER ^ ranks[:, :, order])
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * keys),
                pa.array(joined.astype(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("doc_id"), pa.array(counts),
                 pa.array(ids, pa.binary()), lists],
                ["node", "doc_id", "n_shingles", "set_id", "keys"])


def common_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each pair of sets shares."""
    tokens = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = uses[token] > 1
    owners, token = owners[shared], token[shared]
    _, token = np.unique(token, return_inverse=True)
    order = np.argsort(token, kind="stable")
    owners, token = owners[order], token[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        low, high = np.searchsorted(token, [start, start + 4096])
        marks = np.zeros((len(sets), 4096), np.float32)
        marks[owners[low:high], token[low:high] - start] = 1
        total += (marks @ marks.T).astype(np.int64)
    total[np.diag_indices(len(sets))] = [len(s) for s in sets]
    return total


def compare_tiles(batches: Iterable[pa.RecordBatch], size: int, percent: int
                  ) -> Iterator[pa.RecordBatch]:
    """``a, b, links``: each document, the smallest one linked to it here, and its link count."""
    for table in consecutive_groups(batches, ("block", "tile_a", "tile_b")):
        tokens, bounds = shingles(split_words(table.column("text")), size)
        sets = [np.unique(tokens[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        node, copies, tile = (table.column(c).to_numpy() for c in ("node", "copies", "tile"))
        common = common_tokens(sets)
        sizes = np.diag(common)
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        if table.column("tile_a")[0] != table.column("tile_b")[0]:
            linked &= tile[:, None] != tile
        np.fill_diagonal(linked, False)
        root, before = node.copy(), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(node), pa.array(root), pa.array(linked @ copies)], ["a", "b", "links"])


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``size``-word n-grams are at least ``percent`` % similar.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (set size), ``component_id``
    (smallest doc_id that links reach, its own included) and ``n_links`` (documents linked
    directly).  Words are cut at ASCII white space, with A-Z lower-cased.  A document with fewer
    words than ``size`` has its whole sequence as its only n-gram.  A null text and one without
    words have an empty set and no links.  Rows that share a doc_id count as one document.  A
    document without doc_id still links others; a component of such documents only has a null
    id.  Other columns of ``docs`` are ignored.
    """
    unknown = F.xxhash64(docs["text"]).bitwiseAND(F.lit((1 << 61) - 1)) + F.lit(1 << 62)
    texts = docs.select(F.coalesce(docs["doc_id"].cast("long"), unknown).alias("node"),
                        docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    rows = write_once(texts.mapInArrow(
        lambda batches: ngram_sets(batches, size, percent),
        "node long, doc_id long, n_shingles long, set_id binary, keys array<long>"), "ngram_sets")
    sets = write_once(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("node").alias("node"), F.count("node").alias("copies"),
        F.any_value("keys").alias("keys")), "distinct_sets")

    keys = sets.select("node", F.explode("keys").alias("key"))
    # Written first: then the join can spread a key that very many documents share.
    shared = write_once(keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where(
        "a < last").select("key", "a"), "shared_keys")
    blocks = write_once(connected_components(
        keys.join(shared, "key").select("a", F.col("node").alias("b"))), "blocks")

    parts = blocks.groupBy("component").agg(F.ceil(F.count("node") / TILE).alias("tiles"))
    members = blocks.join(parts, "component").join(sets.drop("keys", "set_id"), "node").select(
        "node", "copies", F.col("component").alias("block"), "tiles",
        F.pmod(F.xxhash64("node"), "tiles").alias("tile"))
    tiles = texts.select("node", "text").join(members, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "block", F.least("tile", "other").alias("tile_a"),
        F.greatest("tile", "other").alias("tile_b"), "tile", "node", "copies", "text")
    key = ("block", "tile_a", "tile_b")
    compared = write_once(tiles.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        lambda batches: compare_tiles(batches, size, percent), "a long, b long, links long"),
        "compared")

    found = connected_components(compared)
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = sets.drop("keys").join(found, "node", "left").join(links, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    labelled = rows.drop("keys").join(classes, "set_id", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component").select(
        "doc_id", "n_shingles", "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Drop near copies: of each group of linked documents, the one with the smallest id stays.

    Returns ``docs`` with its own columns.  Documents without doc_id are kept.
    """
    links = link_documents(docs)
    dropped = links.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the corpus on three-word n-grams at 90 % similarity."""
    return link_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), 3, 90)
