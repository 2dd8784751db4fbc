"""Ranking all documents for many queries at once, sharing what the queries have in common.

A document's score is a sum over the query's terms (BM25 in whole numbers, so that ties are real
ties).  Queries about related things share terms, and often whole sets of them.  Before any
document is scored, the most frequent pairs among the queries' terms are merged into new terms,
again and again.  What comes out is a graph: each node is a term set that two or more queries
share, and the sum of two earlier nodes.  Each document then gets one partial sum per node, and a
query adds up the few nodes that it consists of.

Documents are read as text once.  Their counts of query terms are kept as a table, from which both
the corpus statistics and the scores come.  Queries are taken in blocks of a fixed number of terms,
so what every task holds is bounded, however many queries there are.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossweave.llm.words import slices
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

TOP = 10
BLOCK_TERMS = 1 << 15    # terms of the queries that are evaluated together
SET_TERMS = 64           # longer queries are searched for shared sets piece by piece
SCORED_TOGETHER = 256    # documents whose partial sums a task holds at once
PIECE_BYTES = 1 << 20
SATURATION, LENGTH_PERCENT = 8, 75
LAST_ID = np.iinfo(np.int64).max
# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, A to Z in lower case, in lists of about a megabyte."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + PIECE_BYTES)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def count_terms(text: str | None) -> Counter:
    return sum((Counter(piece) for piece in terms(text)), Counter())


@dataclass
class SharedSums:
    """How queries add up from partial sums: nodes below ``n_terms`` are terms."""

    n_terms: int
    levels: list[np.ndarray]   # per level: rows (node, left part, right part)
    members: np.ndarray        # nodes of all queries, one query after another
    starts: np.ndarray         # where each query's nodes begin

    @property
    def size(self) -> int:
        return self.n_terms + sum(map(len, self.levels))

    def scores(self, by_term: np.ndarray) -> np.ndarray:
        """Sums per query (rows) and document (columns) from those per term and document."""
        sums = np.empty((self.size, by_term.shape[1]), np.int64)
        sums[:self.n_terms] = by_term
        for level in self.levels:
            sums[level[:, 0]] = sums[level[:, 1]] + sums[level[:, 2]]
        return np.add.reduceat(sums[self.members], self.starts, axis=0)


def share_sums(queries: Sequence[Mapping[int, int]], n_terms: int) -> SharedSums:
    """Merge the pair of nodes that most queries have in common, until none is shared.

    ``queries`` has each query's terms with their counts.  The k-th occurrence of a term pairs up
    with those of other queries like a term of its own.
    """
    asked = Counter(x for query in queries for t, n in query.items() for x in [(t, k) for k in range(n)])
    pieces, owner = [], []
    for number, query in enumerate(queries):
        parts = sorted(((t, k) for t, n in query.items() for k in range(n)),
                       key=lambda x: (-asked[x], x))
        for start in range(0, len(parts), SET_TERMS):
            pieces.append(set(parts[start:start + SET_TERMS]))
            owner.append(number)
    where = defaultdict(set)
    for number, piece in enumerate(pieces):
        for a in piece:
            for b in piece:
                if a < b:
                    where[a, b].add(number)
    heap = [(-len(found), pair) for pair, found in where.items() if len(found) > 1]
    heapq.heapify(heap)
    merged, depth = [], {}
    while heap:
        count, pair = heapq.heappop(heap)
        found = where.get(pair, ())
        if len(found) != -count:
            if len(found) > 1:
                heapq.heappush(heap, (-len(found), pair))
            continue
        a, b = pair
        new = (n_terms + len(merged), 0)
        merged.append((new[0], a[0], b[0]))
        depth[new] = 1 + max(depth.get(a, 0), depth.get(b, 0))
        together = set()
        for number in list(found):
            piece = pieces[number]
            piece -= {a, b}
            for other in piece:
                for old in (a, b):
                    where[min(old, other), max(old, other)].discard(number)
                where[min(new, other), max(new, other)].add(number)
                together.add((min(new, other), max(new, other)))
            piece.add(new)
        del where[pair]
        for near in together:
            if len(where[near]) > 1:
                heapq.heappush(heap, (-len(where[near]), near))
    levels = defaultdict(list)
    for node in merged:
        levels[depth[node[0], 0]].append(node)
    members = [[] for _ in queries]
    for number, piece in zip(owner, pieces, strict=True):
        members[number] += sorted(node for node, _ in piece)
    return SharedSums(n_terms, [np.array(levels[k]) for k in sorted(levels)],
                      np.array([node for query in members for node in query], np.int64),
                      np.cumsum([0, *map(len, members[:-1])]))


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Queries with at least one term, in blocks of about ``BLOCK_TERMS`` terms."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        found = count_terms(row["text"])
        if not found:
            continue
        if block and size + found.total() > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], found))
        size += found.total()
    if block:
        yield block


def _postings(batches: Iterable[pa.RecordBatch], known: dict[bytes, int]
              ) -> Iterator[pa.RecordBatch]:
    """``doc_id, length, terms, counts``: a document's terms in all, and those of the queries."""
    for batch in batches:
        for part in slices(batch, "text"):
            lengths, found, counts, ends = [], [], [], [0]
            for text in part.column("text").to_pylist():
                counted = count_terms(text)
                lengths.append(counted.total())
                for term in known.keys() & counted.keys():
                    found.append(known[term])
                    counts.append(counted[term])
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                ["doc_id", "length", "terms", "counts"])


def _ranked(batches: Iterable[pa.RecordBatch], sums: SharedSums, weights: np.ndarray,
            documents: int, all_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this partition for each query: ``item, score, doc_id``."""
    item, score, doc = (np.zeros(0, np.int64) for _ in range(3))
    least = np.zeros(len(sums.starts), np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, SCORED_TOGETHER):
            part = batch.slice(start, SCORED_TOGETHER)
            ids = part.column("doc_id").fill_null(LAST_ID).to_numpy()
            lengths, at = np.unique(part.column("length").to_numpy(), return_inverse=True)
            # In Python's integers, as the product may exceed 64 bits in a huge corpus.
            longer = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // all_terms
                               for n in lengths.tolist()], np.int64)[at]
            row = np.repeat(np.arange(len(ids)), np.diff(part.column("terms").offsets.to_numpy()))
            term = part.column("terms").flatten().to_numpy()
            count = part.column("counts").flatten().to_numpy()
            by_term = np.zeros((sums.n_terms, len(ids)), np.int64)
            by_term[term, row] = weights[term] * (
                1_000_000_000 * count // (1000 * count + SATURATION * longer[row]))
            found = sums.scores(by_term)
            query, place = np.nonzero((found > 0) & (found >= least[:, None]))
            item, score, doc = (np.concatenate(x) for x in (
                (item, query), (score, found[query, place]), (doc, ids[place])))
            order = np.lexsort((doc, -score, item))
            item, score, doc = item[order], score[order], doc[order]
            rank = np.arange(len(item)) - np.searchsorted(item, item)
            full = rank == top - 1
            least[item[full]] = score[full]
            item, score, doc = (x[rank < top] for x in (item, score, doc))
    yield pa.RecordBatch.from_arrays(
        [pa.array(item), pa.array(score), pa.array(doc, mask=doc == LAST_ID)],
        ["item", "score", "doc_id"])


def _rank_block(docs: DataFrame, block: list[tuple[object, Counter]], item_type: T.DataType,
                top: int) -> DataFrame:
    known = {term: at for at, term in enumerate(sorted({t for _, found in block for t in found}))}
    sums = share_sums([{known[t]: n for t, n in found.items()} for _, found in block], len(known))
    postings = write_once(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _postings(batches, known),
        "doc_id long, length long, terms array<int>, counts array<long>"), "postings")
    corpus = postings.agg(F.count_if(F.col("length") > 0).alias("documents"),
                          F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(known), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").agg(
            F.count("term")).toLocalIterator():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * corpus["documents"] + 2) / (2 * n + 1)))
                        for n in holding.tolist()], np.int64)
    best = postings.mapInArrow(
        lambda batches: _ranked(batches, sums, weights, corpus["documents"],
                                max(1, corpus["terms"]), top),
        "item long, score long, doc_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = docs.sparkSession.createDataFrame(
        [(at, item) for at, (item, _) in enumerate(block)],
        T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", item_type)]))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(
        names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each query: ``item_id, rank, doc_id, score``.

    Ranks start from 1; equal scores are ordered by ``doc_id``, a null one last.  Only documents
    with a score above 0 are ranked.  A null text has no terms, and a query without terms no
    result.  Repeated rows, of documents or of queries, are ranked each.  Other columns are ignored.
    """
    kind = items.schema["item_id"].dataType
    ranked = [_rank_block(docs, block, kind, top) for block in _query_blocks(items)]
    if not ranked:
        empty = T.StructType([T.StructField("item_id", kind), T.StructField("rank", T.IntegerType()),
                              T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
        return docs.sparkSession.createDataFrame([], empty)
    return reduce(DataFrame.unionByName, ranked)


def ranked_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents of a folder for each item of its benchmark."""
    return rank_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
