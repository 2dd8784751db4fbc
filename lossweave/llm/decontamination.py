"""Finding benchmark items that leaked into documents, paraphrased ones included.

Latent semantic retrieval.  Texts are cut into overlapping passages of 32 words with TF-IDF
weights over hashed words.  One pass over the corpus multiplies the passage matrix and its
transpose with a random block, which gives its leading singular vectors (randomised SVD,
single-pass form).  The matrix itself is never built, and what tasks send on has a fixed size.
Passages and items are compared by their cosine in that latent space, each direction scaled to
unit variance.  Candidates whose shared words weigh too little are passed over.

*Rare words.*  A short item fills little of a passage, so its cosine is low even where it stands
word for word.  A leak has at least 60 % of its item's words, hence one at least of the item's 40 %
rarest and the next one.  Wherever such a word occurs, the text around it is a candidate too.

Every other candidate is read word by word.  It is a leak if most of the item's words occur
there in the same order (longest common subsequence) and its *answer* is there: the named
answer, or else the rare words that carry the item's content.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.llm.sums import sum_parts
from lossweave.llm.words import Words, hash_words, slices, split_words
from lossweave.sources.tables import read_table

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 96
STEP = 16              # words; a passage is two steps long
LEAST_COSINE = 0.33
LEAST_SHARED = 0.25    # TF-IDF weight of an item's passage found in the document's
LEAST_SUBSEQUENCE = 0.6
LEAST_ANSWER = 0.5
ITEMS_AT_ONCE = 10_000
SLOT_BITS = 20
SKETCH_SLICE = 2 << 20  # each slice updates the whole sketch
PARTS = 64             # row blocks of the sketch, summed apart from each other


def read_words(column: pa.Array | pa.ChunkedArray) -> Words:
    """Words in lower case, accented letters included: leaks may be set in capitals."""
    return split_words(pc.utf8_lower(column), lower=False)


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)


def steps(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every step, and each text's bounds in the steps."""
    counts = -(-np.diff(bounds) // STEP)
    ends = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(bounds[:-1] - ends[:-1] * STEP, counts) + np.arange(ends[-1]) * STEP
    return first, ends


def passages(step_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last step of every passage, and its text."""
    counts = np.diff(step_bounds)
    runs = np.maximum(counts - 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(ends[-1]) - ends[text] + step_bounds[text]
    return first, np.minimum(first + 1, step_bounds[text + 1] - 1), text


def with_blank(table: np.ndarray) -> np.ndarray:
    return np.concatenate([table, np.zeros((1, table.shape[1]), table.dtype)])


def row_sums(table: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``table[rows]`` over the runs that begin at ``starts``, sixteen rows at a time.

    The table's last row is blank and stands in where a run is over.
    """
    stops = np.append(starts[1:], len(rows))
    counts = -(-(stops - starts) // STEP)
    ends = np.cumsum(counts)
    run = np.repeat(np.arange(len(starts)), counts)
    at = starts[run] + (np.arange(len(run)) - (ends - counts)[run]) * STEP
    total = np.zeros((len(run), table.shape[1]), table.dtype)
    for _ in range(STEP):
        row = np.where(at < stops[run], rows[np.minimum(at, len(rows) - 1)], len(table) - 1)
        total += np.take(table, row, axis=0, mode="clip")
        at += 1
    if len(run) == len(starts):
        return total
    return row_sums(with_blank(total), np.arange(len(total)), ends - counts)


def passage_sums(rows: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    out = rows[first]
    two = last > first
    out[two] += rows[last[two]]
    return out


def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``bucket, n``: texts of this task that use each bucket; bucket -1 counts all texts."""
    counts, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for part in slices(batch, "text"):
            words = read_words(part.column("text"))
            text = np.repeat(np.arange(part.num_rows, dtype=np.uint32), np.diff(words.bounds))
            used = np.unique(text << np.uint32(BUCKET_BITS) | buckets(hash_words(words)))
            counts += np.bincount(used & np.uint32(BUCKETS - 1), minlength=BUCKETS)
            texts += part.num_rows
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, BUCKETS)), pa.array([texts, *counts], pa.int64())],
        ["bucket", "n"])


def sketch(batches: Iterable[pa.RecordBatch], idf: np.ndarray, block: np.ndarray
           ) -> Iterator[pa.RecordBatch]:
    """``part, total``: this task's share of A^T A times the random block."""
    total = np.zeros((BUCKETS, DIMENSIONS))
    projected = with_blank((block * idf[:, None]).astype(np.float32))
    for batch in batches:
        for piece in slices(batch, "text", SKETCH_SLICE):
            words = read_words(piece.column("text"))
            bucket = buckets(hash_words(words))
            if not len(bucket):
                continue
            starts, bounds = steps(words.bounds)
            first, last, _ = passages(bounds)
            rows = passage_sums(row_sums(projected, bucket, starts), first, last)
            weight = np.add.reduceat(idf[bucket] ** 2, starts)[:, None]
            rows /= np.maximum(passage_sums(weight, first, last), 1e-9)
            around = np.zeros((len(starts), DIMENSIONS), np.float32)
            around[first] += rows
            two = last > first
            around[last[two]] += rows[two]
            order = np.argsort(bucket, kind="stable")
            step = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(bucket))))
            used, at = np.unique(bucket[order], return_index=True)
            total[used] += idf[used, None] * row_sums(with_blank(around), step[order], at)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(PARTS)), pa.array([rows.tobytes() for rows in np.split(total, PARTS)])],
        ["part", "total"])


@dataclass
class LatentSpace:
    idf: np.ndarray
    axes: np.ndarray  # buckets x dimensions, TF-IDF weight included; a blank row at the end


def fit_latent_space(texts: DataFrame) -> LatentSpace:
    """Document frequencies and leading singular vectors of all passages of ``texts``."""
    found = texts.mapInArrow(count_documents, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS + 1)
    counts[found.column("bucket").to_numpy() + 1] = found.column("n").to_numpy()
    idf = np.log((counts[0] + 1) / (counts[1:] + 1)).astype(np.float32)
    block = np.random.default_rng(5).standard_normal((BUCKETS, DIMENSIONS))
    sums = sum_parts(texts.mapInArrow(lambda batches: sketch(batches, idf, block),
                                      "part long, total binary"), "f8")
    if not sums:
        return LatentSpace(idf, np.zeros((BUCKETS + 1, DIMENSIONS), np.float32))
    total = np.frombuffer(b"".join(sums[part] for part in range(PARTS))).reshape(
        BUCKETS, DIMENSIONS)
    values, vectors = np.linalg.eigh(block.T @ total)
    kept = values > values[-1] * 1e-9
    root = total @ (vectors[:, kept] / np.sqrt(np.maximum(values[kept], 1e-300)))
    axes, scale, _ = np.linalg.svd(root, full_matrices=False)
    kept = scale > scale[:1] * 1e-6
    return LatentSpace(idf, with_blank((idf[:, None] * axes[:, kept] / scale[kept]).astype(
        np.float32)))


def latent_passages(words: Words, bucket: np.ndarray, space: LatentSpace
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of all passages, with first word, word after the last, and text of each."""
    starts, bounds = steps(words.bounds)
    first, last, text = passages(bounds)
    if not len(starts):
        return np.zeros((0, space.axes.shape[1]), np.float32), first, last, text
    rows = passage_sums(row_sums(space.axes, bucket, starts), first, last)
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    return rows, starts[first], np.minimum(starts[last] + STEP, words.bounds[text + 1]), text


@dataclass
class Items:
    """Benchmark items: word hashes padded to one length, weights and latent passages."""

    ids: list
    words: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    answers: list[np.ndarray]
    vectors: np.ndarray     # of all passages of all items
    owner: np.ndarray       # item of each passage
    passage_weights: np.ndarray
    buckets: np.ndarray     # items x buckets in use, packed as bits
    rare: np.ndarray        # hashes of all items' rare words, in order
    rare_owner: np.ndarray  # item of each rare word
    rare_slots: np.ndarray  # whether a rare word's hash begins with these bits
    least_weights: np.ndarray  # what the words of a leak weigh at least


def prepare_items(table: pa.Table, space: LatentSpace) -> Items:
    words = read_words(table.column("text"))
    hashes = hash_words(words)
    bucket = buckets(hashes)
    counts = np.diff(words.bounds)
    padded = np.zeros((len(counts), counts.max(initial=1)), np.uint64)
    weights = np.zeros(padded.shape, np.float32)
    used = np.arange(padded.shape[1]) < counts[:, None]
    padded[used], weights[used] = hashes, space.idf[bucket] + 1e-6
    vectors, low, high, owner = latent_passages(words, bucket, space)
    heights = np.concatenate([[0], np.cumsum(space.idf[bucket])])
    in_use = np.zeros((len(counts), BUCKETS), bool)
    in_use[np.repeat(np.arange(len(counts)), counts), bucket] = True
    # Each item's words from the rarest on: a leak lacks fewer of them than ``spare + 1``.
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((-weights[used], text))
    spare = counts - np.ceil(LEAST_SUBSEQUENCE * counts - 1e-9).astype(int)
    rank = np.arange(len(order)) - words.bounds[text]
    rare, rare_owner = hashes[order][rank <= spare[text]], text[rank <= spare[text]]
    by_hash = np.argsort(rare, kind="stable")
    slots = np.zeros(1 << SLOT_BITS, bool)
    slots[rare >> np.uint64(64 - SLOT_BITS)] = True
    least = np.bincount(text, weights[used][order] * (rank >= spare[text]), len(counts))
    answers = read_words(table.column("answer"))
    marks = hash_words(answers)
    return Items(table.column("item_id").to_pylist(), padded, counts, weights,
                 [marks[a:b] for a, b in zip(answers.bounds[:-1], answers.bounds[1:], strict=True)],
                 vectors, owner, heights[high] - heights[low] + 1e-6,
                 np.packbits(in_use, axis=1, bitorder="little"),
                 rare[by_hash], rare_owner[by_hash], slots, least)


def shared_weight(bucket: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray,
                  items: Items, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weight of a passage's words whose buckets the item uses as well."""
    total = np.zeros(len(item), np.float32)
    for k in range(2 * STEP):
        word = bucket[np.minimum(low + k, len(bucket) - 1)]
        used = items.buckets[item, word >> 3] >> (word & 7).astype(np.uint8) & 1
        total += np.where(low + k < high, idf[word] * used, 0)
    return total


def around_rare_words(hashes: np.ndarray, bucket: np.ndarray, bounds: np.ndarray, items: Items,
                      idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place, item, first word and word after the last of all candidates around rare words."""
    place = np.flatnonzero(items.rare_slots[hashes >> np.uint64(64 - SLOT_BITS)])
    first, last = (np.searchsorted(items.rare, hashes[place], side) for side in ("left", "right"))
    runs = last - first
    place, ends = np.repeat(place, runs), np.cumsum(runs)
    item = items.rare_owner[np.arange(len(place)) + np.repeat(last - ends, runs)]
    text = np.searchsorted(bounds, place, "right") - 1
    reach = items.counts[item] + items.counts[item] // 4
    low, high = np.maximum(place - reach, bounds[text]), np.minimum(place + reach + 1,
                                                                    bounds[text + 1])
    kept = [np.zeros(0, int)]
    for start in range(0, len(place), 4096):
        own, sizes = item[start:start + 4096], (high - low)[start:start + 4096]
        begin = np.cumsum(sizes) - sizes
        word = bucket[np.arange(sizes.sum()) + np.repeat(low[start:start + 4096] - begin, sizes)]
        used = items.buckets[np.repeat(own, sizes), word >> 3] >> (word & 7).astype(np.uint8) & 1
        weight = np.add.reduceat((idf[word] + 1e-6) * used, begin)
        kept.append(start + np.flatnonzero(weight >= 0.999 * items.least_weights[own]))
    kept = np.concatenate(kept)
    return place[kept], item[kept], low[kept], high[kept]


def read_closely(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray,
                 items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Of each item: the share of its words found in order, and the share of its answer found.

    Where too few of an item's words occur in any order, the first share is left at 0.
    """
    subsequence, answer = np.zeros(len(item)), np.zeros(len(item))
    for start in range(0, len(item), 1024):
        own = item[start:start + 1024]
        # One column per pair, so that each step runs over all pairs at once.
        at = low[start:start + 1024] + np.arange((high - low)[start:start + 1024].max())[:, None]
        region = np.where(at < high[start:start + 1024], hashes[np.minimum(at, len(hashes) - 1)], 0)
        present = np.zeros(items.words[own].shape, bool)
        for k in range(items.counts[own].max()):
            present[:, k] = (region == items.words[own, k]).any(axis=0)
        present &= np.arange(present.shape[1]) < items.counts[own, None]
        answer[start:start + 1024] = (present * items.weights[own]).sum(axis=1) / items.weights[
            own].sum(axis=1)
        likely = np.flatnonzero(present.sum(axis=1) >= LEAST_SUBSEQUENCE * items.counts[own])
        if not len(likely):
            continue
        own, region = own[likely], region[:, likely]
        best = np.zeros((len(region) + 1, len(own)), np.int16)
        for k in range(items.counts[own].max()):
            same = (region == items.words[own, k]) & (k < items.counts[own])
            np.maximum(best[1:], best[:-1] + same, out=best[1:])
            np.maximum.accumulate(best, axis=0, out=best)
        subsequence[start + likely] = best[-1] / items.counts[own]
        for column, which in enumerate(own):
            if len(items.answers[which]):
                answer[start + likely[column]] = np.isin(
                    items.answers[which], region[:, column]).mean()
    return subsequence, answer


def search(batches: Iterable[pa.RecordBatch], space: LatentSpace, items: Items
           ) -> Iterator[pa.RecordBatch]:
    """``doc_id, item_id, cosine, subsequence, answer`` of every leak, the best one per pair."""
    names = ["doc_id", "item_id", "cosine", "subsequence", "answer"]
    for batch in batches:
        for part in slices(batch, "text"):
            words = read_words(part.column("text"))
            hashes = hash_words(words)
            bucket = buckets(hashes)
            vectors, low, high, text = latent_passages(words, bucket, space)
            passage, owner = [], []
            for start in range(0, len(vectors), 4096):
                near = vectors[start:start + 4096] @ items.vectors.T
                row, column = np.divmod(np.flatnonzero(near >= LEAST_COSINE), near.shape[1])
                shared = shared_weight(bucket, low[start + row], high[start + row],
                                       items.owner[column], items, space.idf)
                kept = shared >= LEAST_SHARED * items.passage_weights[column]
                row, column = row[kept], column[kept]
                passage.append(row + start)
                owner.append(items.owner[column])
            place, rare_item, first, last = around_rare_words(hashes, bucket, words.bounds, items,
                                                              space.idf)
            if not sum(map(len, passage)) + len(place):
                continue
            passage, item = (np.concatenate(x) for x in (passage, owner))
            reach = items.counts[item]
            first = np.concatenate([
                np.maximum(low[passage] - reach, words.bounds[text[passage]]), first])
            last = np.concatenate([
                np.minimum(high[passage] + reach, words.bounds[text[passage] + 1]), last])
            passage = np.concatenate([passage, np.searchsorted(low, place, "right") - 1])
            item, text = np.concatenate([item, rare_item]), text[passage]
            subsequence, answer = read_closely(hashes, first, last, item, items)
            leak = np.flatnonzero((subsequence >= LEAST_SUBSEQUENCE) & (answer >= LEAST_ANSWER))
            leak = leak[np.lexsort((-subsequence[leak], item[leak], text[leak]))]
            if not len(leak):
                continue
            new = np.ones(len(leak), bool)
            new[1:] = (np.diff(text[leak]) != 0) | (np.diff(item[leak]) != 0)
            leak = leak[new]
            cosine = [(items.vectors[items.owner == i] @ vectors[p]).max()
                      for i, p in zip(item[leak], passage[leak], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text[leak])),
                 pa.array([items.ids[i] for i in item[leak]], pa.int64()),
                 pa.array(cosine, pa.float64()),
                 *(pa.array(x[leak].astype(float)) for x in (subsequence, answer))], names)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, word for word or paraphrased.

    ``benchmark`` has ``item_id``, ``text`` and, if it likes, ``answer``.  Returns ``doc_id``,
    ``item_id``, ``cosine`` (of the passage), ``subsequence`` (share of the item's words found
    in order, 0.6 at least) and ``answer`` (share of the answer found, 0.5 at least).  A document
    without leaks has no row.  Texts that are null or without words leak nothing.  Repeated rows
    are reported as often as they occur.  Other columns are ignored.  Items are searched for
    10,000 at a time, against all documents.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    answer = benchmark["answer"] if "answer" in benchmark.columns else F.lit(None)
    queries = benchmark.select(benchmark["item_id"].cast("long").alias("item_id"),
                               benchmark["text"], answer.cast("string").alias("answer"))
    space = fit_latent_space(texts.select("text"))
    blocks = max(1, math.ceil(queries.count() / ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = prepare_items(part.toArrow(), space)
        found.append(texts.mapInArrow(
            lambda batches, items=items: search(batches, space, items),
            "doc_id long, item_id long, cosine double, subsequence double, answer double"))
    return reduce(DataFrame.unionByName, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with its own columns, without the documents that contain a benchmark item."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")


def leaks_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents of a folder for the items of its benchmark."""
    return find_leaks(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                      read_table(spark, data_dir, "benchmark"))
