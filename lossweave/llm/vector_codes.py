"""Compressing vectors into short codes: one byte for each of sixteen parts.

A part's code is the index of the nearest entry in that part's codebook (product quantisation).
Vectors are put on an integer grid first, so that codes, codebooks and errors are exact and do
not depend on how rows are partitioned.

Most of the work is finding nearest entries, and it is memoised.  Space is cut into coarse cells.
For a part's cell, the least and the greatest distance of each entry to the cell's box tell which
entries can be nearest to any point in it: those no farther at best than another one is at worst.
Each task keeps them per cell, and compares a part with the entries of its cell only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.llm.sums import sum_parts
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS = 256              # grid steps of one unit
MOST_STEPS = 1 << 23     # components beyond +-32768 would overflow 64-bit sums of squares
CELL_STEPS = 32          # side of a coarse cell
KNOWN_CELLS = 1 << 16    # cells that a task remembers for each part
SLICE_ROWS = 4096


class NearestEntries:
    """The nearest entry of one codebook for many parts at once, remembering cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.cells = np.zeros((0, self.entries.shape[1]), np.int64)
        self.near = np.zeros((0, len(self.entries)), bool)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to some point of each cell."""
        low = cells[:, None, :] * CELL_STEPS
        below, above = low - self.entries, self.entries - (low + CELL_STEPS - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        most = (np.maximum(-below, -above) ** 2).sum(2)
        return least <= most.min(1, keepdims=True)

    def _remember(self, keys: np.ndarray, cells: np.ndarray) -> None:
        new, first = np.unique(keys, return_index=True)
        fresh = ~np.isin(new, self.keys)
        if not fresh.any():
            return
        if len(self.keys) + fresh.sum() > KNOWN_CELLS:
            self._forget()
            fresh[:] = True
        at = cells[first[fresh]]
        joined = np.concatenate([self.keys, new[fresh]])
        order = np.argsort(joined)
        self.keys = joined[order]
        self.cells = np.concatenate([self.cells, at])[order]
        self.near = np.concatenate([self.near, self._candidates(at)])[order]

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry (the lower one of a tie), and its squared distance."""
        cells = parts // CELL_STEPS
        keys = np.zeros(len(parts), np.uint64)
        for column in cells.T:
            keys = (keys ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        self._remember(keys, cells)
        at = np.searchsorted(self.keys, keys)
        near = self.near[at]
        near[(self.cells[at] != cells).any(1)] = True  # another cell with the same hash
        row, entry = np.nonzero(near)
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        first = np.searchsorted(row, np.arange(len(parts)))
        best = np.minimum.reduceat(distance * len(self.entries) + entry, first)
        return best % len(self.entries), best // len(self.entries)


def grid_parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole grid steps: an array of rows, parts and components."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    width, uneven = divmod(len(values), len(column) * parts)
    if uneven or (np.diff(column.offsets.to_numpy()) != width * parts).any():
        raise ValueError(f"all vectors must have the same length, a multiple of {parts}")
    steps = np.floor(values * STEPS)
    if (np.abs(steps) >= MOST_STEPS).any():
        raise ValueError(f"components must lie within {MOST_STEPS // STEPS}")
    return steps.astype(np.int64).reshape(len(column), parts, width)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _sums(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each part, the count and the component sums of what is nearest to each entry."""
    parts, entries, width = books.shape
    finders = [NearestEntries(book) for book in books]
    totals = np.zeros((parts, entries, 1 + width), np.int64)
    for batch in _slices(batches):
        steps = grid_parts(batch.column("embedding"), parts)
        for k, finder in enumerate(finders):
            nearest, _ = finder.find(steps[:, k])
            np.add.at(totals[k], nearest, np.insert(steps[:, k], 0, 1, axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(parts), pa.int64()), pa.array([t.tobytes() for t in totals])],
        ["part", "total"])


def _codes(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    finders = [NearestEntries(book) for book in books]
    for batch in _slices(batches):
        steps = grid_parts(batch.column("embedding"), len(books))
        found = [finder.find(steps[:, k]) for k, finder in enumerate(finders)]
        codes = np.stack([nearest for nearest, _ in found], 1).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]),
             pa.array(sum(distance for _, distance in found), pa.int64())],
            ["vec_id", "label", "code", "error"])


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (``vec_id, label, code, error``), and the codebooks behind them.

    ``code`` has two hexadecimal digits per part; ``error`` is the squared distance, in grid steps,
    between a vector and what its code stands for.  Codebooks (parts x entries x components)
    start from the vectors with the smallest ids and are refined over all vectors.  Entries that
    nothing is nearest to stay.  Their size does not depend on the number of vectors.

    Vectors that are null or hold a null or non-finite component are left out.  Repeated rows count
    each; a null id comes last.  With fewer vectors than ``entries``, codebooks are smaller; with
    none, they and the result are empty.  Vectors of unequal length are an error.
    Other columns of ``vectors`` are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of two digits tells 1 to 256 entries apart")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.select("vec_id", "label", "embedding").where(
        F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    first = kept.select("vec_id", "embedding").orderBy(
        F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    kinds = ", ".join(f"{c} {kept.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    kinds += ", code string, error long"
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame([], kinds), np.zeros((parts, 0, 0), np.int64)
    books = grid_parts(first.column("embedding").combine_chunks(), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = sum_parts(kept.select("embedding").mapInArrow(
            lambda batches, books=books: _sums(batches, books), "part long, total binary"), "<i8")
        totals = np.stack([np.frombuffer(sums[k], "<i8").reshape(books.shape[1], -1)
                           for k in range(parts)])
        counts = totals[:, :, :1]
        books = np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), books)
    return kept.mapInArrow(lambda batches: _codes(batches, books), kinds), books


def compressed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all vectors of a folder, with the error that each label's vectors have together.

    Returns ``vec_id, code, error, label_error`` and ``codebooks_sha256``, a digest of the codebooks.
    """
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings",
                                               ["vec_id", "label", "embedding"]))
    coded = write_once(coded, "vector_codes")
    labels = write_once(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.alias("v").join(labels.alias("l"), F.col("v.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
