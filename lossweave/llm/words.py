"""Vectorised word and byte helpers for Arrow batches of texts.

A text's bytes are its UTF-8 form.  White space is the six ASCII characters space and
``\\t \\n \\v \\f \\r``; as ASCII bytes never occur inside a multi-byte character, words can be
cut on bytes.  Batches are handled in slices of a quarter megabyte, so memory follows the longest
single text rather than the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(WHITE_SPACE, np.uint8))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)  # A-Z only
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 1024
SLICE_BYTES = 1 << 18  # arrays of a slice fit into the processor's cache


@dataclass
class Words:
    """The words of consecutive texts: byte spans, and where each text's words begin."""

    data: np.ndarray      # bytes of the texts, one after another
    starts: np.ndarray    # first byte of each word
    lengths: np.ndarray   # bytes of each word
    bounds: np.ndarray    # words of text i: bounds[i] to bounds[i + 1]
    text_bounds: np.ndarray  # bytes of text i: text_bounds[i] to text_bounds[i + 1]

    def text(self, word: int) -> str:
        start = self.starts[word]
        return self.data[start:start + self.lengths[word]].tobytes().decode("utf-8", "replace")


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null counts as empty) and each text's bounds in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(column: pa.Array, lower: bool = True) -> Words:
    """Cut every text of a column at white space."""
    data, text_bounds = text_bytes(column)
    if lower:
        data = LOWER[data]
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = text_bounds[(text_bounds > 0) & (text_bounds < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends - starts, np.searchsorted(starts, text_bounds), text_bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time; very long words go to xxHash."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))
    hashes = words.lengths.astype(np.uint64)
    at = np.flatnonzero(words.lengths <= LONG_WORD)
    step = 0
    while len(at):
        left = np.minimum(words.lengths[at] - step, 8)
        piece = eight[words.starts[at] + step] & LOW_BYTES[left]
        hashes[at] = mix(hashes[at] * MULTIPLIER ^ piece)
        step += 8
        at = at[words.lengths[at] > step]
    for word in np.flatnonzero(words.lengths > LONG_WORD):
        start = words.starts[word]
        hashes[word] = xxhash.xxh3_64_intdigest(words.data[start:start + words.lengths[word]])
    return hashes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's bounds in them.

    A text with fewer words counts as one run of all its words; one without words has none.
    """
    hashes, counts = hash_words(words), np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    lengths = np.repeat(np.minimum(counts, size), runs)
    out = lengths.astype(np.uint64)
    for k in range(size):
        more = slice(None) if k == 0 else np.flatnonzero(lengths > k)
        out[more] = mix(out[more] * MULTIPLIER ^ hashes[first[more] + k])
    return out, bounds
