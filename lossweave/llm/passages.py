"""Finding passages of 50 words or more that repeat across documents, small edits included.

*Compact windows.*  Under a random order of all five-word tokens, every stretch of a text has a
first token.  All stretches that share it, at the same place, form one compact window: the widest
span in which that token is still the first.  These windows are the subtrees of the text's
Cartesian tree, and only those that are wide enough for a passage matter: about two per passage
length and order, however many stretches they stand for.

*Join.*  A repeated passage has the same first token in both texts, under every order.  Windows
of two orders are joined within each text where they overlap by a passage at least; the two first
tokens together are the *signature* of the overlap.  Overlaps are then joined on the signature
with its first occurrence in the corpus, never with each other, so a passage that is in a third
of all documents costs one row each.  What two documents may share that way is read word by
word, and the repeated passages are cut out.

*Regrouping.*  The first occurrence may have only a part of what two later documents share.  Both
then leave it at the same place and with the same words, so the words at that place are their
signature in the next round.  Rounds go on until no two documents are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.llm.groups import consecutive_groups
from lossweave.llm.words import MULTIPLIER, mix, shingles, slices, split_words
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

TOKEN_WORDS = 5
PASSAGE_WORDS = 50
JOINED_ORDERS = ((0, 1), (2, 3), (4, 5))
LEAST_SIMILARITY = 0.8   # share of a passage's tokens that are in the other text
PLACE_BITS = 23          # a slice of texts has fewer tokens than that


def nearest_smaller(keys: np.ndarray, texts: np.ndarray, step: int) -> np.ndarray:
    """Index of the nearest smaller key of the same text before (-1) or after (1) each key."""
    last = len(keys)
    found = np.arange(last) + step
    at = np.arange(last)
    while len(at):
        at = at[(found[at] >= 0) & (found[at] < last)]
        at = at[(texts[found[at]] == texts[at]) & (keys[found[at]] > keys[at])]
        found[at] = found[found[at]]
    inside = (found >= 0) & (found < last)
    return np.where(inside & (texts[np.clip(found, 0, last - 1)] == texts), found, -1)


@dataclass
class CompactWindows:
    """Windows by the place of their first token, and that place for each stretch of a text."""

    centres: np.ndarray
    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray
    of_stretch: np.ndarray  # window of the stretch that begins at each token


def compact_windows(ranks: np.ndarray, bounds: np.ndarray, text: np.ndarray, width: int
                    ) -> CompactWindows:
    """All windows of at least ``width`` tokens under one order."""
    place = np.arange(len(ranks), dtype=np.uint64)
    least = keys = ranks >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | place
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    stretches = len(ranks) - width + 1
    least = np.minimum(least[:stretches], least[width - span:][:stretches])
    centre = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    centres = np.unique(centre[text[:stretches] == text[width - 1:]])
    owner = text[centres]
    before, after = (nearest_smaller(keys[centres], owner, step) for step in (-1, 1))
    return CompactWindows(
        centres, np.where(before < 0, bounds[owner], centres[before] + 1),
        np.where(after < 0, bounds[owner + 1], centres[after]) - 1, owner,
        np.searchsorted(centres, centre))


def overlaps(a: CompactWindows, b: CompactWindows, whole: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of windows that share a stretch (``whole``: where one fits into its text)."""
    pair = np.unique(a.of_stretch[whole] * (len(b.centres) + 1) + b.of_stretch[whole])
    return np.divmod(pair, len(b.centres) + 1)


def window_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``signature, doc_id, place, first, last`` of every overlap of windows (places in words)."""
    names = ["signature", "doc_id", "place", "first", "last"]
    width = PASSAGE_WORDS - TOKEN_WORDS + 1
    for batch in batches:
        for part in slices(batch, "text"):
            tokens, bounds = shingles(split_words(part.column("text")), TOKEN_WORDS)
            if len(tokens) < width:
                continue
            doc_id = part.column("doc_id").to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            whole = np.flatnonzero(text[:len(text) - width + 1] == text[width - 1:])
            for orders in JOINED_ORDERS:
                ranks = [mix(tokens + np.uint64(order + 1)) for order in orders]
                a, b = (compact_windows(r, bounds, text, width) for r in ranks)
                at, to = overlaps(a, b, whole)
                signature = mix(ranks[0][a.centres[at]] * MULTIPLIER ^ ranks[1][b.centres[to]])
                start = bounds[a.owner[at]]
                columns = (a.centres[at], np.maximum(a.first[at], b.first[to]),
                           np.minimum(a.last[at], b.last[to]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature.view(np.int64)), pa.array(doc_id[a.owner[at]]),
                     *(pa.array((x - start).astype(np.int32)) for x in columns)], names)


def cut_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the words of its region."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), lower=False)
            first, last = (part.column(c).to_numpy() for c in ("first", "last"))
            low = np.minimum(words.bounds[:-1] + first, words.bounds[1:])
            high = np.minimum(words.bounds[:-1] + last + TOKEN_WORDS, words.bounds[1:])
            starts = np.append(words.starts, 0)
            ends = np.append(words.starts + words.lengths, 0)
            texts = [words.data[starts[a]:ends[b - 1]].tobytes().decode() if b > a else ""
                     for a, b in zip(low, high, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "match_id", "side", "first")),
                 pa.array(texts, pa.string())], ["doc_id", "match_id", "side", "first", "text"])


def common_runs(tokens: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each stretch of ``tokens`` whose tokens ``others`` has."""
    edges = np.flatnonzero(np.diff(np.isin(tokens, others), prepend=False, append=False))
    return edges[::2], edges[1::2] - 1


def repeated_runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, float]]:
    """Similar stretches made of common runs: first and last place, similarity.

    Neighbouring runs are joined as long as the whole stays similar enough.
    """
    found: list[list[int]] = []
    for first, last in zip(starts.tolist(), ends.tolist(), strict=True):
        size = last - first + 1
        if found and found[-1][2] + size >= LEAST_SIMILARITY * (last - found[-1][0] + 1):
            found[-1][1:] = last, found[-1][2] + size
        else:
            found.append([first, last, size])
    return [(first, last, size / (last - first + 1)) for first, last, size in found]


def departures(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
               ) -> Iterator[tuple[int, int]]:
    """Where a text leaves what it shares with another: a signature of both sides, and the place.

    Only runs count that are half a passage long and no passage themselves.
    """
    width = PASSAGE_WORDS - TOKEN_WORDS + 1
    sizes = ends - starts + 1
    partial = (2 * sizes >= width) & (sizes < width)
    for at in [*(starts[partial] - 1).tolist(), *ends[partial].tolist()]:
        if 0 <= at < len(tokens) - 1:
            sides = mix(tokens[at:at + 1] * MULTIPLIER ^ tokens[at + 1:at + 2])
            yield int(sides.view(np.int64)[0]), at


def compare_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages (without ``signature``), and the places where a text departs from the other."""
    for table in consecutive_groups(batches, ("doc_id", "match_id")):
        tokens, bounds = shingles(split_words(table.column("text")), TOKEN_WORDS)
        side, first = table.column("side").to_numpy(), table.column("first").to_numpy()
        texts = [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        doc_id, match_id = (table.column(c)[0].as_py() for c in ("doc_id", "match_id"))
        rows = set()
        for own in np.flatnonzero(side == 0):
            for other in np.flatnonzero(side == 1):
                runs = common_runs(texts[own], texts[other])
                for a, b, similarity in repeated_runs(*runs):
                    if b - a + TOKEN_WORDS >= PASSAGE_WORDS and similarity >= LEAST_SIMILARITY:
                        match = int(np.flatnonzero(texts[other] == texts[own][a])[0])
                        rows.add((doc_id, int(first[own]) + a, int(first[own]) + b + TOKEN_WORDS,
                                  match_id, int(first[other]) + match, similarity, None))
                for signature, at in departures(texts[own], *runs):
                    rows.add((doc_id, int(first[own]) + at, None, None, None, None, signature))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (
                    *[pa.int64()] * 5, pa.float64(), pa.int64()), strict=True)],
                ["doc_id", "start_word", "end_word", "match_id", "match_start", "similarity", "signature"])


def _joined_pairs(windows: DataFrame) -> DataFrame:
    """Each document's regions that may repeat in the first one with the same signature."""
    # Written first: then the join can spread a signature that very many documents share.
    origins = write_once(windows.groupBy("signature").agg(
        F.min(F.struct("doc_id", "place", "first", "last")).alias("origin"),
        F.max("doc_id").alias("latest")).where("origin.doc_id < latest").select(
        "signature", "origin"), "passage_origins")
    met = windows.join(origins, "signature").where("doc_id != origin.doc_id").withColumn(
        "shift", F.col("place") - F.col("origin.place"))
    # What both windows cover, counted in this document's words.
    met = met.withColumns({"low": F.greatest("first", F.col("origin.first") + F.col("shift")),
                           "high": F.least("last", F.col("origin.last") + F.col("shift"))})
    return met.groupBy("doc_id", F.col("origin.doc_id").alias("match_id")).agg(
        F.min("low").alias("first"), F.max("high").alias("last"),
        F.min(F.col("low") - F.col("shift")).alias("match_first"),
        F.max(F.col("high") - F.col("shift")).alias("match_last"))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    regions = pairs.select("doc_id", "match_id", F.lit(0).alias("side"), "first", "last",
                           F.col("doc_id").alias("text_id")).unionByName(
        pairs.select("doc_id", "match_id", F.lit(1).alias("side"),
                     F.col("match_first").alias("first"), F.col("match_last").alias("last"),
                     F.col("match_id").alias("text_id")))
    cut = regions.join(texts.withColumnRenamed("doc_id", "text_id"), "text_id").select(
        "doc_id", "match_id", "side", "first", "last", "text").mapInArrow(
        cut_regions, "doc_id long, match_id long, side int, first int, text string")
    return cut.repartition("doc_id", "match_id").sortWithinPartitions(
        "doc_id", "match_id").mapInArrow(
        compare_regions, "doc_id long, start_word long, end_word long, match_id long, "
        "match_start long, similarity double, signature long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that a document shares with an earlier one.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (exclusive) of the passage, ``match_id``
    and ``match_start`` of its other occurrence, and ``similarity``: the share of its five-word
    tokens that the other text has, 0.8 at least.  Passages that repeat word for word are found;
    of edited copies hardly longer than 50 words, about one in fifteen is missed.  The document
    with the smallest id among those that share a passage stands for all, as ``match_id``.  Words are cut at ASCII
    white space with A-Z lower-cased.  Null and shorter texts have no passages.  Rows that share
    a doc_id count as one document; rows without doc_id cannot be reported and are left out.
    Other columns are ignored.
    """
    texts = docs.where(docs["doc_id"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    windows = texts.mapInArrow(
        window_rows, "signature long, doc_id long, place int, first int, last int")
    width = PASSAGE_WORDS - TOKEN_WORDS
    pairs, done, found = write_once(_joined_pairs(windows), "passage_pairs"), None, []
    while not found or not pairs.isEmpty():
        compared = write_once(_compared(pairs, texts), "compared_regions")
        found.append(compared.where(F.col("signature").isNull()).drop("signature"))
        done = pairs if done is None else done.unionByName(pairs)
        place = F.col("start_word").cast("int")
        left = compared.where(F.col("signature").isNotNull()).select(
            "signature", "doc_id", place.alias("place"),
            F.greatest(place - width, F.lit(0)).alias("first"), (place + width).alias("last"))
        pairs = write_once(_joined_pairs(left).join(done, pairs.columns, "left_anti"), "passage_pairs")
    return reduce(DataFrame.unionByName, found).distinct()


def passages_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages that repeat across all documents of a folder."""
    return repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
