"""Scoring texts with a language model that mixes the votes of several contexts, bit by bit.

*Symbols.*  The corpus' 127 most frequent bytes get a Huffman code; all others share an escape
code.  Predicting a byte means predicting the few bits of its code.

*Predictors.*  Five hashed contexts vote on each bit: the last two, three, four and six bytes, and
the word so far.  Their counts come from all training documents: tasks count bytes per context in tables of
a fixed size, which are added up and turned into log odds.

*Mixing.*  The log odds are added with weights and squashed into one probability.  The set of
weights is gated by the bit's place in its code and by whether a word is under way.  Weights are
learned from all training documents, and so is a map that refines the mixed probability by what
was observed at similar predictions.  No document may vote on itself there: each half of the
documents is predicted with the counts of the other half.

*Grams.*  All votes on a byte depend on it and the six bytes before it.  So each of these runs of
seven bytes is handled once for all its occurrences in some texts.

*Phrases.*  Tables of a fixed size cannot hold what a growing corpus repeats.  So texts are also
cut into phrases of about 16 words, at places that depend on the words alone, and a partitioned
table counts every phrase of the training documents.  A phrase is then either quoted from that table
or spelled bit by bit; its probability is the sum of both, weighted by how often phrases are
quoted.  A document never quotes itself.  Scores do not depend on how rows are partitioned.

Next to it stands a plain unigram word model with additive smoothing, as a baseline.  Its
frequent words are looked up in memory, all others by a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.llm.language import IS_LETTER_BYTE, fold
from lossweave.llm.sums import sum_parts
from lossweave.llm.words import (
    LOW_BYTES,
    MULTIPLIER,
    Words,
    hash_words,
    mix,
    slices,
    split_words,
    text_bytes,
)
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

SYMBOLS = 128
ESCAPE = SYMBOLS - 1
LAST_BYTES = (2, 3, 4, 6)  # contexts of so many bytes; one more is the word so far
CONTEXT_BITS = (13, 15, 16, 16, 16)  # their tables' sizes as powers of two
HISTORY = 6                # bytes that contexts may depend on
FIRST_ROW = np.concatenate([[0], np.cumsum([1 << bits for bits in CONTEXT_BITS])])
ROWS_PER_PART = 256
VOTE_SCALE = 12.0          # log odds are kept in steps of 1/12, from -10.5 to 10.5
DEEPEST = 16               # gates; longer codes share the last one
BINS = 64                  # per unit of mixed log odds, from -12 to 12
SLOT_BITS = 19
PHRASE_WORDS = 16
COMMON_PHRASE = 16         # occurrences from which a phrase may be looked up in memory
SMOOTHING = 0.1
GRAM_SLICE = 1 << 20       # bytes of text whose grams are handled together


@dataclass
class ByteCode:
    """A Huffman code: each symbol's path through the tree as nodes and bits."""

    symbol: np.ndarray    # of each byte
    lengths: np.ndarray   # of each symbol's code
    nodes: np.ndarray     # symbols x depth
    bits: np.ndarray
    escape_cost: float    # natural log of telling escaped bytes apart

    @classmethod
    def build(cls, counts: np.ndarray) -> ByteCode:
        frequent = np.argsort(-counts, kind="stable")[:ESCAPE]
        symbol = np.full(256, ESCAPE, np.intp)
        symbol[frequent] = np.arange(ESCAPE)
        weights = [*(counts[frequent] + 1), counts.sum() - counts[frequent].sum() + 1]
        heap = [(int(w), at, [at]) for at, w in enumerate(weights)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(SYMBOLS)]
        for node in range(SYMBOLS - 1):
            (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, side in enumerate((left, right)):
                for leaf in side:
                    paths[leaf].append((node, bit))
            heapq.heappush(heap, (a + b, SYMBOLS + node, left + right))
        lengths = np.array([len(path) for path in paths])
        nodes, bits = np.zeros((2, SYMBOLS, lengths.max()), np.uint32)
        for at, path in enumerate(paths):
            nodes[at, :len(path)], bits[at, :len(path)] = zip(*path[::-1], strict=True)
        return cls(symbol, lengths, nodes, bits, float(np.log(256 - ESCAPE)))


def grams(column: pa.Array) -> np.ndarray:
    """Every byte of some texts with the six before it, the byte itself highest, as one number.

    Zeros stand for what would be before a text.
    """
    data, bounds = text_bytes(column)
    padded = np.concatenate([np.zeros(HISTORY, np.uint8), data, np.zeros(1, np.uint8)])
    found = np.ndarray((len(data),), "<u8", padded, 0, (1,)) & LOW_BYTES[HISTORY + 1]
    for place in range(HISTORY):
        found[bounds[:-1][np.diff(bounds) > place] + place] &= ~LOW_BYTES[HISTORY - place]
    return found


def distinct_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different grams of some texts at a time, and how often each occurs in them."""
    for batch in batches:
        for part in slices(batch, "text", GRAM_SLICE):
            yield np.unique(grams(part.column("text")), return_counts=True)


def gram_bytes(found: np.ndarray) -> np.ndarray:
    """The bytes of each gram, one column per place; the last is the byte to predict."""
    return found.view(np.uint8).reshape(-1, 8)[:, :HISTORY + 1]


def contexts(found: np.ndarray) -> list[np.ndarray]:
    """Each predictor's table row for every gram."""
    spread = np.uint32(0x9E3779B1)
    placed = gram_bytes(found)
    hashes = [np.zeros(len(found), np.uint32)]
    # The word so far: the letters since the last other byte.
    inside, length = np.ones(len(found), bool), np.zeros(len(found), np.intp)
    for k in range(1, HISTORY + 1):
        last = placed[:, HISTORY - k]
        hashes.append((hashes[-1] + last + np.uint32(1)) * spread)
        inside &= IS_LETTER_BYTE[last]
        length += inside
    word = np.choose(length, hashes)
    return [(row >> np.uint32(32 - bits)).astype(np.intp) + first for row, bits, first in zip(
        [*(hashes[k] for k in LAST_BYTES), word], CONTEXT_BITS, FIRST_ROW, strict=False)]


def count_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):  # counting widens every byte to eight
            counts += np.bincount(text_bytes(part.column("text"))[0], minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([counts.tobytes()])],
                                     ["part", "total"])


def count_contexts(batches: Iterable[pa.RecordBatch], code: ByteCode, half: int
                   ) -> Iterator[pa.RecordBatch]:
    """How often each symbol followed each context, in parts of 256 contexts of one half."""
    counts = np.zeros(FIRST_ROW[-1] * SYMBOLS, np.uint32)
    for found, times in distinct_grams(batches):
        symbol, times = code.symbol[gram_bytes(found)[:, -1]], times.astype(np.uint32)
        for row in contexts(found):
            np.add.at(counts, row * SYMBOLS + symbol, times)
    for part, rows in enumerate(counts.reshape(-1, ROWS_PER_PART * SYMBOLS)):
        if rows.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([2 * part + half]), pa.array([rows.tobytes()])], ["part", "total"])


def log_odds(counts: np.ndarray, code: ByteCode) -> np.ndarray:
    """Log odds of a set bit at each node of the code tree, for rows of symbol counts."""
    through, ones = np.zeros((2, SYMBOLS, SYMBOLS))
    for at, length in enumerate(code.lengths):
        through[at, code.nodes[at, :length]] = 1
        ones[at, code.nodes[at, :length]] = code.bits[at, :length]
    counts = counts.reshape(-1, SYMBOLS).astype(float)
    seen, set_bits = counts @ through, counts @ ones
    odds = np.log((set_bits + 0.3) / (seen - set_bits + 0.3))
    return np.clip(np.rint(odds * VOTE_SCALE), -127, 127).astype(np.int8)


class MixingModel:
    """Votes, weights and refinement of a trained model."""

    def __init__(self, code: ByteCode, votes: np.ndarray, weights: np.ndarray | None = None):
        self.code, self.votes = code, votes
        self.weights = weights
        if weights is None:
            self.weights = np.full((DEEPEST, 2, len(CONTEXT_BITS)), 0.3 / VOTE_SCALE, np.float32)
        odds = (np.arange(24 * BINS + 1) / BINS - 12)[None]
        self.log_p = np.repeat(np.stack([-np.logaddexp(0, odds), -np.logaddexp(0, -odds)]),
                               DEEPEST, axis=1).astype(np.float32)

    def __getstate__(self) -> dict:
        """Votes are compressed on their way to the tasks, as each job stores a copy of them."""
        return self.__dict__ | {"votes": pa.compress(self.votes, "zstd", asbytes=True)}

    def __setstate__(self, state: dict) -> None:
        votes = pa.decompress(state["votes"], int(FIRST_ROW[-1]) * SYMBOLS, "zstd")
        self.__dict__.update(state, votes=np.frombuffer(votes, np.int8))

    def decisions(self, found: np.ndarray
                  ) -> Iterator[tuple[tuple[int, int], np.ndarray, list[np.ndarray], np.ndarray]]:
        """By gate: the grams whose byte has such a bit, the votes on it, and the bit."""
        code, placed = self.code, gram_bytes(found)
        nodes, bits = code.nodes.T.astype(np.intp), code.bits.T.astype(np.intp)
        every = [row * SYMBOLS for row in contexts(found)]
        symbols, inside = code.symbol[placed[:, -1]], IS_LETTER_BYTE[placed[:, -2]]
        for side in range(2):
            at = np.flatnonzero(inside == side)
            lengths = code.lengths[symbols[at]].astype(np.uint8)
            # In order of their codes' lengths, the bytes with a next bit are always a tail.
            at = at[np.argsort(lengths, kind="stable")]
            done = np.cumsum(np.bincount(lengths, minlength=code.nodes.shape[1]))
            symbol, rows = symbols[at], [row[at] for row in every]
            for depth in range(code.nodes.shape[1]):
                first = done[depth]
                if first == len(at):
                    break
                node = nodes[depth][symbol[first:]]
                votes = [self.votes.take(row[first:] + node, mode="clip") for row in rows]
                yield (min(depth, DEEPEST - 1), side), at[first:], votes, bits[depth][symbol[first:]]

    def mixed(self, gate: tuple[int, int], votes: list[np.ndarray]) -> np.ndarray:
        total = votes[0] * self.weights[gate][0]
        for vote, weight in zip(votes[1:], self.weights[gate][1:], strict=True):
            total += vote * weight
        return total

    def slopes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """By gate, how the texts' log probability changes with the weights: curvature, slope."""
        size = len(CONTEXT_BITS)
        total = np.zeros((DEEPEST, 2, size + 1, size))
        for found, times in distinct_grams(batches):
            for gate, at, votes, bit in self.decisions(found):
                p = 1 / (1 + np.exp(-np.clip(self.mixed(gate, votes), -12, 12)))
                stacked, seen = np.stack(votes).astype(np.float32), times[at].astype(np.float32)
                total[gate][:size] += (stacked * (p * (1 - p) * seen)) @ stacked.T
                total[gate][size] += stacked @ ((bit.astype(np.float32) - p) * seen)
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total.tobytes()])],
                                         ["part", "total"])

    def outcomes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """By depth and mixed prediction, how many bits there were and how many were set."""
        total = np.zeros((DEEPEST, 2, 24 * BINS + 1))
        for found, times in distinct_grams(batches):
            for gate, at, votes, bit in self.decisions(found):
                place, seen = self.place(self.mixed(gate, votes)), times[at]
                total[gate[0], 0] += np.bincount(place, seen, total.shape[2])
                total[gate[0], 1] += np.bincount(place, seen * bit, total.shape[2])
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total.tobytes()])],
                                         ["part", "total"])

    def refine(self, outcomes: np.ndarray) -> None:
        """Learn what really happened at each mixed prediction, smoothed towards it."""
        # Nearby predictions count together; the rest is trust in the mixture.
        window, prior = np.ones(BINS // 2 + 1), np.exp(self.log_p[1].astype(float))
        for gate, (seen, ones) in enumerate(outcomes):
            near = np.convolve(seen, window, "same")
            p = (np.convolve(ones, window, "same") + 200 * prior[gate]) / (near + 200)
            p = np.clip((p + prior[gate]) / 2, 1e-6, 1 - 1e-6)
            self.log_p[:, gate] = np.log1p(-p), np.log(p)

    @staticmethod
    def place(odds: np.ndarray) -> np.ndarray:
        return np.clip((odds + np.float32(12)) * BINS + np.float32(0.5), 0, 24 * BINS).astype(np.intp)

    def score(self, column: pa.Array) -> np.ndarray:
        """Natural log probability of all bytes before each place, and of all bytes."""
        found, gram = np.unique(grams(column), return_inverse=True)
        total = np.zeros(len(found))
        total[self.code.symbol[gram_bytes(found)[:, -1]] == ESCAPE] = -self.code.escape_cost
        for gate, at, votes, bit in self.decisions(found):
            place = self.place(self.mixed(gate, votes))
            total[at] += self.log_p[:, gate[0]].take(place + bit * (24 * BINS + 1), mode="clip")
        return np.concatenate([[0], np.cumsum(total[gram])])


def train_mixing_model(texts: DataFrame) -> MixingModel:
    """Count contexts over ``texts`` (``text, owner``), then learn weights and refinement.

    All texts count, and all are learned from: each half with the votes of the other one.
    """
    counted = sum_parts(texts.select("text").mapInArrow(count_bytes, "part long, total binary"),
                        "i8")
    code = ByteCode.build(np.frombuffer(counted.get(0, bytes(2048)), np.int64))
    halves = [texts.where(F.pmod("owner", F.lit(2)) == half).select("text") for half in range(2)]

    def on_halves(step: Callable[[int], Callable]) -> DataFrame:
        first, second = (texts.mapInArrow(step(half), "part long, total binary")
                         for half, texts in enumerate(halves))
        return first.unionByName(second)

    parts = sum_parts(
        on_halves(lambda half: lambda batches: count_contexts(batches, code, half)), "u4",
        lambda part, total: log_odds(np.stack([*total, total.sum(axis=0)]), code), 2)
    votes = np.zeros((3, FIRST_ROW[-1] // ROWS_PER_PART, ROWS_PER_PART * SYMBOLS), np.int8)
    for part, odds in parts.items():
        votes[:, part] = np.frombuffer(odds, np.int8).reshape(3, -1)
    votes = votes.reshape(3, -1)

    def learned(step: str, weights: np.ndarray | None, shape: tuple[int, ...]) -> np.ndarray:
        others = [MixingModel(code, votes[1 - half], weights) for half in range(2)]
        total = sum_parts(on_halves(lambda half: getattr(others[half], step)), "f8")
        return np.frombuffer(total.get(0, bytes(8 * int(np.prod(shape))))).reshape(shape)

    # One Newton step; the weights that it starts from are already good ones.
    size = len(CONTEXT_BITS)
    slopes = learned("slopes", None, (DEEPEST, 2, size + 1, size))
    model = MixingModel(code, votes[2])
    model.weights += np.linalg.solve(slopes[:, :, :size] + 1000 * np.eye(size),
                                     slopes[:, :, size, :, None])[..., 0].astype(np.float32)
    model.refine(learned("outcomes", model.weights, (DEEPEST, 2, 24 * BINS + 1)))
    return model


def cut_phrases(words: Words, hashes: np.ndarray, data: np.ndarray) -> Words:
    """Cut texts into phrases: each starts with its text or at a pair of words picked by hash.

    Phrases cover every byte of ``data``, the texts as they are written.
    """
    picked = np.zeros(len(hashes), bool)
    picked[1:] = mix(hashes[1:] * MULTIPLIER ^ hashes[:-1]) % np.uint64(PHRASE_WORDS) == 0
    picked[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    starts = np.union1d(words.text_bounds[:-1], words.starts[picked])
    starts = starts[starts < len(data)]
    return Words(data, starts, np.diff(starts, append=len(data)),
                 np.searchsorted(starts, words.text_bounds), words.text_bounds)


def list_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``phrase, owner`` for every phrase of every text."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            found = cut_phrases(words, hash_words(words), text_bytes(part.column("text"))[0])
            owner = np.repeat(part.column("owner").to_numpy(), np.diff(found.bounds))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hash_words(found).view(np.int64)), pa.array(owner)], ["phrase", "owner"])


@dataclass
class Quotes:
    """How likely a phrase is quoted: ``share`` of all phrases are, from ``total`` occurrences."""

    share: float
    total: int

    @classmethod
    def measure(cls, phrases: DataFrame) -> Quotes:
        total, shared = phrases.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(
            F.sum(F.when(F.col("low") != F.col("high"), F.col("n"))), F.lit(0))).first()
        return cls((shared + 1) / (total + 2), total)

    @property
    def log_odds(self) -> float:
        """Of quoting one occurrence against spelling."""
        return float(np.log(self.share / (1 - self.share) / max(self.total, 1)))


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n`` per batch; word null counts the texts, whose ends are tokens too."""
    for batch in batches:
        found = [np.unique(hash_words(split_words(part.column("text"))), return_counts=True)
                 for part in slices(batch, "text")]
        for words, counts in found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), pa.array([batch.num_rows], pa.int64())], ["word", "n"])


@dataclass
class Frequent:
    """The most frequent hash of each slot; a hash's slot is its top bits."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def collect(cls, counts: DataFrame, key: str) -> Frequent:
        """Pick from rows ``key, n``; one row per slot reaches the driver."""
        slot = F.shiftrightunsigned(key, 64 - SLOT_BITS)
        table = counts.groupBy(slot.alias("slot")).agg(
            F.max("n").alias("n"), F.max_by(key, F.struct("n", key)).alias("hash")).toArrow()
        found = cls(*np.zeros((2, 1 << SLOT_BITS), np.int64))
        found.hashes[table.column("slot").to_numpy()] = table.column("hash").to_numpy()
        found.counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
        return found

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of hashes, 0 where another one or none has the slot."""
        slot = hashes.view(np.uint64) >> np.uint64(64 - SLOT_BITS)
        return np.where(self.hashes[slot] == hashes, self.counts[slot], 0)


def lists(values: pa.Array, kept: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The values that a mask keeps, as one list per text."""
    ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values.filter(pa.array(kept)))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def score_batches(batches: Iterable[pa.RecordBatch], model: MixingModel, words_known: Frequent,
                  phrases_known: Frequent, quotes: Quotes) -> Iterator[pa.RecordBatch]:
    """Per text: sizes, scores from what is held in memory, and its other words and phrases."""
    for batch in batches:
        for part in slices(batch, "text", GRAM_SLICE):
            column = part.column("text")
            words = split_words(column)
            word_hashes = hash_words(words)
            hashes = word_hashes.view(np.int64)
            counts = words_known.find(hashes)
            known = counts > 0
            data, bounds = text_bytes(column)
            running = model.score(column)

            found = cut_phrases(words, word_hashes, data)
            phrases = hash_words(found).view(np.int64)
            spelled = running[found.starts + found.lengths] - running[found.starts]
            text = np.repeat(np.arange(len(column)), np.diff(found.bounds))
            _, same, times = np.unique(mix(phrases.view(np.uint64) + text.astype(np.uint64)),
                                       return_inverse=True, return_counts=True)
            quoted = phrases_known.find(phrases)
            gain = np.where(quoted > 0, np.logaddexp(
                0, quotes.log_odds + np.log(np.maximum(quoted, 1)) - spelled), 0)
            others = pa.StructArray.from_arrays(
                [pa.array(phrases), pa.array(times[same].astype(np.int32)), pa.array(spelled)],
                ["phrase", "times", "spelled"])
            score = np.diff(running[bounds]) + sums(gain + np.log1p(-quotes.share), found.bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("row_no"), part.column("doc_id"), part.column("owner"),
                 pa.array(np.diff(words.bounds) + 1), pa.array(np.diff(bounds)), pa.array(score),
                 pa.array(sums(known, words.bounds)),
                 pa.array(sums(np.where(known, np.log10(counts + SMOOTHING), 0), words.bounds)),
                 lists(pa.array(hashes), ~known, words.bounds),
                 lists(others, quoted == 0, found.bounds)],
                ["row_no", "doc_id", "owner", "n_tokens", "n_bytes", "spelled", "n_frequent",
                 "frequent", "rest", "phrases"])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with a model of the ``training`` documents.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of these in the training
    texts), ``train_tokens``, ``base_score`` (log10, unigram words), ``score`` (log10, mixed
    contexts and phrases) and ``bits_per_byte`` (null for an empty text).  Null texts count as
    empty; an empty text has score 0.  Without training documents all contexts abstain.  Repeated
    rows are scored as often as they occur; rows with equal doc_id and text are one document,
    which does not quote itself.  Other columns are ignored.
    """
    def texts(table: DataFrame, *more: Column) -> DataFrame:
        doc, text = table["doc_id"].cast("long"), F.coalesce(table["text"], F.lit(""))
        return table.select(*more, doc.alias("doc_id"), text.alias("text"),
                            F.xxhash64(doc, text).alias("owner"))

    learned = texts(training).select("text", "owner")
    counts = write_once(learned.select("text").mapInArrow(
        count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    train_tokens, vocabulary, ends = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.coalesce(
            F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.lit(0))).first()
    words = counts.where("word is not null")
    phrases = write_once(learned.mapInArrow(list_phrases, "phrase long, owner long").groupBy(
        "phrase").agg(F.count("owner").alias("n"), F.min("owner").alias("low"),
                      F.max("owner").alias("high")), "phrase_counts")
    quotes = Quotes.measure(phrases)
    words_known = Frequent.collect(words, "word")
    phrases_known = Frequent.collect(
        phrases.where((F.col("n") >= COMMON_PHRASE) & (F.col("low") != F.col("high"))), "phrase")
    model = train_mixing_model(learned)

    rows = write_once(texts(docs, F.monotonically_increasing_id().alias("row_no")).mapInArrow(
        lambda batches: score_batches(batches, model, words_known, phrases_known, quotes),
        "row_no long, doc_id long, owner long, n_tokens long, n_bytes long, spelled double, "
        "n_frequent long, frequent double, rest array<long>, "
        "phrases array<struct<phrase:long,times:int,spelled:double>>"), "scores")
    rare = rows.select("row_no", F.explode("rest").alias("word")).join(words, "word").select(
        "row_no", F.lit(1).alias("n_rare"),
        (F.log10(F.col("n") + SMOOTHING) - F.log10(F.lit(SMOOTHING))).alias("rare"),
        F.lit(0.0).alias("gain"))
    # A document's own occurrences do not count; one that is neither the lowest nor the highest
    # owner leaves two others at least.
    own = F.when(F.col("owner").isin(F.col("low"), F.col("high")), F.col("times")).otherwise(0)
    lead = F.lit(quotes.log_odds) + F.log(F.col("n") - own) - F.col("spelled")
    quoted = rows.select("row_no", "owner", F.inline("phrases")).join(phrases, "phrase").where(
        F.col("n") > own).select("row_no", F.lit(0).alias("n_rare"), F.lit(0.0).alias("rare"), (
            F.greatest(lead, F.lit(0.0)) + F.log1p(F.exp(-F.abs(lead)))).alias("gain"))
    joined = rare.unionByName(quoted).groupBy("row_no").agg(
        *(F.sum(name).alias(name) for name in ("n_rare", "rare", "gain")))
    scale = F.log10(F.lit(train_tokens + SMOOTHING * (vocabulary + 1)))
    score = (F.col("spelled") + F.coalesce("gain", F.lit(0.0))) / float(np.log(10))
    return rows.join(joined, "row_no", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + (
            1 if ends else 0)).alias("n_known"), F.lit(train_tokens).cast("long").alias(
            "train_tokens"),
        (F.col("frequent") + F.coalesce("rare", F.lit(0.0)) + F.size("rest") * F.log10(
            F.lit(SMOOTHING)) + F.log10(F.lit(ends + SMOOTHING)) - F.col("n_tokens") * scale).alias(
            "base_score"), score.alias("score"),
        F.when(F.col("n_bytes") > 0, -score * F.log2(F.lit(10.0)) / F.col("n_bytes")).alias(
            "bits_per_byte"))


def scored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents of a folder; a tenth of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = score_texts(docs, docs.where(fold(docs["doc_id"], 10) != 0))
    return found.withColumn("held_out", fold(F.col("doc_id"), 10) == 0)
