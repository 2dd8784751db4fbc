"""Packing tokenised documents into training sequences of a fixed length and source mixture.

Each source is a queue of tokens.  Sequences are filled window by window, and a window takes
from every queue in turn what its target share has earned (deficit round-robin).  A fraction of
a token that a window cannot hand out stays with its source as credit for the next one.  When a
queue runs dry, the others share its part.

Where a source stands after any window follows from the queue totals alone.  So no task waits
for another: the first pass tokenises each text once and numbers the tokens of its own
partition, the second adds the totals of the partitions before it, and every document is then
cut and placed on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lossweave.llm.words import slices
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 32
END_OF_TEXT = 1
MAX_QUEUES = 10_000
CACHED_WORDS = 1_000_000
RUN_WORDS = 256
MARK = "\x01"


class WordEncoder:
    """Token ids of texts as packed integers, remembering the words it has met.

    For tokenizers that drop white space and case, so that every word is encoded on its own.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = id_kind(self.tokenizer)
        self.known: dict[str, bytes] = {"": b""}
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = [split(lowered(text or "")) for text in texts]
        new = list(set().union(*words).difference(self.known))
        ids = self.encode_words(new)
        # Frequent words come early, so what a full table lacks is mostly rare.
        room = max(0, CACHED_WORDS - len(self.known))
        self.known.update(zip(new[:room], ids, strict=False))
        rare = dict(zip(new[room:], ids[room:], strict=True))
        find = self.known.__getitem__
        if rare:
            known = self.known
            find = lambda word: rare[word] if word in rare else known[word]
        end = np.array([END_OF_TEXT], self.kind).tobytes()
        return [b"".join([*map(find, w), end]) for w in words]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word.  The tokenizer gets runs of words with marks between, which is faster."""
        runs = [words[at:at + RUN_WORDS] for at in range(0, len(words), RUN_WORDS)]
        done: list[bytes] = []
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(
                [f" {MARK} ".join([*run, ""]) for run in runs], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, self.kind)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(run):
                packed, at = ids.tobytes(), 0
                for end in (marks * ids.itemsize).tolist():
                    done.append(packed[at:end])
                    at = end + ids.itemsize
            else:  # a word holds the mark, or the mark has no id of its own
                done += [np.array(alone.ids, self.kind).tobytes() for alone in
                         self.tokenizer.encode_batch_fast(run, add_special_tokens=False)]
        return done


def split(text: str) -> list[str]:
    """Words between spaces, tabs and line ends; some are empty, which is faster than a pattern."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def lowered(text: str) -> str:
    """A text in lower case, where that cannot change its tokens: it makes more words equal.

    The capital sigma depends on its neighbours, and special tokens are spelled as they are.
    """
    return text if "\u03a3" in text or "<|" in text else text.lower()


def id_kind(tokenizer: Tokenizer) -> str:
    """The narrowest integer that holds every id of a vocabulary."""
    return "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenise(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """``lane, queue, lane_start, doc_id, ids``: tokens numbered per queue of this partition."""
    lane, filled = TaskContext.get().partitionId(), {}
    words = encoder(path)
    width = np.dtype(words.kind).itemsize
    for batch in batches:
        for part in slices(batch, "text"):
            ids = words.encode(part.column("text").to_pylist())
            starts = []
            for queue, tokens in zip(part.column("queue").to_pylist(), ids, strict=True):
                starts.append(filled.get(queue, 0))
                filled[queue] = starts[-1] + len(tokens) // width
            yield pa.RecordBatch.from_arrays(
                [pa.array([lane] * len(ids), pa.int64()), part.column("queue"),
                 pa.array(starts, pa.int64()), part.column("doc_id"), pa.array(ids, pa.binary())],
                ["lane", "queue", "lane_start", "doc_id", "ids"])


class Mixture:
    """Where each queue stands after any number of windows."""

    def __init__(self, totals: Mapping[str, int], targets: Mapping[str, float] | None,
                 window: int):
        self.queues = {queue: at for at, queue in enumerate(sorted(totals))}
        self.totals = np.array([totals[q] for q in self.queues], np.int64)
        weights = np.array([(targets or totals).get(q, 0) for q in self.queues], float)
        if (weights < 0).any():
            raise ValueError("target shares must not be negative")
        # Queues without a share wait until all others are empty.
        weights = np.maximum(weights, weights[weights > 0].min(initial=1.0) * 1e-9)
        self.weights = weights / weights.sum()
        self.window = window
        # Rounds of service after which a queue is empty, and all tokens handed out by then.
        self.rounds = np.concatenate([[0], np.unique(self.totals / self.weights)])
        self.served = np.minimum(self.totals, self.weights * self.rounds[:, None]).sum(axis=1)
        self.recent: dict[int, tuple[list[int], list[int], list[int]]] = {}

    def taken(self, windows: int) -> np.ndarray:
        """Tokens taken from each queue by the first ``windows`` windows."""
        if windows * self.window >= self.totals.sum():
            return self.totals
        rounds = np.interp(windows * self.window, self.served, self.rounds)
        return np.minimum(self.totals, np.floor(self.weights * rounds).astype(np.int64))

    def layout(self, window: int) -> tuple[list[int], list[int], list[int]]:
        """Per queue: first token in a window, first one after it, and where the first one goes."""
        if window not in self.recent:
            before, after = self.taken(window), self.taken(window + 1)
            shares = after - before
            if len(self.recent) >= 64:
                self.recent.clear()
            self.recent[window] = (before.tolist(), after.tolist(), (
                before.sum() + np.cumsum(shares) - shares).tolist())
        return self.recent[window]

    def first_window(self, queue: int, token: int) -> int:
        """A window at or before the one that takes ``token``."""
        served = np.interp(token / self.weights[queue], self.rounds, self.served)
        window = max(0, int(served // self.window) - 1)
        while window and self.layout(window)[0][queue] > token:
            window -= 1
        return window

    def pieces(self, queue: int, start: int, length: int, sequence: int
               ) -> Iterator[tuple[int, int, int]]:
        """Cut a document: first token within it, length, and place among all tokens."""
        at, stop = start, start + length
        window = self.first_window(queue, start)
        while at < stop:
            before, after, places = self.layout(window)
            if after[queue] <= at:
                window += 1
                continue
            place = places[queue] + at - before[queue]
            end = min(stop, after[queue], at + sequence - place % sequence)
            yield at - start, end - at, place
            at = end


def place(batches: Iterable[pa.RecordBatch], mixture: Mixture, sequence: int, kind: str
          ) -> Iterator[pa.RecordBatch]:
    """The pieces of each document with their tokens as little-endian 32-bit integers."""
    encoder.cache_clear()  # all texts are encoded by now, and later jobs may need the memory
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    for batch in batches:
        for part in slices(batch, "ids"):
            rows: list[tuple] = []
            for doc, queue, start, packed in zip(*(part.column(c).to_pylist() for c in (
                    "doc_id", "queue", "queue_start", "ids")), strict=True):
                ids = np.frombuffer(packed, kind).astype("<u4")
                for first, length, at in mixture.pieces(mixture.queues[queue], start, len(ids),
                                                        sequence):
                    rows.append((doc, first, length, len(ids), at // sequence, at % sequence,
                                 ids[first:first + length].tobytes()))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:-1]),
                 pa.array(columns[-1], pa.binary())], names)


def shared_queue(source: Column, targets: Mapping[str, float], queues: int) -> Column:
    """A source with a target keeps its own queue, the others share ``queues`` by hash."""
    # No source is named like a shared queue: names do not start with a zero character.
    shared = F.concat(F.lit("\0"), F.pmod(F.xxhash64(source), F.lit(queues)).cast("string"))
    return F.when(source.isin(list(targets)), source).otherwise(shared) if targets else shared


def pack_documents(docs: DataFrame, tokenizer: str, targets: Mapping[str, float] | None = None,
                   queue: str = "source", sequence: int = SEQUENCE_TOKENS,
                   window_sequences: int = WINDOW_SEQUENCES, max_queues: int = MAX_QUEUES
                   ) -> DataFrame:
    """Pack every token of ``docs`` into sequences with the target mixture of sources.

    ``tokenizer`` is the path of a tokenizer file that drops white space and case.  ``targets`` gives the
    token share of each source (any scale); left out, sources keep their shares of the corpus.
    Sources missing from ``targets`` come last.  Where there are more than ``max_queues`` sources,
    those without a target share that many queues, dealt by hash; each queue's share is then that of
    all its sources.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` (32-bit little-endian).  Each document ends with id 1, so a null or empty text is
    that id alone.  All sequences are full but the last.  A null source is one with an empty
    name.  Repeated rows are packed as often as they occur.  Other columns are ignored.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"],
                        F.coalesce(docs[queue].cast("string"), F.lit("")).alias("queue"))
    if texts.select("queue").distinct().limit(max_queues + 1).count() > max_queues:
        texts = texts.withColumn("queue", shared_queue(texts["queue"], targets or {}, max_queues))
    kind = id_kind(Tokenizer.from_file(tokenizer))
    tokens = write_once(texts.mapInArrow(
        lambda batches: tokenise(batches, tokenizer),
        "lane long, queue string, lane_start long, doc_id long, ids binary"), "tokens", "zstd")
    lanes = write_once(tokens.groupBy("queue", "lane").agg(
        F.sum(F.octet_length("ids") / np.dtype(kind).itemsize).cast("long").alias("n")), "lanes")
    totals = lanes.groupBy("queue").agg(F.sum("n").alias("n")).collect()  # one row per queue
    mixture = Mixture({row.queue: row.n for row in totals}, targets, sequence * window_sequences)
    earlier = Window.partitionBy("queue").orderBy("lane").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = lanes.select("queue", "lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(
        "base"))
    placed = tokens.join(bases, ["queue", "lane"]).select(
        "queue", (F.col("base") + F.col("lane_start")).alias("queue_start"), "doc_id", "ids")
    return placed.mapInArrow(
        lambda batches: place(batches, mixture, sequence, kind),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "ids binary")


def packed_corpus(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents of a folder, with a checksum in place of each piece's tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return pack_documents(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
