"""Language identification of texts that may mix languages.

*Learning.*  Every labelled document adds its letter trigrams to its language's counts, and its
letters to the scripts that the language is written in.  The counts go into a fixed number of
cells, so the model is small whatever the corpus.

*Labelling.*  A word's script decides which languages are possible at all.  Each of these gets
the log probability of the word's trigrams.  The Viterbi path through a text's words, with a
penalty for every switch, splits the text into spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.llm.words import Words, slices, split_words
from lossweave.sources.tables import read_table

UNDETERMINED = "und"
CELL_BITS = 16
CHANCE = -CELL_BITS * np.log(2)  # log probability of a trigram if all cells were equally likely
SWITCH_PENALTY = 12.0  # natural log units
PATH_BYTES = 4 << 20    # texts whose paths are found together
SCRIPT_SHARE = 0.01    # of its letters that a language has in each script it uses
# First code points of script ranges; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "other"), (0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"),
    (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0780, "other"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"), (0x0B80, "Tamil"),
    (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0x20000, "Han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
RANGE_STARTS = np.array([first for first, _ in SCRIPTS])
RANGE_SCRIPTS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
OTHER, LATIN = SCRIPT_NAMES.index("other"), SCRIPT_NAMES.index("Latin")
IS_LETTER_BYTE = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # cells x languages
    allowed: np.ndarray    # scripts x languages


def trigram_cells(words: Words) -> np.ndarray:
    """The cell of the trigram around each byte; white space and text ends count as a blank."""
    solid = np.zeros(len(words.data) + 2, np.uint32)
    solid[1:-1] = np.where(words.data > 32, words.data, 0)
    inner = words.text_bounds[1:-1]
    gram = solid[:-2] << np.uint32(16) | solid[1:-1] << np.uint32(8) | solid[2:]
    inner = inner[(inner > 0) & (inner < len(words.data))]
    gram[inner] &= np.uint32(0xFFFF)
    gram[inner - 1] &= np.uint32(0xFFFF00)
    return (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - CELL_BITS)


def word_scripts(words: Words) -> np.ndarray:
    """Each word's script: Latin if it has an ASCII letter, else that of its first letter."""
    scripts = np.full(len(words.starts), OTHER)
    if not len(scripts):
        return scripts
    data = np.concatenate([words.data, np.zeros(3, np.uint8)])
    lead = np.flatnonzero(words.data >= 0xC3)
    first, b, c, d = (data[lead + k].astype(np.int64) for k in range(4))
    b, c, d = b & 63, c & 63, d & 63
    point = np.where(first < 0xE0, (first & 31) << 6 | b, np.where(
        first < 0xF0, (first & 15) << 12 | b << 6 | c,
        (first & 7) << 18 | b << 12 | c << 6 | d))
    script = RANGE_SCRIPTS[np.searchsorted(RANGE_STARTS, point, "right") - 1]
    lead, script = lead[script != OTHER], script[script != OTHER]
    owner = np.searchsorted(words.starts, lead, "right") - 1
    scripts[owner[::-1]] = script[::-1]
    letters = IS_LETTER_BYTE[words.data] & (words.data < 128)
    scripts[np.maximum.reduceat(letters, words.starts)] = LATIN
    return scripts


def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, cell, n``: this task's trigram counts, then letters per script (cells below 0)."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            letters = IS_LETTER_BYTE[words.data]
            cells, scripts = trigram_cells(words), word_scripts(words)
            for row, lang in enumerate(part.column("lang").to_pylist()):
                held = counts.setdefault(
                    lang, np.zeros((1 << CELL_BITS) + len(SCRIPT_NAMES), np.int64))
                span = slice(*words.text_bounds[row:row + 2])
                np.add.at(held, cells[span][letters[span]], 1)
                span = slice(*words.bounds[row:row + 2])
                held[1 << CELL_BITS:] += np.bincount(
                    scripts[span], words.lengths[span], len(SCRIPT_NAMES)).astype(np.int64)
    for lang, held in counts.items():
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(held[used])],
            ["lang", "cell", "n"])


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` that have a ``lang``; the model has a fixed size."""
    labelled = docs.where(docs["lang"].isNotNull()).select(docs["lang"], docs["text"])
    found = labelled.mapInArrow(count_features, "lang string, cell long, n long").groupBy(
        "lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = found.column("lang").to_numpy()
    languages = sorted(set(names))
    counts = np.zeros(((1 << CELL_BITS) + len(SCRIPT_NAMES), len(languages)))
    column = np.searchsorted(languages, names) if languages else np.zeros(0, int)
    counts[found.column("cell").to_numpy(), column] = found.column("n").to_numpy()
    grams, scripts = counts[:1 << CELL_BITS], counts[1 << CELL_BITS:]
    log_probs = np.log(grams + 0.5) - np.log((grams + 0.5).sum(axis=0))
    return LanguageModel(languages, log_probs.astype(np.float32),
                         scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Log probability of each word in each language, very low where its script rules it out."""
    if not len(words.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = model.log_probs[trigram_cells(words)]
    scores[~IS_LETTER_BYTE[words.data]] = 0
    scores = np.add.reduceat(scores, words.starts, axis=0)
    allowed = model.allowed[word_scripts(words)]
    allowed |= ~allowed.any(axis=1, keepdims=True)
    return np.where(allowed, scores, scores - 1000)


def best_paths(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words, all texts of a batch advancing one word at a time."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first = bounds[:-1][order]
    steps = int(counts.max(initial=0))
    active = np.searchsorted(-counts[order], -np.arange(steps), "left")
    source = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(order), scores.shape[1]), np.float64)
    for step in range(steps):
        live = total[:active[step]]
        best = live.argmax(axis=1)
        jump = live[np.arange(len(live)), best][:, None] - penalty
        at = first[:len(live)] + step
        source[at] = np.where(jump > live, best[:, None], own)
        np.maximum(live, jump, out=live)
        live += scores[at]
    labels = np.zeros(len(scores), np.int16)
    now = total.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        at = first[:active[step]] + step
        labels[at] = now[:len(at)]
        now[:len(at)] = source[at, now[:len(at)]]
    return labels


def label_batches(batches: Iterable[pa.RecordBatch], model: LanguageModel, penalty: float
                  ) -> Iterator[pa.RecordBatch]:
    """Adds ``lang_pred``, ``score``, ``fit`` and ``spans`` to the other columns; drops the text.

    ``fit`` is the share of a text's letters in spans whose trigrams their language makes more
    likely than chance would.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)
    for batch in (part for whole in batches for part in slices(whole, "text", PATH_BYTES)):
        cut = [(part, split_words(part.column("text"))) for part in slices(batch, "text")]
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(w.bounds)
                                                                for _, w in cut]))])
        labels, log_probs = np.zeros(bounds[-1], np.int16), np.zeros(bounds[-1])
        if model.languages:
            scores = np.concatenate([word_scores(w, model) for _, w in cut])
            labels = best_paths(scores, bounds, penalty)
            log_probs = scores[np.arange(len(labels)), labels].astype(float)
        names, shares, fits, spans, done = [], [], [], [], 0
        for part, words in cut:
            letters = np.concatenate([[0], np.cumsum(IS_LETTER_BYTE[words.data])])
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            ends = words.starts + words.lengths
            weights = letters[ends] - letters[words.starts]
            for row in range(part.num_rows):
                low, high = words.bounds[row:row + 2]
                label = labels[done + low:done + high]
                held = np.bincount(label, weights[low:high], len(languages))
                text = part.column("text")[row].as_py() if held.sum() else ""
                if not model.languages or not held.sum() or not any(map(str.isalpha, text)):
                    names.append(UNDETERMINED)
                    shares.append(0.0)
                    fits.append(0.0)
                    spans.append([])
                    continue
                names.append(languages[held.argmax()])
                shares.append(held.max() / held.sum())
                turns = np.flatnonzero(np.diff(label)) + 1
                sizes, fit = (np.add.reduceat(x, [0, *turns]) for x in (
                    weights[low:high], log_probs[done + low:done + high]))
                fits.append(sizes[fit > sizes * CHANCE].sum() / held.sum())
                offset = chars[words.text_bounds[row]]
                spans.append([
                    {"start": int(chars[words.starts[low + a]] - offset),
                     "end": int(chars[ends[low + b - 1]] - offset), "lang": languages[label[a]]}
                    for a, b in zip([0, *turns], [*turns, high - low], strict=True)])
            done += words.bounds[-1]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                   ("lang", pa.string())]))
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(names, pa.string()),
             pa.array(shares, pa.float64()), pa.array(fits, pa.float64()), pa.array(spans, kind)],
            [*kept, "lang_pred", "score", "fit", "spans"])


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY
                       ) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``docs``.

    ``spans`` lists the stretches of one language (code points, end exclusive).  ``lang_pred``
    has the most letters and ``score`` is its share of them.  A null text, one without letters,
    and every text under a model that learned nothing are ``und`` with score 0 and no spans.
    Other columns of ``docs`` are ignored.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        lambda batches: (found.select(["doc_id", "lang_pred", "score", "spans"])
                         for found in label_batches(batches, model, penalty)),
        "doc_id long, lang_pred string, score double, "
        "spans array<struct<start: long, end: long, lang: string>>")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id written as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Keep documents whose letters belong to recognisable languages.

    Either one language has at least ``least_score`` of the letters, or the spans that fit their
    languages have, however many languages these are.  Learns from the labelled rows of ``docs``;
    where these teach nothing, every document with letters is kept.  Returns ``docs`` with its own
    columns.
    """
    model = learn_languages(docs)
    columns = docs.columns
    schema = docs.schema

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(columns.index("text"))
            if not model.languages:
                yield batch.filter(pc.match_substring_regex(text, r"\p{L}"))
                continue
            known = [pc.and_(pc.not_equal(found.column("lang_pred"), UNDETERMINED),
                             pc.greater_equal(pc.max_element_wise(
                                 found.column("score"), found.column("fit")), least_score))
                     for found in label_batches([pa.RecordBatch.from_arrays([text], ["text"])],
                                                model, SWITCH_PENALTY)]
            if known:
                yield batch.filter(pa.concat_arrays(known))

    return docs.mapInArrow(keep, schema)


def languages_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = fold(docs["doc_id"], 3) == 1
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", (fold(found["doc_id"], 3) == 1).alias("held_out"), "lang_pred",
                        "score")
