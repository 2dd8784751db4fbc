"""Phrases that the language model quotes from its training documents."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lossweave.llm import context_mixing
from lossweave.llm.words import hash_words, split_words, text_bytes

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(60)]
    rows = [*enumerate(texts), (100, texts[7]), (101, texts[8]), (8, texts[8]), (102, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    learned = docs.where("doc_id < 50 or doc_id = 101")
    return [{(row.doc_id, row.n_tokens): row for row in context_mixing.score_texts(
        docs.repartition(parts), learned.repartition(parts)).collect()} for parts in (1, 5)]


def test_copies_are_quoted_and_single_texts_are_not(scores):
    bits = {doc: row.bits_per_byte for (doc, _), row in scores[0].items()}
    single = [bits[doc] for doc in range(60) if doc not in (7, 8)]
    assert max(bits[doc] for doc in (100, 8, 101)) < 0.6 * min(single)
    # The only training document with a text gains nothing from itself.
    assert bits[7] > 0.9 * min(single)
    assert bits[102] is None and scores[0][102, 1].score == 0


def test_scores_do_not_depend_on_partitions(scores):
    for key, row in scores[0].items():
        assert row.score == pytest.approx(scores[1][key].score, rel=1e-4)


def test_phrases_cover_every_byte_and_start_alike_in_copies():
    shared = " ".join(f"w{n * n}" for n in range(200))
    column = pa.array(["", f"{shared} end", None, "  ", f"Some words first, {shared}", "é" * 3000, ""])
    words, (data, bounds) = split_words(column), text_bytes(column)
    found = context_mixing.cut_phrases(words, hash_words(words), data)
    assert found.lengths.min() > 0 and found.lengths.sum() == len(data)
    assert (found.starts[1:] == (found.starts + found.lengths)[:-1]).all()
    assert not set(bounds[:-1][np.diff(bounds) > 0]) - set(found.starts)
    texts = [{found.text(n) for n in range(*found.bounds[at:at + 2])} for at in (1, 4)]
    assert len(texts[0] & texts[1]) >= len(texts[0]) - 2 > 3


def test_weights_are_learned_from_all_documents(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(100)]
    rows = [(" ".join(rng.choices(words, k=200)), owner) for owner in range(1, 60) if owner % 10]
    rare = [*rows[:-1], ("zq " * 20_000, rows[-1][1])]
    models = [context_mixing.train_mixing_model(spark.createDataFrame(
        table, "text string, owner long")) for table in (rows, rare)]
    start = context_mixing.MixingModel(models[0].code, models[0].votes)
    assert np.abs(models[0].weights - start.weights).max() > 1e-3
    assert np.abs(models[0].weights - models[1].weights).max() > 1e-3
    assert np.abs(models[0].log_p - start.log_p).max() > 1e-3


def test_bytes_are_counted_in_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["some text " * 200] * 8000)], ["text"])
    tracemalloc.start()
    counted = next(context_mixing.count_bytes([batch])).column("total")[0].as_py()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(counted, np.int64).sum() == 16_000_000
    assert peak < 16_000_000
