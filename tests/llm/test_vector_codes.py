"""Vector codes against a plain search over all codebook entries."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from lossweave.llm.vector_codes import NearestEntries, compress_vectors, compressed_corpus

COLUMNS = "vec_id long, label string, embedding array<float>, code string, part long"


def plain(rows, parts, entries, rounds):
    """The same codes and codebooks with every distance computed."""
    kept = sorted((vec, label, np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int))
                  for vec, vector, label in rows
                  if vector and all(x is not None and math.isfinite(x) for x in vector))
    steps = np.stack([v for *_, v in kept]).reshape(len(kept), parts, -1)
    books = steps[:entries].transpose(1, 0, 2).copy()
    for final in range(rounds + 1):
        away = ((steps[:, :, None] - books[None]) ** 2).sum(3)
        nearest = away.argmin(2)
        for part, entry in np.ndindex(*books.shape[:2]) if final < rounds else ():
            members = steps[nearest[:, part] == entry, part]
            if len(members):
                books[part, entry] = members.sum(0) // len(members)
    return [(vec, label, bytes(code.astype(np.uint8)).hex(), int(error)) for (vec, label, _), code, error
            in zip(kept, nearest, away.min(2).sum(1), strict=True)], books


@pytest.mark.parametrize(("count", "entries"), [(400, 16), (9, 64), (1, 4)])
def test_codes_equal_a_full_search(spark, count, entries):
    rng = random.Random(count)
    rows = [(k, [rng.choice([0.0, -0.25, rng.gauss(0, 0.3)]) for _ in range(12)],
             rng.choice(["a", "b", None])) for k in range(count)]
    if count > 100:
        rows += [(k + 1000, list(rows[5][1]), "copy") for k in range(300)]
        rows += [(-1, None, "a"), (-2, [], "a"), (-3, [None] + [0.0] * 11, "b"),
                 (-4, [math.nan] * 12, "b"), (-5, [math.inf] + [0.5] * 11, None)]
    rng.shuffle(rows)
    vectors = spark.createDataFrame([(v, label, e, "x", 1) for v, e, label in rows], COLUMNS).repartition(5)
    coded, books = compress_vectors(vectors, parts=4, entries=entries)
    expected, plain_books = plain(rows, 4, entries, 2)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in coded.collect()) == [
        (vec, code, error) for vec, _, code, error in expected]
    assert (books == plain_books).all()


def test_no_usable_vector_gives_an_empty_result(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, "a", None, "x", 1)], COLUMNS))
    assert coded.count() == 0 and books.size == 0


def test_unequal_lengths_are_refused(spark):
    vectors = spark.createDataFrame([(1, "a", [0.5] * 16, "", 1), (2, "a", [0.5] * 32, "", 1)], COLUMNS)
    with pytest.raises(Exception, match="same length"):
        compress_vectors(vectors)[0].collect()


def test_cells_keep_every_entry_that_can_be_nearest():
    rng = np.random.default_rng(3)
    entries = rng.integers(-200, 200, (40, 3))
    finder = NearestEntries(entries)
    for _ in range(3):
        points = rng.integers(-300, 300, (2000, 3))
        nearest, away = finder.find(points)
        full = ((points[:, None] - entries) ** 2).sum(2)
        assert (nearest == full.argmin(1)).all() and (away == full.min(1)).all()
    assert finder.near.mean() < 0.5


def test_corpus_job_adds_up_errors_per_label(spark, odd_dir):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in
            spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    rows = [(vec, vector, -1 if label is None else label) for vec, vector, label in rows]
    expected, books = plain(rows, 16, 64, 2)
    labels = {}
    for _, label, _, error in expected:
        labels[label] = labels.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert sorted(tuple(r) for r in compressed_corpus(spark, odd_dir).collect()) == [
        (vec, code, error, labels[label], digest) for vec, label, code, error in expected]
