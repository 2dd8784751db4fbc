"""Repeated passages where earlier documents hold a part of them, and edited copies."""

from __future__ import annotations

import random

from lossweave.llm import passages


def test_partial_earlier_copies_hide_no_passage(spark):
    """Every pair that shares 50 words or more is found, whatever earlier texts have of it."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    filler = lambda n: [word() for _ in range(n)]
    docs, expected = {}, {}
    for case in range(120):
        size, part = rng.choice([(50, 45), (55, 45), (60, 48)])
        shared = filler(size)
        start = rng.randint(0, size - part)
        earlier = [shared[start:start + part], shared[:part], shared[size - part:]]
        for k, words in enumerate([*earlier, shared, shared]):
            docs[k * 1000 + case] = filler(rng.randint(30, 90)) + words + filler(rng.randint(30, 90))
        expected[4000 + case] = 3000 + case
    rows = [(doc, " ".join(words), "x") for doc, words in docs.items()]
    found = passages.repeated_passages(spark.createDataFrame(
        rows, "doc_id long, text string, signature string")).collect()
    assert {r.doc_id: r.match_id for r in found if r.doc_id >= 4000} == expected
    assert {r.doc_id for r in found} == set(expected)
    for row in found:
        own, other = docs[row.doc_id], docs[row.match_id]
        size = row.end_word - row.start_word
        assert size >= 50 and own[row.start_word:row.end_word] == other[
            row.match_start:row.match_start + size]


def test_edited_copies_are_found(spark):
    """Copies just within the similarity, 60 words with two edits or 55 with one: nine in ten."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    rows = []
    for case in range(400):
        size, edits = (60, 2) if case % 2 else (55, 1)
        shared = [word() for _ in range(size)]
        copy = list(shared)
        for at in ((20, 40) if edits == 2 else (27,)):
            copy[at] = word()
        for k, words in enumerate((shared, copy)):
            rows.append((k * 1000 + case, " ".join([word() for _ in range(60)] + words
                                                   + [word() for _ in range(60)])))
    found = {r.doc_id for r in passages.repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) >= 0.9 * 400
