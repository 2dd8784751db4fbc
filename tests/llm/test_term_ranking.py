"""Lexical ranking against scores computed one document and query at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lossweave.llm import term_ranking
from lossweave.llm.term_ranking import count_terms, rank_documents, ranked_corpus, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text):
    return Counter(TERM.findall((text or "").encode().lower().decode()))


def plain(docs, items, top=10):
    """Ranks and scores in Python's own integers."""
    texts = [(doc, counted(text)) for doc, text in docs]
    holding = Counter(term for _, found in texts for term in found)
    documents = sum(bool(found) for _, found in texts)
    all_terms = sum(found.total() for _, found in texts)
    ranked = []
    for item, text in items:
        scores = []
        for doc, found in texts:
            score = 0
            for term, times in counted(text).items():
                if tf := found[term]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                    length = 25 + 75 * found.total() * documents // all_terms
                    score += times * weight * (10**9 * tf // (1000 * tf + 8 * length))
            if score > 0:
                scores.append((-score, doc))
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies with equal scores, nulls, no terms, other scripts, a long one."""
    rng = random.Random(8)
    words = ["claim", "Loss", "straße", "日本", "a1", "x"] + [f"w{k}" for k in range(60)]
    docs = [" ".join(rng.choices(words, k=rng.choice([2, 15, 60]))) for _ in range(150)]
    docs += [docs[3]] * 30 + [None, "", "...", "claim-LOSS_a1", "\x00w1\x7fw2", "w3 " * 400_000]
    return words, [(k * 3 % 1000, text) for k, text in enumerate(docs)]


@pytest.mark.parametrize("block_terms", [1 << 15, 40])
def test_ranks_equal_plain_scores(spark, texts, monkeypatch, block_terms):
    monkeypatch.setattr(term_ranking, "BLOCK_TERMS", block_terms)
    words, docs = texts
    rng = random.Random(1)
    shared = words[:9]
    items = [(f"q{k}", " ".join(shared[:k % 10] + rng.choices(words, k=k % 7) + ["w1"] * (k % 3)))
             for k in range(25)] + [("none", None), ("unknown", "zzz"), ("long", " ".join(words * 3))]
    found = rank_documents(
        spark.createDataFrame([(d, t, 1, "r") for d, t in docs],
                              "doc_id long, text string, item long, rank string").repartition(6),
        spark.createDataFrame([(i, t, 2) for i, t in items], "item_id string, text string, doc_id int"))
    assert sorted(tuple(row) for row in found.collect()) == plain(docs, items)


def test_empty_tables_give_no_ranks(spark):
    some = spark.createDataFrame([(1, "claim")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(some.limit(0), items).count() == 0
    assert rank_documents(some, items.limit(0)).count() == 0


def test_shared_sets_are_added_up_once():
    queries = [Counter({0: 1, 1: 2, 2: 1}), Counter({0: 1, 1: 1, 2: 1, 3: 1}), Counter({3: 2}),
               Counter({0: 3, 1: 2, 2: 1, 4: 1})]
    sums = share_sums(queries, 5)
    assert len(sums.members) < sum(query.total() for query in queries)
    by_term = np.random.default_rng(0).integers(0, 99, (5, 7))
    expected = [sum(times * by_term[term] for term, times in query.items()) for query in queries]
    assert (sums.scores(by_term) == expected).all()


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "Ab1 ,é日 x" * 50
    whole = count_terms(text)
    monkeypatch.setattr(term_ranking, "PIECE_BYTES", 7)
    assert count_terms(text) == whole == Counter({k.encode(): n for k, n in counted(text).items()})


def test_corpus_job_ranks_the_benchmark(spark, odd_dir):
    rows = {name: [tuple(row) for row in spark.read.parquet(f"{odd_dir}/{name}.parquet").select(key, "text")
                   .collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))}
    assert sorted(tuple(row) for row in ranked_corpus(spark, odd_dir).collect()) == plain(
        rows["documents"], rows["benchmark"])
