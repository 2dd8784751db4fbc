"""Packing a corpus that has more sources than queues."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

from lossweave.llm import packing


def test_sources_share_queues_and_lose_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(n, "plain words in a row " * 20, f"s{n % 50}" if n % 4 else "main") for n in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, source string")
    # The other sources have no target, so they come after the one that has.
    pieces = packing.pack_documents(docs, path, {"main": 1}, sequence=128, window_sequences=2,
                                    max_queues=8).collect()
    lengths, sizes = Counter(), {row.doc_id: row.doc_tokens for row in pieces}
    for row in pieces:
        lengths[row.doc_id] += row.length
    assert lengths == sizes and len(sizes) == 401
    places = sorted((row.sequence_id * 128 + row.offset, row.length) for row in pieces)
    assert all(at + n == after for (at, n), (after, _) in zip(places, places[1:], strict=False))
    main = sum(size for doc, size in sizes.items() if doc % 4 == 0 and doc < 400)
    first = sum(row.length for row in pieces if row.doc_id % 4 == 0 and row.doc_id < 400
                and row.sequence_id * 128 + row.offset < main)
    assert first >= main - 256  # but for the window in which they take over


def test_words_between_any_white_space_have_the_tokens_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordEncoder(path)
    texts = ["  two  blanks\t\ttabs\r\nlines\n", "no break\x0bor\x0cfeed", "", " \n", "Again  two blanks"]
    tokenizer = packing.Tokenizer.from_file(path)
    assert [np.frombuffer(ids, words.kind).tolist() for ids in words.encode(texts)] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_TEXT] for text in texts]


def test_words_encoded_in_runs_keep_their_own_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordEncoder(path)
    plain = [f"word{n * n},it's" for n in range(600)]
    # Words that hold the mark, special tokens or a lone accent are made up for the test.
    for odd in ([], ["a\x01b"], ["\x01"], ["\x01\x01", "x"], ["<|endoftext|>"], ["́a", "\xa0", "ΟΔΟΣ"]):
        texts = [*plain, *odd]
        alone = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        found = words.encode_words(texts)
        assert [np.frombuffer(ids, words.kind).tolist() for ids in found] == alone
