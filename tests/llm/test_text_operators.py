"""The text operators against brute force, round trips and held-out accuracy, on small rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lossweave.llm import (
    context_mixing,
    decontamination,
    exact_copies,
    language,
    ngram_join,
    packing,
    page_text,
    passages,
    secrets,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = "doc_id long, text string, lang string, source string, node string, key long"


def lower(text):
    return (text or "").encode().lower().decode()


@pytest.fixture(scope="module")
def corpus():
    """Invented texts with exact and near copies, nulls, empty texts and one long text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 80, 200]))) for _ in range(60)]
    for number in range(20):
        near = texts[number].split()
        near[len(near) // 2] = "changed"
        texts += [" ".join(near), texts[number].replace(" ", "\n"), texts[0] + " " * number]
    texts += [None, None, "", " \t", "one", "ONE", "4 2", "É é", "x" * 3000]
    texts.append(" ".join(rng.choices(words, k=30_000)))
    return list(enumerate(texts, 1))


def frame(spark, rows):
    """Documents with extra columns whose names operators also use inside."""
    return spark.createDataFrame(
        [(doc, text, "en", "web" if doc % 3 else None, "n", 1) for doc, text in rows], KINDS)


def test_ngram_join_matches_all_pairs(spark, corpus):
    sets = {}
    for doc, text in corpus:
        words = WORD.findall(lower(text))
        sets[doc] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component, links = {doc: doc for doc in sets}, Counter()
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 90 * len(sets[a] | sets[b]):
                links.update((a, b))
                old, new = sorted((component[a], component[b]))[::-1]
                component = {d: new if c == old else c for d, c in component.items()}
    found = ngram_join.link_documents(frame(spark, corpus), 3, 90).collect()
    assert sorted(map(tuple, found)) == [
        (doc, len(sets[doc]), component[doc], links[doc]) for doc in sorted(sets)]


def test_documents_without_id_still_link_others(spark):
    text = "a b c d e f g h"
    found = ngram_join.link_documents(frame(spark, [(5, text), (9, text)]).unionByName(
        frame(spark, [(1, text)]).selectExpr("cast(null as long) as doc_id", "text", "lang",
                                             "source", "node", "key"))).collect()
    assert {(row.doc_id, row.component_id, row.n_links) for row in found} == {
        (5, 5, 2), (9, 5, 2), (None, 5, 2)}


def test_exact_copies_match_sql(spark, corpus, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        with duckdb.connect() as db:
            db.sql(f"create view documents as from '{folder}/documents.parquet'")
            want = db.sql(exact_copies.EXACT_COPIES).fetchall()
        found = exact_copies.copies_in_corpus(spark, folder).collect()
        assert Counter(map(tuple, found)) == Counter(want)


def test_directory_splits_overfull_buckets(spark, corpus):
    docs = frame(spark, corpus)
    assert sorted(map(tuple, exact_copies.find_copies(docs, 4).collect())) == sorted(
        map(tuple, exact_copies.find_copies(docs).collect()))


def test_repeated_rows_leave_one(spark, corpus):
    docs = frame(spark, [(1, "a b"), (1, "a b"), (2, "ab"), (3, None), (3, None)])
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]


def test_language_of_held_out_texts(spark, small_dir):
    known = {row.doc_id: row.lang for row in spark.read.parquet(
        f"{small_dir}/documents.parquet").collect()}
    found = [row for row in language.languages_in_corpus(spark, small_dir).collect()]
    held_out = [row for row in found if row.held_out]
    assert len(found) == len(known) and held_out
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in found)
    assert np.mean([row.lang_pred == known[row.doc_id] for row in held_out]) > 0.98


def test_mixed_text_gets_spans(spark):
    latin, greek = "the cat sat on the mat and slept", "η γάτα κοιμάται στο χαλί όλη μέρα"
    docs = spark.createDataFrame([(1, latin, "en"), (2, greek, "el")],
                                 "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    texts = frame(spark, [(1, f"{latin} {greek}"), (2, None), (3, "42 !?"), (4, "")])
    found = {row.doc_id: row for row in language.identify_languages(texts, model).collect()}
    assert [tuple(span) for span in found[1].spans] == [
        (0, len(latin), "en"), (len(latin) + 1, len(latin) + 1 + len(greek), "el")]
    assert {found[doc].lang_pred for doc in (2, 3, 4)} == {"und"}
    unlearned = language.learn_languages(docs.limit(0))
    assert language.identify_languages(texts, unlearned).first().lang_pred == "und"


def test_unlabelled_documents_with_letters_are_kept(spark):
    docs = frame(spark, [(1, "the cat sat"), (2, "η γάτα"), (3, None), (4, "42 !?"), (5, "")])
    raw = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {row.doc_id for row in language.keep_identified(raw).collect()} == {1, 2}


def test_documents_in_several_languages_are_kept(spark):
    texts = {"en": "the cat sat on the mat and slept", "el": "η γάτα κοιμάται στο χαλί όλη μέρα",
             "ru": "кошка спит на ковре весь день", "ka": "კატა მთელი დღე ხალიჩაზე წევს"}
    # The last text is made up for the test, of letters in no language's order.
    rows = [*((f"{text} " * 500, lang) for lang, text in texts.items()), (" ".join(texts.values()), None),
            ("zxqj vkzx qqzj wxvk ξψζχ ψψξζ χζξψ щъфэ ъъщф эщъф ჟჭძჯ ჭჭჟძ", None)]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)],
                                 "doc_id long, text string, lang string")
    assert {row.doc_id for row in language.keep_identified(docs).collect()} == {0, 1, 2, 3, 4}


def test_packing_is_a_round_trip(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*corpus, (900, "It's Σ3.14, ΟΔΟΣ! <|endoftext|> <|ENDOFTEXT|> don't")]
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(frame(spark, rows), path, {"web": 3, "": 1},
                                      sequence=256, window_sequences=4).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, list(np.frombuffer(row.ids, "<u4"))))
    for doc, text in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [i for _, ids in sorted(pieces[doc]) for i in ids] == want
    for number, parts in sequences.items():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [start for start, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 256 or number == max(sequences)


def test_windows_hold_the_target_mixture():
    mixture = packing.Mixture({"a": 9000, "b": 3000}, {"a": 1, "b": 1}, 1000)
    taken = np.array([mixture.taken(k) for k in range(13)])
    assert np.abs(np.diff(taken, axis=0)[:6] - 500).max() <= 1
    assert taken[-1].tolist() == [9000, 3000]


def test_leaks_are_found_and_clean_texts_left(spark, corpus):
    rng = random.Random(8)
    words = ["".join(rng.choices("ijklmnop", k=6)) for _ in range(3000)]
    items = [(n, " ".join(rng.choices(words, k=30))) for n in range(40)]
    clean = [(n, " ".join(rng.choices(words, k=200))) for n in range(1000, 1200)]
    leaks = []
    for n, text in items:
        told = text.split()
        told[3], told[17] = told[17], "reworded"
        leaks.append((2000 + n, f"{clean[n][1]} {' '.join(told)} {clean[n + 1][1]}"))
    found = decontamination.find_leaks(
        frame(spark, [*clean, *leaks, (1, None), (2, "")]),
        spark.createDataFrame([*items, (99, None)], "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(2000 + n, n) for n, _ in items}


@pytest.mark.parametrize("size", [5, 8, 12, 16, 24, 60])
def test_short_and_long_items_are_found_word_for_word(spark, size):
    rng = random.Random(size)
    words = ["".join(rng.choices("ijklmnop", k=6)) for _ in range(3000)]
    items = [(n, " ".join(rng.choices(words, k=size))) for n in range(40)]
    clean = [" ".join(rng.choices(words, k=200)) for _ in range(80)]
    docs = [(n, f"{clean[n]} {text} {clean[n + 40]}") for n, text in items]
    found = decontamination.find_leaks(
        frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(n, n) for n, _ in items}


def test_repeated_passages_are_found(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(4000)]
    texts = [(n, " ".join(rng.choices(words, k=300))) for n in range(100)]
    shared = rng.choices(words, k=60)
    edited = [*shared[:30], "edited", *shared[31:]]
    texts += [(n, f"{texts[n][1]} {' '.join(edited if n % 2 else shared)} end")
              for n in range(40, 60)]
    texts = [(n + 100 if at >= 100 else n, text) for at, (n, text) in enumerate(texts)]
    found = passages.repeated_passages(frame(spark, [*texts, (500, None), (501, "a")])).collect()
    whole = {(row.doc_id, row.match_id) for row in found if row.similarity == 1}
    assert {(n, n - 100) for n in range(140, 160)} <= whole
    assert {row.doc_id for row in found} == set(range(140, 160))


def test_archives_are_a_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, None), (3, "http://b/ c", "<p>é</p>"),
             (4, "http://c/", ""), (5, "http://d/", "x" * 200_000)]
    path = warc.write_archives(spark.createDataFrame(
        pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    found = {row.page_id: row for row in warc.read_archives(spark, path).collect()}
    for page, _, html in pages:
        payload, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.problem) == (len(payload), None)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == (None if row.record_type == "revisit" else payload)
    assert {n: row.refers_to for n, row in found.items() if row.refers_to} == {3: 1, 4: 2}


def test_damaged_archives_are_reported():
    data = warc.record(7, "http://a/", b"text", None, False, "2020-01-01T00:00:00Z")
    assert warc.parse_record(data)["problem"] is None
    # Deliberately corrupted for the test.
    assert warc.parse_record(data.replace(b"text", b"tent"))["problem"]
    assert warc.parse_record(data[:-6])["problem"]
    with pytest.raises(ValueError):
        list(warc.frames_of(memoryview(b"\x28\xb5\x2f\xfd broken")))


def test_scores_match_counts_and_beat_uniform_bytes(spark, corpus):
    docs = frame(spark, corpus)
    tokens = {doc: [*WORD.findall(lower(text)), None] for doc, text in corpus}
    counts = Counter(token for doc in tokens if doc % 5 for token in tokens[doc])
    total, kinds = sum(counts.values()), len(counts)
    for row in context_mixing.score_texts(docs, docs.where("doc_id % 5 != 0")).collect():
        own = tokens[row.doc_id]
        assert row.n_tokens == len(own) and row.train_tokens == total
        assert row.n_known == sum(counts[token] > 0 for token in own)
        assert row.base_score == pytest.approx(sum(
            np.log10((counts[token] + 0.1) / (total + 0.1 * (kinds + 1))) for token in own))
        assert row.bits_per_byte is None or row.n_tokens < 50 or row.bits_per_byte < 4
    assert context_mixing.score_texts(docs, docs.limit(0)).count() == len(corpus)


def test_secrets_match_a_scan_with_python(spark):
    # All credentials here are made up for the test.
    rng = random.Random(1)
    keys = ["".join(rng.choices(secrets.BASE64[:62], k=40)) for _ in range(20)]
    texts = ['é password: "abc123" token=x1', "AKIA" + "A1" * 9, "0123456789abcdef" * 2, "", None,
             "secret=token:abcdefgh PASSWD = 'long.value'", "wordswithoutanyspacebetweenthem",
             *(f"see {key} there" for key in keys)]
    found = {row.doc_id: row for row in secrets.find_secrets(
        frame(spark, enumerate(texts))).collect()}
    for doc, text in enumerate(texts):
        want = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGNMENT, text or "")
                if len(m[2]) >= 6]
        want += [(m.start(), kind, m.end()) for kind, pattern in (
            (1, secrets.ACCESS_KEY), (2, secrets.HEXADECIMAL))
            for m in re.finditer(pattern, text or "")]
        assert [tuple(span)[:3] for span in found[doc].known] == want
    assert all([span.found for span in found[7 + n].random] == [key]
               for n, key in enumerate(keys))
    assert not found[6].random


def test_random_keys_of_each_alphabet_and_length_look_random(spark):
    # All keys here are made up for the test.
    rng = random.Random(3)
    small, capitals, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    kinds = {"upper hex": digits + "ABCDEF", "small 32": small + "234567",
             "capital 32": capitals + "234567", "small 36": small + digits,
             "capital 36": capitals + digits, "62": small + capitals + digits,
             "64": small + capitals + digits + "+/"}
    keys = [(kind, size, "".join(rng.choices(letters, k=size)))
            for kind, letters in kinds.items() for size in (20, 32, 64, 128) for _ in range(10)]
    tested = secrets.test_strings(spark.createDataFrame(
        keys, "kind string, length int, found string")).collect()
    possible = Counter((row.kind, row.length) for row in tested if row.p_value < 1)
    assert min(possible[key[:2]] for key in keys) >= 9
    assert all(row.p_value < 0.001 for row in tested if row.length >= 64)


def test_page_text_keeps_the_article_only(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body>"
            "<nav><a>Menu</a></nav><div class='ad'>Buy</div>{}<footer>Foot</footer></body></html>")
    articles = ["<article><header><h1>A &amp; B</h1></header><p>One\n two<br><p>Three"
                "<div class='comments'><p>Me!</p></div></article>",
                "<article><p>Shared</p></article>", "<article><p>Shared</p></article>",
                "<div><p>Plain &lt;text&gt;</p></div>"]
    rows = [(n, "http://h/x", page.format(text)) for n, text in enumerate(articles)]
    rows += [(8, None, None), (9, "no url", "")]
    found = page_text.extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {
        0: "A & B\nOne two\nThree", 1: "Shared", 2: "Shared", 3: "Plain <text>", 8: "", 9: ""}


def test_pipeline_stages_keep_the_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        done = stage(spark, docs, odd_dir)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert done.columns == docs.columns
            assert stage(spark, docs.limit(0), odd_dir).count() == 0
    assert done.count()


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [(1, "a")]).limit(0)
    pages = spark.createDataFrame([(1, "u", "h")], "page_id long, url string, html string").limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for result in (ngram_join.link_documents(docs), exact_copies.find_copies(docs),
                   packing.pack_documents(docs, path), decontamination.find_leaks(docs, items),
                   decontamination.find_leaks(docs, items.limit(0)),
                   passages.repeated_passages(docs), secrets.find_secrets(docs),
                   context_mixing.score_texts(docs, docs), page_text.extract_text(pages)):
        assert result.count() == 0
