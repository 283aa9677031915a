"""Tokenizing, counting, fingerprints, licenses, pages, languages, quality and mixing on small made-up texts."""

import base64
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breakwatch.llm.fingerprints import PrefixHashes, fingerprint_of, likeness_of, longest_common_extension, with_next_row
from breakwatch.llm.languages import UNDETERMINED, fit_languages, ngram_presence
from breakwatch.llm.licenses import PHRASES, find_licenses
from breakwatch.llm.mixing import mix_sources
from breakwatch.llm.pages import extract_pages, main_text
from breakwatch.llm.quality import fit_quality, quality_score
from breakwatch.llm.token_counts import VOCABULARY, MergeCounter
from breakwatch.llm.tokenizing import MULTILINGUAL_RANKS, BytePairVocabulary, decode_ids, encode_documents

ODD = ["", None, "aaaa aaaaaaa", "<|endoftext|>x", " \n\n  tab\t\x1c", "日本語のテキスト " * 40, "don't WON'T 2024½", "x" * 3000, "two  words\r\n"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def odd(spark):
    return spark.createDataFrame([(i, t, -1) for i, t in enumerate(ODD)], "doc_id long, text string, token_ids int")


@pytest.mark.parametrize("chunk, overlap", [(50_000, 2_000), (40, 15)])
def test_encoding_equals_the_library_and_round_trips(odd, chunk, overlap):
    vocabulary = BytePairVocabulary.read(_file(MULTILINGUAL_RANKS))
    encoded = encode_documents(odd, vocabulary, chunk_chars=chunk, overlap_chars=overlap)
    rows = encoded.withColumn("back", decode_ids(F.col("token_ids"), vocabulary)).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert row.token_ids == vocabulary.encoding().encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_no_cut_between_white_space_and_a_word(spark):
    tokens = [bytes([b]) for b in range(256)] + [b"\n\n"]
    vocabulary = BytePairVocabulary(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    # The second chunk starts just after the double line break.
    text = "end..\n\nNext one two three"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = encode_documents(docs, vocabulary, chunk_chars=7, overlap_chars=5).first().token_ids
    assert found == vocabulary.encoding().encode_ordinary(text)


def test_token_counts_equal_the_library():
    rng = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choice("abé <|>'s\n19 ") for _ in range(200)) for _ in range(50)]
    library = Tokenizer.from_file(_file(VOCABULARY))
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert MergeCounter.read(_file(VOCABULARY)).count_texts(texts).tolist() == expected


def test_prefix_hashes_compare_spans_and_extensions():
    rng = random.Random(4)
    for _ in range(50):
        a, b = ("".join(rng.choice("ab") for _ in range(30)) for _ in range(2))
        i, j = rng.randrange(30), rng.randrange(30)
        shared = len(os.path.commonprefix([a[i:], b[j:]]))
        assert longest_common_extension(PrefixHashes(a), i, PrefixHashes(b), j) == shared


def test_likeness_orders_texts():
    rng = random.Random(6)
    text, other = ("".join(rng.choice("abcdefgh ") for _ in range(2000)) for _ in range(2))
    mine, half, its = (fingerprint_of(PrefixHashes(t)) for t in (text, text[:1000] + other[:1000], other))
    assert likeness_of(mine, mine) == 1 and 0.25 < likeness_of(mine, half) < 0.75 and likeness_of(mine, its) < 0.1
    assert likeness_of(fingerprint_of(PrefixHashes("")), mine) == 0


@pytest.mark.parametrize("ids", [[], [4], [9, 2, 7, None, 7, 30, 1]])
def test_next_row_wraps_around(spark, ids):
    docs = spark.createDataFrame([(i, f"t{k}") for k, i in enumerate(ids)], "doc_id long, text string")
    order = [t for _, t in sorted(((-(i or 0), f"t{k}") for k, i in enumerate(ids)))]
    found = {r.text: r.following for r in with_next_row(docs, {"following": "text"}).collect()}
    assert found == dict(zip(order, order[1:] + order[:1]))


def test_license_phrases_match_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["under", "the", "MIT", "License", "apache", "license,", "Version 2", "cc", "BY-NC", "K", "é"]
    texts = [" ".join(rng.choice(parts) for _ in range(300)) for _ in range(30)] + [None, "", "CC BY NC"]
    rows, spans = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {(r.doc_id, r.label, r.first_word) for r in rows.join(spans.where("exact"), "_row").collect()}
    expected = set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for phrase, label in PHRASES.items():
            own = phrase.split()
            expected |= {(i, label, k) for k in range(len(words)) if words[k : k + len(own)] == own}
    assert found == expected and len(expected) > 3


def test_license_text_with_a_few_changed_words(spark):
    text = (
        "Intro words. Permission is hereby granted, free of charge, to any person or company obtaining a copy of this software "
        "and associated documentation files to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and sell copies of the Software"
    )
    _, spans = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert [(r.label, r.first_word) for r in spans.collect()] == [("mit", 2)]


def test_templates_that_repeat_word_runs_survive_an_inserted_word(spark):
    # Made up for the test: a license text in which several word runs return.
    words = (
        "copies of the source must keep the above copyright notice this list of conditions and the following disclaimer "
        "copies in binary form must show the above copyright notice this list of conditions and the following disclaimer in "
        "the documents neither the name of the holder nor the names of its friends may be used to endorse the above product"
    ).split()
    texts = [" ".join([*words[:i], "indeed", *words[i:]]) for i in range(len(words) + 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows, spans = find_licenses(docs, phrases={"no such phrase": "none"}, notices={}, templates={" ".join(words): "own"})
    found = sorted((r.doc_id, r.label) for r in rows.join(spans, "_row").collect())
    assert found == [(i, "own") for i in range(len(texts))]


def test_short_license_notices_are_labelled(spark):
    notices = {
        "This program is licensed under the GNU General Public License, version 3.": "gpl",
        "Distributed under the BSD 3-Clause License.": "bsd",
        "Subject to the Mozilla Public License, version 2.0.": "mpl-2",
        "See LICENSE for the ISC License.": "isc",
        "The general public needs no license to read the Mozilla blog.": None,
    }
    rows, spans = find_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string"))
    found = {(r.doc_id, r.label, r.exact, r.cover) for r in rows.join(spans, "_row").collect()}
    assert found == {(i, label, False, 1.0) for i, label in enumerate(notices.values()) if label}


def test_licenses_that_differ_in_one_word_are_told_apart(spark):
    creative = "This work is licensed under a Creative Commons {} 4.0 International License"
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    texts = {
        creative.format("Attribution"): {"cc-by"},
        creative.format("Attribution-NonCommercial"): {"cc-by-nc"},
        creative.format("Attribution-ShareAlike"): {"cc-by-sa"},
        creative.format("Attribution-NoDerivatives"): {"cc-by-nd"},
        creative.format("Attribution-NonCommercial-ShareAlike"): {"cc-by-nc-sa"},
        free.format("General Public License"): {"gpl"},
        free.format("Lesser General Public License"): {"lgpl"},
        f"{creative.format('Attribution')}. Code: {free.format('General Public License')}": {"cc-by", "gpl"},
    }
    rows, spans = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {i: set() for i in range(len(texts))}
    for row in rows.join(spans, "_row").collect():
        found[row.doc_id].add(row.label)
    assert found == dict(enumerate(texts.values()))


PAGE = (
    "<html><body><header>Site</header><div class='x'>{menu}</div><main><article><header><h1>T &amp; {n}</h1></header><p>One  {n}<br>two"
    "<div class=advert>Buy</div><form>Sign<input></form></article><section id=comments><p>Nice</section></main><footer>f</footer>"
)


def test_pages_lose_template_and_side_parts(spark):
    plain = "<div><div class=x>Menu here</div><div><p>Story {n} begins</p><p>and {n} ends</p></div></div>"
    pages = [(i, f"http://one.example/{i}", plain.format(n=f"no{i}")) for i in range(8)]
    pages += [(8, None, PAGE.format(n=8, menu="m")), (9, "http://[bad", None), (10, "http://two.example/", "<div>" * 3000 + "deep")]
    found = {r.page_id: r._text for r in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {
        **{i: f"Story no{i} begins\n\nand no{i} ends" for i in range(8)}, 8: "T & 8\n\nOne 8 two", 9: "", 10: "deep",
    }
    assert main_text("") == ""


def _texts_of(spark, htmls):
    pages = [(i, f"http://one.example/{i}", html) for i, html in enumerate(htmls)]
    found = extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    return [r._text for r in sorted(found, key=lambda r: r.page_id)]


def test_repeated_articles_stay_and_rare_page_types_lose_their_template(spark):
    story = "<div class=x>Offer {n}</div><div class=y><p>{text}</p></div>"
    event = "<div class=z>Tickets at the door</div><div class=y><p>{text}</p></div>"
    # One article on most pages, under a line that changes; three pages of another type.
    texts = ["The same long story on many pages"] * 12 + [f"Story number {n} is told only here" for n in range(5)]
    events = [f"Event number {n} takes place today" for n in range(3)]
    htmls = [story.format(n=n, text=t) for n, t in enumerate(texts)] + [event.format(text=t) for t in events]
    assert _texts_of(spark, htmls) == [f"Offer {n}\n\n{t}" for n, t in enumerate(texts)] + events


@pytest.mark.parametrize("items, depth", [(3, 1), (250, 1), (3, 60)])
def test_long_and_deep_pages_follow_the_same_rule(spark, items, depth):
    item = "<div><p>Part {k} of page {n}</p><p class=x>Repeated line</p></div>"
    htmls = ["<div>" * depth + "".join(item.format(k=k, n=n) for k in range(items)) + "</div>" * depth for n in range(6)]
    assert _texts_of(spark, htmls) == ["\n\n".join(f"Part {k} of page {n}" for k in range(items)) for n in range(6)]


def test_languages_are_told_apart():
    rng = random.Random(9)
    alphabets = {"aa": "aeiou klm", "bb": "aeiou rst", "cc": "яюэы бвг"}
    draw = [(lang, "".join(rng.choice(letters) for _ in range(120))) for lang, letters in alphabets.items() for _ in range(60)]
    names, texts = np.array([d[0] for d in draw], object), [d[1] for d in draw]
    model = fit_languages(ngram_presence(texts[::2]), names[::2], landmarks=24)
    found, scores = model.predict(texts[1::2])
    assert (found == names[1::2]).mean() > 0.95 and ((scores >= 0) & (scores <= 1)).all()
    assert model.predict(["", "12 !?"])[0].tolist() == [UNDETERMINED] * 2


def test_quality_is_learned_from_labels_with_gaps(spark):
    rng = random.Random(10)
    words = ["river", "stone", "walks", "bright", "under", "seven", "often", "paper"]
    good = [" ".join(rng.choices(words, k=40)) + "." for _ in range(300)]
    bad = [t.upper().replace(" ", " $$$ ") for t in good[:150]]
    docs = spark.createDataFrame([*enumerate(good + bad), (900, None), (901, "")], "doc_id long, text string")
    marks = [(i, int(i < 300)) for i in range(450)] + [(None, 1), (3, None), (5, 0), (9999, 1)]
    model = fit_quality(docs, spark.createDataFrame(marks, "doc_id long, quality int"))
    scored = docs.select("doc_id", quality_score(model).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id < 300) for r in scored if r.doc_id < 450)
    assert all(0 <= r.s <= 1 for r in scored)
    empty = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_score(empty).alias("s")).distinct().count() == 1


def test_mix_shows_every_document_and_limits_repeats(spark):
    rows = [(i, "w " * (1 + i % 9), "big" if i < 900 else f"s{i % 3}" if i < 990 else None, "kept") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _weight string")
    mixed = mix_sources(docs, max_repeats=3)
    by_source = mixed.groupBy("source").agg(F.countDistinct("doc_id"), F.count(F.lit(1)), F.first("_weight"), F.sum(F.size(F.split(F.trim("text"), " "))))
    found = {r[0]: r[1:] for r in by_source.collect()}
    total = sum(v[3] for v in found.values())
    assert {k: v[0] for k, v in found.items()} == {"big": 900, "s0": 30, "s1": 30, "s2": 30, None: 10}
    assert all(v[1] <= 3.01 * v[0] for v in found.values()) and found["big"][1] == 900
    assert all(abs(v[3] / total - v[2]) < 0.01 for v in found.values())
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs, budget=500).select(F.sum(F.regexp_count("text", F.lit("w")))).first()[0] <= 500


@pytest.mark.parametrize(
    "html, text",
    [
        ('<body class="has-sidebar comments"><div class="with-sidebar"><p>Told here</p></div></body>', "Told here"),
        ('<div class="comments-open"><p class="share-price">Shares fell</p></div>', "Shares fell"),
        ('<p>See <a href="x">a page with a long title</a></p><ul><li><a href="y">Home</a></li></ul>', "See a page with a long title"),
        ('<p>Kept</p><div class="comment-list"><p>Me too</p></div><div id="site-sidebar"><p>More</p></div>', "Kept"),
    ],
)
def test_names_leave_out_side_parts_only(html, text):
    assert main_text(html) == text


def test_very_long_white_space_encodes_as_the_pattern_splits_it(spark):
    vocabulary = BytePairVocabulary.read(_file(MULTILINGUAL_RANKS))
    encoding = vocabulary.encoding()
    docs = spark.createDataFrame([(0, "a b." + " " * 2_000_000 + "word end"), (1, "x" + "\n" * 1_500_000)], "doc_id long, text string")
    found = {r.doc_id: r.token_ids for r in encode_documents(docs, vocabulary).collect()}
    one = encoding.encode_ordinary
    assert found[0] == one("a b.") + one(" ") * 1_999_999 + one(" word end")
    assert found[1] == one("x") + encoding._encode_single_piece("\n" * 1_500_000)
