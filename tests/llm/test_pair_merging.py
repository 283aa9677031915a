"""BPE by an index of pairs, compared with the tokenizers library on made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breakwatch.llm.pair_merging import (
    _SPLIT,
    VOCABULARY,
    PairMerger,
    decode_ids,
    encode_texts,
    pack_ids,
    pair_merged_documents,
    read_vocabulary,
)
from breakwatch.llm.tokenizing import SPLIT_PATTERN

ODD = [
    "", None, "aaaa aaaaaaa", "<|endoftext|><|endoftext|>x <|endoftext", " \n\n  tab\t\x1c\x00", "日本語のテキスト " * 40, "don't WON'T 2024½",
    "x" * 30_001, "two  words\r\n", " " * 300_000 + "end", "👩‍👩‍👧 é �﻿", "ab" * 5000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_ids_equal_the_library(path):
    rng = random.Random(11)
    texts = [t or "" for t in ODD]
    texts += ["".join(rng.choice("abcdeé <|>'sth\n19 ing") for _ in range(400)) for _ in range(200)]
    texts += ["".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(200)) for _ in range(50)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    found = [np.frombuffer(ids, "<i4").tolist() for ids in PairMerger.parse(read_vocabulary(path)).encode(texts)]
    assert found == expected


def test_merges_must_follow_their_parts():
    with pytest.raises(ValueError):
        PairMerger(np.zeros(256, np.int32), [(3, 2, 4), (1, 2, 3)], {}, {})


def test_columns_keep_null_and_other_columns(spark, path):
    vocabulary = read_vocabulary(path)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, token_ids string")
    encoded = docs.withColumn("ids", encode_texts(F.col("text"), vocabulary))
    rows = encoded.withColumn("back", decode_ids(F.col("ids"), vocabulary)).collect()
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in enumerate(ODD)}
    assert {r.token_ids for r in rows} == {"kept"}
    nothing = spark.createDataFrame([(None,)], "ids array<int>")
    assert nothing.select(decode_ids(F.col("ids"), vocabulary), pack_ids(F.col("ids"))).first()[:] == ("", b"")


def test_report_over_a_table_of_documents(spark, path, scratch):
    rows = [*enumerate(ODD), (3, ODD[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(path)

    def expected(number, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), back.encode())]
        return number, len(ids), *digests

    assert sorted(pair_merged_documents(spark, scratch).collect()) == sorted(expected(*r) for r in rows)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert pair_merged_documents(spark, f"{scratch}/none").collect() == []


def test_ids_are_packed_and_decoded_in_one_pass(spark, scratch):
    """Each pass keeps one Python process beside every task: one encodes, one handles the ids."""
    spark.createDataFrame([(1, "a")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    plan = pair_merged_documents(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2


def test_splits_as_the_published_pattern():
    """Random strings made up for the test, of characters on which the alternatives compete."""
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(" '’sdtmrevl1½é\n\t.-日") for _ in range(300))
        assert regex.findall(_SPLIT, text) == regex.findall(SPLIT_PATTERN, text)
