"""The filter audit against a plain count over every order, on made-up texts."""

import random
import re
from itertools import permutations

from breakwatch.llm.filter_audit import document_filter_audit

DOCS = "doc_id long, text string, source string, mask string, part int"


def _write(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string").write.parquet(f"{folder}/labels.parquet")


def _fails(doc, docs):
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    yield "A", len(words) < 200
    yield "B", 100 * len(set(words)) < 50 * len(words)
    yield "C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)
    yield "D", re.search(r"[#$%&*|]", text)
    yield "E", any(d[0] is not None and doc[0] is not None and d[0] < doc[0] and (d[1] or "") == text for d in docs)


def test_counts_equal_a_plain_version(spark, scratch):
    rng = random.Random(5)
    texts = ["", None, "One $ two", "w\x00x   É", "LOUD words " * 150]
    texts += [" ".join(rng.choice(["a", "B", f"w{rng.random()}", "x|y", "\t"]) for _ in range(rng.choice([20, 400]))) for _ in range(12)]
    docs = [(i, rng.choice(texts), rng.choice(["web", "", None, "books"]), "clash", 1) for i in [*range(60), 7, 7, None, None]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), None) for i in [*range(0, 60, 2), 4, 99, None]]
    _write(spark, scratch, docs, labels)

    failed = [(d, {c for c, fails in _fails(d, docs) if fails}) for d in docs]
    good = {i for i, quality, _, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, is_toxic, _ in labels if is_toxic == 1 and i is not None}
    expected = {}
    for part in {d[2] or "" for d in docs}:
        own = [(d[0], mask) for d, mask in failed if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, start=1):
                out = [i for i, mask in left if letter in mask]
                left = [(i, mask) for i, mask in left if letter not in mask]
                removed_by[letter] += len(out)
                fails = sum(letter in mask for _, mask in own)
                unique = sum(mask == {letter} for _, mask in own)
                lost = [len([i for i in out if i in known]) for known in (good, toxic)]
                expected[part, order, step] = [len(left), len(out), fails - len(out), unique, *lost]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    assert {tuple(r[:3]): list(r[3:]) for r in document_filter_audit(spark, scratch).collect()} == expected


def test_no_documents_give_no_rows(spark, scratch):
    _write(spark, scratch, [], [])
    assert document_filter_audit(spark, scratch).collect() == []
