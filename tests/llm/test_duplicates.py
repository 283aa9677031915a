"""Exact and near duplicates against brute-force versions over small made-up documents."""

import hashlib
import random

import pytest

from breakwatch.llm import near_duplicates as near_module
from breakwatch.llm.components import connected_components
from breakwatch.llm.exact_duplicates import exact_duplicates
from breakwatch.llm.near_duplicates import near_duplicate_links, near_duplicates, shingle_signatures

SCHEMA = "doc_id long, text string, kept string, component_id int"


def _documents(spark, texts):
    # Two more columns carry names that the results use as well.
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(60, 160))]
        for _ in range(rng.randint(1, 14)):
            copy = base[:]
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            out.append(" ".join(copy))
    out += ["", None, "  \t\n", "One two", "one  TWO", "one two three", "É a b c d", "é a b c d", "a " * 5000]
    out += [out[0]] * 3
    return list(enumerate(out))


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {i: _shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates(_documents(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    assert len(found) == len(texts)


def test_links_do_not_grow_with_the_square_of_a_group(spark):
    rng = random.Random(8)
    shared, first, second = ([f"{name}{rng.randrange(10**9)}" for _ in range(300)] for name in "sab")

    def edited(words):
        copy = words[:]
        for _ in range(3):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**9)}"
        return " ".join(copy)

    # Two families of near copies that have half of their text in common.
    texts = [edited(shared + first) for _ in range(200)] + [edited(shared + second) for _ in range(150)]
    docs = _documents(spark, enumerate(texts))
    signed = shingle_signatures(docs)
    assert near_duplicate_links(docs, signed).count() < 6 * len(texts)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(i, 0 if i < 200 else 200) for i in range(350)}


@pytest.mark.parametrize("pack_elements", [near_module.PACK_ELEMENTS, 6000])
def test_many_similar_documents_around_a_hub_need_few_links(spark, monkeypatch, pack_elements):
    monkeypatch.setattr(near_module, "PACK_ELEMENTS", pack_elements)
    rng = random.Random(3)
    # Two families, a document without differences from the hub, and some that resemble nothing; every fifth is linked already.
    apart = {i: rng.sample(range(1000 * (i % 2), 1000 * (i % 2) + 34), 30) for i in range(300)}
    apart |= {300: []} | {i: rng.sample(range(5000, 90000), 40) for i in range(301, 320)}
    component = {i: i % 2 if i % 5 == 0 and i < 300 else i for i in apart}
    rows = [(i, component[i], 1, 100, elements) for i, elements in apart.items()]
    members = spark.createDataFrame(rows, "doc_id long, component long, hub long, n_shingles long, apart array<long>")
    links = [tuple(r) for r in near_module._links_around_hubs(members, 85).collect()]
    assert all(len(set(apart[a]) ^ set(apart[b])) <= 200 * 15 / 185 for a, b in links)
    assert len(links) < 4 * len(apart)
    known = [(i, c) for i, c in component.items()]
    found = dict(map(tuple, connected_components(spark.createDataFrame(known + links, "a long, b long")).collect()))
    assert found == {i: i % 2 for i in range(300)}


def test_exact_duplicates_match_grouping(spark, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    expected = {
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in texts
    }
    assert {tuple(r) for r in exact_duplicates(_documents(spark, texts)).collect()} == expected


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = _documents(spark, [(None, "same words here"), (3, "same words here"), (3, "same words here"), (None, "alone")])
    exact = sorted((r.text_sha256[:4], r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    same, alone = (hashlib.sha256(t).hexdigest()[:4] for t in (b"same words here", b"alone"))
    assert exact == sorted([(same, 0, 3, 3, False), (same, 3, 3, 3, True), (same, 3, 3, 3, True), (alone, 0, None, 1, True)])
    near = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect() if r.doc_id)
    assert near == [(3, 3, True), (3, 3, True)]
    assert all(r.kept and r.component_id is None for r in near_duplicates(docs).collect() if r.doc_id is None)


def test_empty_tables(spark):
    assert exact_duplicates(_documents(spark, [])).count() == near_duplicates(_documents(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}}
