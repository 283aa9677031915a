"""The prefix trie against a plain version, on made-up chat turns."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from breakwatch.llm.prefix_trie import BalancedParentheses, BlockMinima, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path int, shard string"


def _plain(turns, others=()):
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(talks[c])) for c in {*talks, *others}}
    members, children = defaultdict(list), defaultdict(set)
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
            if depth:
                children[talk[: depth - 1]].add(talk[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * words
    ends = {n: ",".join(str(c) for c in own if talks[c] == n) for n, own in members.items()}
    return {
        (own[0], len(n), min(members[n[:-1]]) if n else None, len(own), len(children[n]), leaves[n], saved[n], sha256(ends[n].encode()).hexdigest())
        for n, own in members.items()
    }


@pytest.mark.parametrize("shard_turns", [1, 40, 1_000_000])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_nodes_equal_a_plain_version(spark, shard_turns, adaptive):
    rng = random.Random(shard_turns)
    texts = ["hello there", "", None, "a\x1cb  c\n", "no"]
    turns = []
    for conv in range(-3, 150):
        if conv % 3 == 0:  # a third of the conversations are the same
            own = [("user", "hello there"), ("assistant", "no"), ("user", "no")]
        else:
            own = [(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randrange(6))]
        turns += [(conv, turn or None, *said) for turn, said in enumerate(own)]
    turns += [(200, i, "user", "long") for i in range(300)] + [(201, i, "user", "long") for i in range(299)] + [(None, 1, "user", "x")]
    table = spark.createDataFrame([(*t, 1, "clash") for t in turns], TURNS).repartition(5)
    others = spark.createDataFrame([(5,), (900,), (901,), (None,)], "conv_id long")
    # Without adaptive execution, every partition that has rows is a shard.
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = prefix_trie(table, others, shard_turns=shard_turns).collect()
        alone = prefix_trie(table, shard_turns=shard_turns).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == _plain(turns, [5, 900, 901])
    assert set(map(tuple, alone)) == _plain(turns)


def test_no_turns_and_turnless_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    (root,) = prefix_trie(none, spark.createDataFrame([(7,), (3,), (7,)], "conv_id long")).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, sha256(b"3,7").hexdigest())


def test_block_minima_and_parentheses():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 17, 64, 100):
        values = rng.integers(0, 50, size)
        start = rng.integers(0, size, 200)
        stop = np.array([rng.integers(s + 1, size + 1) for s in start])
        minima = BlockMinima(values)
        assert minima.lowest(start, stop).tolist() == [values[a:b].min() for a, b in zip(start, stop)]
        bound = np.array([values[s:].min() + 1 for s in start])
        below = [s + int(np.argmax(values[s:] < b)) for s, b in zip(start, bound)]
        assert minima.next_below(start, bound).tolist() == below
    tree = BalancedParentheses(np.array([c == "(" for c in "(()((())()))"]))
    assert tree.find_close(np.array([0, 1, 3, 4, 5, 8])).tolist() == [11, 2, 10, 7, 6, 9]
    assert tree.leaf_rank[-1] == 3
