"""The trie of turns that conversations share from their start, built in shards.

Conversations are sorted by their turns, so that each shard of the sorted table
holds one stretch of the trie.  A shard's nodes are written as balanced
parentheses in preorder.  Minima of the excess over ever larger blocks find the
parenthesis that closes a node, and with it the node's subtree; ranks of ``()``
pairs count its leaves, and running sums over the preorder give what the
subtree saves.  Only nodes on the path where one shard ends and the next begins
occur in both; their shares are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakwatch.sources.sinks import use_shared_checkpoints

# Bytes that stand for one turn in a conversation's path.
_TURN_BYTES = 16
# Turns that one shard has in memory at a time; a larger partition makes several shards.
SHARD_TURNS = 1_000_000

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)
_SHARE = f"{_NODE}, node_key binary, parent_key binary, ends string, shard long, part long"
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class BlockMinima:
    """Minima of an array over blocks of 1, 2, 4, ... neighbours."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) > 1:
            if len(values) % 2:
                values = np.append(values, values[-1])
                self.levels[-1] = values
            values = np.minimum(values[::2], values[1::2])
            self.levels.append(values)

    def next_below(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on whose value is below ``bound``; there must be one."""
        at, found = start.copy(), np.full(len(start), -1)
        for level, minima in enumerate(self.levels):
            # A left block is covered by the block above it.
            tried = np.flatnonzero((found < 0) & ((at % 2 == 1) | (len(minima) == 1)))
            hit = tried[minima[at[tried]] < bound[tried]]
            found[hit] = level
            climbing = found < 0
            at[climbing] = (at[climbing] + 1) // 2
        for level in range(len(self.levels) - 1, 0, -1):
            down = np.flatnonzero(found >= level)
            left = at[down] * 2
            at[down] = np.where(self.levels[level - 1][left] < bound[down], left, left + 1)
        return at

    def lowest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The smallest value from ``start`` to before ``stop``, which must lie after it."""
        out = self.levels[0][start]
        start, stop = start.copy(), stop.copy()
        for minima in self.levels:
            left = np.flatnonzero((start < stop) & (start % 2 == 1))
            out[left] = np.minimum(out[left], minima[start[left]])
            start[left] += 1
            right = np.flatnonzero((start < stop) & (stop % 2 == 1))
            stop[right] -= 1
            out[right] = np.minimum(out[right], minima[stop[right]])
            start //= 2
            stop //= 2
        return out


class BalancedParentheses:
    """A tree in preorder; ``opens`` tells for each parenthesis whether it opens a node."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self._minima = BlockMinima(self.excess)
        # Leaves up to each parenthesis: a leaf opens and closes at once.
        self.leaf_rank = np.cumsum(np.append(opens[:-1] & ~opens[1:], False))

    def find_close(self, at: np.ndarray) -> np.ndarray:
        return self._minima.next_below(at + 1, self.excess[at])


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from their start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a[:n], np.uint8) != np.frombuffer(b[:n], np.uint8))
    return int(differ[0] if len(differ) else n) // _TURN_BYTES


def _common_with_previous(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per conversation, the turns that it shares with the one before it."""
    common = np.append(0, np.minimum(lengths[1:], lengths[:-1]))
    row = np.repeat(np.arange(len(lengths)), common)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    differ = (turns[starts[row] + turn] != turns[starts[row - 1] + turn]).any(axis=1)
    np.minimum.at(common, row[differ], turn[differ])
    return common


def _keys(path: bytes, depth: int) -> list[bytes]:
    """What identifies the nodes of a path from the root down to ``depth``, whatever shard they are in."""
    digest, keys = sha256(), []
    for turn in range(depth + 1):
        keys.append(digest.digest())
        digest.update(path[turn * _TURN_BYTES : (turn + 1) * _TURN_BYTES])
    return keys


def shard_nodes(paths: list[bytes], words: np.ndarray, ids: np.ndarray, before: int, after: int) -> pd.DataFrame:
    """The trie nodes of conversations sorted by path and id.

    ``words`` has the words of all their turns, laid end to end.  ``before`` and ``after`` tell how many turns the first
    path shares with the shard before, and the last one with the shard after; -1 without one.  Numbers of nodes with a
    ``node_key`` are this shard's share, and add up over shards.
    """
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // _TURN_BYTES
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    common = _common_with_previous(turns, starts, lengths)
    fresh = lengths - common
    row = np.repeat(np.arange(len(paths)), fresh)
    nodes = len(row) + 1
    number = np.arange(nodes)
    first = np.cumsum(fresh) - fresh + 1
    depth = np.append(0, common[row] + 1 + number[1:] - first[row])
    weight = np.append(0, words[starts[row] + depth[1:] - 1])
    end = np.maximum.accumulate(np.where(fresh > 0, first + fresh - 1, 0))

    closed = np.cumsum(np.append(0, lengths[:-1] - common[1:]))  # before each conversation's own nodes
    opened_at = number + np.append(0, closed[row])
    opens = np.zeros(2 * nodes, bool)
    opens[opened_at] = True
    tree = BalancedParentheses(opens)
    closed_at = tree.find_close(opened_at)
    stop = number + (closed_at - opened_at + 1) // 2  # first node after the subtree

    from_row, to_row = np.searchsorted(end, number), np.searchsorted(end, stop)
    members = to_row - from_row
    smallest = BlockMinima(ids).lowest(from_row, to_row)
    leaves = tree.leaf_rank[closed_at] - tree.leaf_rank[opened_at] + (closed_at == opened_at + 1)
    if after == lengths[-1]:  # the last leaf goes on, or occurs again, in the next shard
        leaves -= stop == nodes
    is_new = number > before
    by_depth = np.sort(depth * nodes + number)
    parent = by_depth[np.searchsorted(by_depth, (depth[1:] - 1) * nodes + number[1:]) - 1] % nodes
    children = np.bincount(parent[is_new[1:]], minlength=nodes)
    saved = np.append(0, np.cumsum(members * weight - np.where(is_new, weight, 0)))

    keys = np.full(nodes, None, object)
    if before >= 0:
        keys[: before + 1] = _keys(paths[0], before)
    if after >= 0:
        keys[np.flatnonzero(stop == nodes)[: after + 1]] = _keys(paths[-1], after)
    ends = np.full(nodes, "", object)
    ending, begin = np.unique(end, return_index=True)
    for node, own in zip(ending.tolist(), np.split(ids, begin[1:])):
        ends[node] = ",".join(map(str, own.tolist()))
    is_shared = np.fromiter((key is not None for key in keys), bool, nodes)
    parents = pd.array(np.append(0, smallest[parent]), "Int64")
    parents[0] = pd.NA
    return pd.DataFrame(
        {
            "conv_id": smallest,
            "depth": depth,
            "parent_conv_id": parents,
            "n_convs": members,
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved[stop] - saved[number],
            "ends_sha256": [None if held else sha256(e.encode()).hexdigest() for held, e in zip(is_shared, ends)],
            "node_key": keys,
            "parent_key": np.append(None, keys[parent]),
            "ends": np.where(is_shared, ends, None),
        }
    )


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``path``, a digest of each turn laid end to end, and ``words``, their words.

    Rows without ``conv_id`` belong to no conversation and are left out.  Texts stay where they are read: the shuffle carries digests and counts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _TURN_BYTES)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.struct(F.col("turn"), digest.alias("digest"), words.alias("words"))
    paths = (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))
    )
    if conversations is None:
        return paths
    known = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    return known.join(paths, "conv_id", "full").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("words", F.array().cast("array<int>")).alias("words")
    )


def _neighbours(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """Per shard, the turns that its first and last path share with its neighbours: two numbers for each partition."""
    in_order = Window.orderBy("shard")
    bounds = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))

    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(a, b)])

    compare = F.pandas_udf(common, "int")
    both = bounds.withColumn("previous", F.lag("last").over(in_order)).withColumn("next", F.lead("first").over(in_order))
    rows = both.select("shard", compare("previous", "first"), compare("last", "next")).collect()
    return {shard: (before, after) for shard, before, after in rows}


def _encode_shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    neighbours = _neighbours(paths)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        turns = part = 0
        before = shard = None

        def nodes(after: int) -> pd.DataFrame:
            rows = pd.concat(held)
            found = shard_nodes(rows["path"].tolist(), np.concatenate(rows["words"].tolist()), rows["conv_id"].to_numpy(), before, after)
            return found.assign(shard=shard, part=part)

        for batch in filter(len, batches):
            if not held:
                shard = int(batch["shard"].iloc[0])
                before = neighbours[shard][0]
            elif turns > shard_turns:
                common = shared_turns(held[-1]["path"].iloc[-1], batch["path"].iloc[0])
                yield nodes(common)
                held, turns, part, before = [], 0, part + 1, common
            held.append(batch)
            turns += int(batch["words"].map(len).sum()) + len(batch)
        if held:
            yield nodes(neighbours[shard][1])

    return paths.mapInPandas(encode, _SHARE)


def _merge_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the shares of each node, which arrive in the order of their shards."""
    node, digest, some = None, None, False

    def finished() -> dict:
        return node | {"ends_sha256": digest.hexdigest()}

    for batch in batches:
        done = []
        for share in batch.to_dict("records"):
            if node is None or node["node_key"] != share["node_key"]:
                if node is not None:
                    done.append(finished())
                node, digest, some = share, sha256(), False
            else:
                node |= {name: node[name] + share[name] for name in _SUMS}
                node["conv_id"] = min(node["conv_id"], share["conv_id"])
            if share["ends"]:
                digest.update(("," * some + share["ends"]).encode())
                some = True
        yield pd.DataFrame(done, columns=batch.columns)
    if node is not None:
        yield pd.DataFrame([finished()])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without turns on.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, null first, and equal ones by a digest.
    A null role or text is empty.  ``conversations`` may name further ``conv_id`` that have no turns; they end
    at the root.  A row gives the smallest conversation that begins so, its parent's, the numbers of conversations, children
    and leaves below, the words saved if every shared turn is processed once, and a digest of the conversations
    that end there.  No conversations give no rows.  A task holds the digests of one conversation at least (24 bytes a turn), never
    its texts.
    """
    use_shared_checkpoints(turns.sparkSession)
    order = ["path", "conv_id"]
    paths = (
        conversation_paths(turns, conversations)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("shard", F.spark_partition_id())
        .checkpoint()
    )
    shares = _encode_shards(paths, shard_turns).checkpoint()
    merged = (
        shares.where("node_key IS NOT NULL")
        .repartition("node_key")
        .sortWithinPartitions("node_key", "shard", "part")
        .mapInPandas(_merge_shares, _SHARE)
        .checkpoint()
    )
    columns = shares.columns[: shares.columns.index("node_key")]
    whole = shares.where("node_key IS NULL")
    upper = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = whole.where("parent_key IS NOT NULL").unionByName(merged).drop("parent_conv_id").join(upper, "parent_key", "left")
    return whole.where("parent_key IS NULL").select(columns).unionByName(
        below.withColumnRenamed("_parent", "parent_conv_id").select(columns)
    )
