"""BPE encoding and decoding of whole texts with an index of where each mergeable pair stands.

The distinct pre-tokens of many texts are laid end to end, and every pair of
neighbouring symbols that has a rank is mapped to all of its places.  The
ranks that occur are applied in ascending order, each at all of its places
at once; a merge changes only the lists of the two pairs beside it.  Every
pre-token so meets its merges in the order in which it would alone.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, slices, text_or_empty
from breakwatch.llm.token_counts import byte_letters

VOCABULARY = "byte_bpe_50k.json"
# The matches of GPT-2's split pattern.  Words come first, as most pre-tokens are some, and no match is shortened in vain.
_SPLIT = r""" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?(?:\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"""
# Characters or ids whose results are handed back to Spark together.
_SLICE = 500_000
# Characters of pre-tokens whose ids a task remembers before it starts afresh.
_REMEMBERED_CHARS = 5_000_000
# A byte that no UTF-8 text holds; it keeps neighbouring pre-tokens apart.
_BETWEEN = b"\xff"
_END, _GONE = -1, -2
# A pair of ids as one number; ids are smaller than this, and -1 and -2 make no number that a pair has.
_PAIR = 1 << 32


def _token_bytes(parsed: dict) -> dict[int, bytes]:
    """What each id of a vocabulary file stands for."""
    raw = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    tokens = {number: bytes(raw[c] for c in token) for token, number in parsed["model"]["vocab"].items() if token not in special}
    return tokens | {number: text.encode() for text, number in special.items()}


@dataclass
class PairMerger:
    """A byte-level BPE vocabulary, and the ids of pre-tokens met so far."""

    byte_ids: np.ndarray
    merges: list[tuple[int, int, int]]
    tokens: dict[int, bytes]
    special: dict[str, int]
    ranks: dict[int, int] = field(init=False)
    known: dict[str, bytes] = field(default_factory=dict)
    known_chars: int = 0

    def __post_init__(self) -> None:
        self.ranks = {left * _PAIR + right: rank for rank, (left, right, _) in enumerate(self.merges)}
        self._pairs = np.array(sorted(self.ranks), np.int64)
        self._pair_ranks = np.array([self.ranks[pair] for pair in self._pairs.tolist()], np.int64)
        made = {merged: rank for rank, (_, _, merged) in enumerate(self.merges)}
        if any(max(made.get(left, -1), made.get(right, -1)) >= rank for rank, (left, right, _) in enumerate(self.merges)):
            raise ValueError("a merge comes before one that makes its parts")

    @classmethod
    def parse(cls, content: str) -> PairMerger:
        """Read the content of a byte-level vocabulary file."""
        parsed = json.loads(content)
        ids = parsed["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        return cls(
            np.array([ids[c] for c in byte_letters()[:-1]] + [_END], np.int64),
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs],
            _token_bytes(parsed),
            {t["content"]: t["id"] for t in parsed["added_tokens"]},
        )

    def _first_places(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """For each rank, where its pair stands among neighbouring symbols."""
        pairs = symbols[:-1] * _PAIR + symbols[1:]
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        found = np.flatnonzero(self._pairs[at] == pairs)
        ranks = self._pair_ranks[at[found]]
        order = np.argsort(ranks, kind="stable")
        ranks, starts = np.unique(ranks[order], return_index=True)
        return dict(zip(ranks.tolist(), map(np.ndarray.tolist, np.split(found[order], starts[1:]))))

    def merge(self, pre_tokens: list[str]) -> list[bytes]:
        """The ids of each pre-token (none of them empty), as little-endian 32-bit integers."""
        joined = _BETWEEN.join([*(t.encode() for t in pre_tokens), b""])
        laid_out = self.byte_ids[np.frombuffer(joined, np.uint8)]
        places = self._first_places(laid_out)
        symbols = laid_out.tolist()
        following, preceding = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        rank_of = self.ranks.get
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            left, right, merged = self.merges[rank]
            for at in sorted(places.pop(rank)):
                other = following[at]
                if symbols[at] != left or symbols[other] != right:
                    continue  # another merge has taken one of the two
                symbols[at] = merged
                symbols[other] = _GONE
                before, after = preceding[at], following[other]
                following[at] = after
                preceding[after] = at
                # Only the pairs on both sides of the merged symbol are new.
                new = rank_of(symbols[before] * _PAIR + merged)
                if new is not None:
                    known = places.get(new)
                    if known is None:
                        places[new] = [before]
                        heapq.heappush(waiting, new)
                    else:
                        known.append(before)
                new = rank_of(merged * _PAIR + symbols[after])
                if new is not None:
                    known = places.get(new)
                    if known is None:
                        places[new] = [at]
                        heapq.heappush(waiting, new)
                    else:
                        known.append(at)
        left_over = np.array(symbols, "<i4")
        left_over = left_over[left_over != _GONE]
        ends = np.flatnonzero(left_over == _END) * 4
        ids = left_over.tobytes()
        return [ids[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; the string of a special token inside a text is that token."""
        split = regex.compile(_SPLIT)
        cut = regex.compile(f"({'|'.join(map(regex.escape, self.special))})") if self.special else None
        for a, b in slices(texts):
            found = []
            for text in texts[a:b]:
                parts = cut.split(text) if cut else [text]
                if len(parts) == 1:
                    found.append(split.findall(text))
                    continue
                # Every second part is a special token's string.
                found.append([t for i, part in enumerate(parts) for t in ([part] if i % 2 else split.findall(part))])
            if self.known_chars > _REMEMBERED_CHARS or not self.known:
                self.known = {text: np.array([number], "<i4").tobytes() for text, number in self.special.items()}
                self.known_chars = 0
            new = list(set(chain.from_iterable(found)).difference(self.known))
            if new:
                self.known.update(zip(new, self.merge(new)))
                self.known_chars += sum(map(len, new))
            for own in found:
                yield b"".join(map(self.known.__getitem__, own))


@lru_cache(maxsize=2)
def _merger(vocabulary: str) -> PairMerger:
    return PairMerger.parse(vocabulary)


def read_vocabulary(path: str) -> str:
    """A vocabulary file's content, read on this machine; tasks get the content and need no file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(texts: Column, vocabulary: str) -> Column:
    """Token ids of each whole text; none for an empty or null one."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = _merger(vocabulary)
        for batch in batches:
            batch = batch.fillna("")
            for a, b in slices(batch, _SLICE):
                ids = merger.encode(batch.iloc[a:b].tolist())
                yield pd.Series([np.frombuffer(own, "<i4") for own in ids], dtype=object)

    return F.pandas_udf(encode, "array<int>").asNondeterministic()(texts)


@lru_cache(maxsize=2)
def _tokens(vocabulary: str) -> dict[int, bytes]:
    """The tokens alone: decoding needs no merges."""
    return _token_bytes(json.loads(vocabulary))


def pack_and_decode_ids(ids: Column, vocabulary: str | None) -> Column:
    """``packed``, the token ids laid end to end as little-endian unsigned 32-bit integers, and ``text``, what they stand for.

    The text includes special tokens; bytes that are no UTF-8 become U+FFFD.  Without a vocabulary it is null.  One pass over the ids makes both, as each
    further one would keep a Python process of its own beside every task.
    """

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = _tokens(vocabulary) if vocabulary else None
        for batch in batches:
            batch = batch.map(lambda own: () if own is None else own)
            for a, b in slices(batch, _SLICE):
                arrays = [np.asarray(own, "<u4") for own in batch.iloc[a:b]]
                texts = [b"".join(map(tokens.__getitem__, own.tolist())).decode("utf-8", "replace") for own in arrays] if tokens else None
                yield pd.DataFrame({"packed": [own.tobytes() for own in arrays], "text": texts})

    return F.pandas_udf(apply, "packed binary, text string").asNondeterministic()(ids)


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The text that token ids stand for."""
    return pack_and_decode_ids(ids, vocabulary)["text"]


def pack_ids(ids: Column) -> Column:
    """Token ids laid end to end."""
    return pack_and_decode_ids(ids, None)["packed"]


def pair_merged_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report digests of both."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = read_corpus(spark, tables_dir).select("doc_id", encode_texts(text_or_empty(), vocabulary).alias("token_ids"))
    decoded = encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), pack_and_decode_ids(F.col("token_ids"), vocabulary).alias("back"))
    return decoded.select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.sha2("back.packed", 256).alias("ids_sha256"),
        F.sha2("back.text", 256).alias("decoded_sha256"),
    )
