"""Token counts of whole texts by rank-synchronous BPE merging in numpy.

A batch's distinct pre-tokens are held as one ragged array of symbols.  In each
step every pre-token finds the lowest-ranked pair among its neighbouring symbols, and all of
them merge their own pair at once.  Pre-tokens without a mergeable pair
leave with the number of symbols that they have then.  No token ids are made.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, slices, text_or_empty
from breakwatch.llm.tokenizing import SPLIT_PATTERN

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Counts of pre-tokens that a task remembers before it starts afresh.
_REMEMBERED = 500_000
_NO_MERGE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Bytes that print as Latin-1 stand for themselves; the others take the letters from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


@dataclass
class MergeCounter:
    """Merge ranks of a byte-level BPE vocabulary, and counts of pre-tokens seen so far."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: list[str]
    seen: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> MergeCounter:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        return cls(
            np.array([ids[letter] for letter in byte_letters()], np.int64),
            pairs[order],
            order.astype(np.int64),
            np.array([ids[a + b] for a, b in merges], np.int64),
            [t["content"] for t in content["added_tokens"]],
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], _NO_MERGE)

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token (none of them empty)."""
        raw = [t.encode() for t in pre_tokens]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        counts, own = lengths.copy(), np.arange(len(raw))
        symbols = self.byte_symbols[np.frombuffer(b"".join(raw), np.uint8)]
        rank = np.full(len(symbols), _NO_MERGE)
        rank[:-1] = self._pair_ranks(symbols[:-1], symbols[1:])
        rank[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(own):
            lowest = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
            open_ones = lowest < _NO_MERGE
            counts[own] = lengths
            if not open_ones.all():
                stay = np.repeat(open_ones, lengths)
                symbols, rank = symbols[stay], rank[stay]
                own, lengths, lowest = own[open_ones], lengths[open_ones], lowest[open_ones]
                if not len(own):
                    break
            hit = rank == np.repeat(lowest, lengths)
            # In a run of overlapping pairs (aaa), every second one merges, from the left.
            places = np.flatnonzero(hit)
            fresh = np.r_[True, np.diff(places) > 1]
            run_start = places[np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))]
            places = places[(places - run_start) % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            stay = np.ones(len(symbols), bool)
            stay[places + 1] = False
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            last[places] |= last[places + 1]
            gone = np.add.reduceat((~stay).astype(np.int64), np.cumsum(lengths) - lengths)
            symbols, rank, last = symbols[stay], rank[stay], last[stay]
            lengths = lengths - gone
            now = places - np.arange(len(places))  # where the merged symbols stand
            changed = np.unique(np.r_[now, now[now > 0] - 1])
            changed = changed[~last[changed]]
            rank[now] = _NO_MERGE
            rank[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        return counts

    def count_texts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token's string inside a text counts as that one token."""
        special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        split = regex.compile(SPLIT_PATTERN)
        out = np.zeros(len(texts), np.int64)
        for a, b in slices(texts):
            found: list[list[str]] = []
            for i in range(a, b):
                parts = special.split(texts[i]) if special else [texts[i]]
                out[i] = len(parts) - 1
                found.append(split.findall(parts[0]) if len(parts) == 1 else list(chain(*map(split.findall, parts))))
            if len(self.seen) > _REMEMBERED:
                self.seen.clear()
            new = list(set(chain.from_iterable(found)).difference(self.seen))
            if new:
                self.seen.update(zip(new, self.count(new).tolist()))
            for i, own in enumerate(found, a):
                out[i] += sum(map(self.seen.__getitem__, own))
        return out


def token_count(counter: MergeCounter, column: str = "text") -> Column:
    """The number of tokens of each whole text; a null text has none."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(counter.count_texts(texts.tolist()))

    return F.pandas_udf(count, "long").asNondeterministic()(text_or_empty(column))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counter = MergeCounter.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return (
        read_corpus(spark, tables_dir)
        .select(
            "doc_id",
            F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            token_count(counter).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
    )
