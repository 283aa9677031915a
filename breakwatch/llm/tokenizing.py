"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A split pattern cuts a text into pre-tokens, and BPE works inside each of them.
Where a pre-token ends depends on the text after its start alone, so two runs of
the pattern that share one boundary share all later ones.  A long text is
therefore cut into overlapping chunks that are pre-tokenised in parallel, each from its
own start.  In the overlap of two chunks the first boundary that both have is
one that the whole text has too: there the text is cut.  Boundaries after white
space are left out, as the pattern splits a run of it by what follows.  The pieces are encoded in
parallel and laid end to end.  If an overlap has no common boundary (one very
long word, say), the rest of that text stays one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, slices, text_or_empty
from breakwatch.sources.sinks import use_shared_checkpoints

#: How byte-level BPE vocabularies of this family split a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Characters of a chunk, and those that it shares with the next one.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 2_000
# The library's own splitting runs out of stack on longer runs of white space than this.
_LONG_SPACE = regex.compile(r"\s{50000,}")
# Characters or ids whose results are handed back to Spark together.
_SLICE = 500_000


@dataclass(frozen=True)
class BytePairVocabulary:
    """A rank file's content (base64 token and rank on each line) and its split pattern."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairVocabulary:
        """Read a rank file on this machine; tasks get its content and need no file."""
        with open(path, "rb") as file:
            return cls(file.read(), pattern)

    def encoding(self) -> tiktoken.Encoding:
        return _encoding(self.ranks, self.pattern)


def _rank_table(ranks: bytes) -> Iterator[tuple[bytes, int]]:
    return ((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, ranks.splitlines()))


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    name = blake2b(ranks, digest_size=8).hexdigest()
    return tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=dict(_rank_table(ranks)), special_tokens={})


def chunk_boundaries(text: str, start: int, pattern: str, chunk: int, overlap: int) -> tuple[list[int], list[int]]:
    """Pre-token boundaries of one chunk inside the overlap at its start and at its end.

    The chunk reads ``overlap`` characters into the next one.  A boundary at its very end says nothing,
    as the pre-token may go on, and is left out.  So are those at its end that follow white space: a piece
    that ended there would have its last run of white space in one pre-token, the whole text may have two.
    """
    end = min(len(text), start + chunk + overlap)
    ends = [start, *(m.end() for m in regex.finditer(pattern, text[start:end]))]
    found = [start, *(start + e for e in ends[1:] if start + e < end)]
    return [b for b in found if b < start + overlap], [
        b for b in found if b >= start + chunk and not text[b - 1].isspace()
    ]


def cut_points(heads: list[list[int]], tails: list[list[int]], length: int) -> list[int]:
    """Where to cut a text, given its chunks' boundaries: 0, each resynchronised boundary, its length."""
    cuts = [0]
    for tail, head in zip(tails, heads[1:]):
        common = set(tail).intersection(head)
        if not common:
            break
        cuts.append(min(common))
    return [*cuts, length]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, however long its runs of white space are.

    Such a run is one pre-token, without its last character if a word follows, which may take that one.
    """
    ids: list[int] = []
    start = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[start : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


def encode_texts(texts: Column, vocabulary: BytePairVocabulary) -> Column:
    """Token ids of each text, encoded whole."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = vocabulary.encoding()
        for batch in batches:
            # Handed on in small slices: ids take more memory than the texts.
            for a, b in slices(batch, _SLICE):
                yield pd.Series([np.array(encode_text(encoding, t), np.int32) for t in batch.iloc[a:b]], dtype=object)

    return F.pandas_udf(encode, "array<int>").asNondeterministic()(texts)


def decode_ids(ids: Column, vocabulary: BytePairVocabulary) -> Column:
    """The raw bytes that token ids stand for, laid end to end."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        raw = {rank: token for token, rank in _rank_table(vocabulary.ranks)}
        for batch in batches:
            for a, b in slices(batch, _SLICE):
                yield pd.Series([b"".join(map(raw.__getitem__, own.tolist())) for own in batch.iloc[a:b]], dtype=object)

    return F.pandas_udf(decode, "binary")(ids)


def encode_documents(
    docs: DataFrame, vocabulary: BytePairVocabulary, *, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) of every whole ``text``; a null text has none.

    The ids are those of encoding each match of the split pattern on its own, without special tokens.
    A column that is already called ``token_ids`` is replaced.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("0 < overlap_chars < chunk_chars must hold")
    docs = docs.drop("token_ids")
    is_long = F.length(text_or_empty()) > chunk_chars
    short = docs.where(~is_long).withColumn("token_ids", encode_texts(text_or_empty(), vocabulary))
    return short.unionByName(_encode_long(docs.where(is_long), vocabulary, chunk_chars, overlap_chars))


def _encode_long(docs: DataFrame, vocabulary: BytePairVocabulary, chunk: int, overlap: int) -> DataFrame:
    use_shared_checkpoints(docs.sparkSession)
    numbered = docs.select(
        F.struct("*").alias("_document"), "text", F.monotonically_increasing_id().alias("_row")
    ).checkpoint()

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [chunk_boundaries(t, 0, vocabulary.pattern, chunk, overlap) for t in batch["part_text"]]
            shift = batch["start"].to_numpy()
            yield pd.DataFrame(
                {
                    "_row": batch["_row"],
                    "start": shift,
                    "head": [np.array(h) + s for (h, _), s in zip(found, shift)],
                    "tail": [np.array(t, np.int64) + s for (_, t), s in zip(found, shift)],
                }
            )

    def stitch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(
                [
                    np.array(cut_points([r["head"] for r in own], [r["tail"] for r in own], -1)[:-1], np.int64)
                    for own in batch
                ],
                dtype=object,
            )

    chunks = numbered.select(
        "_row", "text", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))).alias("start")
    ).select("_row", "start", F.substring("text", F.col("start") + 1, F.lit(chunk + overlap)).alias("part_text"))
    cuts = (
        chunks.repartition("_row", "start")
        .mapInPandas(bounds, "_row long, start long, head array<long>, tail array<long>")
        .groupBy("_row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "head", "tail"))).alias("chunks"))
        .select("_row", F.pandas_udf(stitch, "array<long>")("chunks").alias("cuts"))
    )
    pieces = (
        numbered.select("_row", "text")
        .join(cuts, "_row")
        .select("_row", "text", "cuts", F.posexplode("cuts").alias("part", "start"))
        .select(
            "_row",
            "part",
            F.substring(
                "text",
                F.col("start").cast("int") + 1,
                (F.coalesce(F.get("cuts", F.col("part") + 1), F.length("text").cast("long")) - F.col("start")).cast("int"),
            ).alias("piece"),
        )
    )
    ids = (
        pieces.repartition("_row", "part")
        .select("_row", "part", encode_texts(F.col("piece"), vocabulary).alias("ids"))
        .groupBy("_row")
        .agg(F.flatten(F.array_sort(F.collect_list(F.struct("part", "ids")))["ids"]).alias("token_ids"))
    )
    return numbered.join(ids, "_row").select("_document.*", "token_ids")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = BytePairVocabulary.read(os.path.join(folder, MULTILINGUAL_RANKS))
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
    )
