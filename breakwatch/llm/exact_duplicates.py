"""Exact duplicate documents by counting quotient filters and byte verification.

Every partition folds the 64-bit fingerprints of its texts into a counting
quotient filter: the upper bits (quotient) name a bucket, the lower bits
(remainder) are stored in sorted order inside it, each with its count.  Buckets are
shuffled by quotient range, and filters of one range merge without loss by
merging their sorted remainders and adding counts.  Fingerprints counted once are
settled: their texts are unique.  Only rows whose fingerprint was counted more
often go on to verification, which groups them by their whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, text_or_empty
from breakwatch.sources.sinks import use_shared_checkpoints

# Quotient bits that name the range in which filters are merged.
RANGE_BITS = 12
# Fingerprints held by one filter before it is handed on.
FILTER_FINGERPRINTS = 1_000_000

_FILTER = "range int, remainders binary, counts binary"


def _filters(fingerprints: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """One quotient filter cut into its ranges; fingerprints come sorted and distinct."""
    ranges = (fingerprints >> np.uint64(64 - RANGE_BITS)).astype(np.int32)
    own, starts = np.unique(ranges, return_index=True)
    cuts = [*starts.tolist(), len(fingerprints)]
    return pd.DataFrame(
        {
            "range": own,
            "remainders": [fingerprints[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
            "counts": [counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
        }
    )


def merge_filters(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge filters laid end to end: equal remainders become one whose count is their sum."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    starts = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]]) if len(remainders) else np.zeros(0, int)
    return remainders[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
        if sum(map(len, held)) >= FILTER_FINGERPRINTS:
            yield _filters(*np.unique(np.concatenate(held), return_counts=True))
            held = []
    if held:
        yield _filters(*np.unique(np.concatenate(held), return_counts=True))


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    remainders = np.frombuffer(b"".join(group["remainders"]), np.uint64)
    counts = np.frombuffer(b"".join(group["counts"]), np.int64)
    merged, total = merge_filters(remainders, counts)
    return pd.DataFrame({"fingerprint": merged[total > 1].view(np.int64)})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of ``fingerprint`` (long) that occur in more than one row, each once."""
    filters = fingerprints.mapInPandas(_build, _FILTER)
    return filters.groupBy("range").applyInPandas(_merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical, byte for byte.

    Returns one row for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``keep_id`` (largest doc_id of the group), ``group_size``
    (rows), ``kept`` and ``text_sha256``.

    A null text counts as empty.  A row without doc_id belongs to its text's
    group but stays only if no row of the group has one.  Rows that repeat
    the kept doc_id with the same text are all marked as kept.
    """
    use_shared_checkpoints(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    marked = texts.withColumn("fingerprint", F.xxhash64("text"))
    repeated = repeated_fingerprints(marked.select("fingerprint")).checkpoint()
    # Equal texts meet in one group here, and only they: the whole text is the key.
    groups = (
        marked.join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            F.coalesce(F.col("doc_id").eqNullSafe(F.col("keep_id")) | F.col("group_size").isNull(), F.lit(True)).alias("kept"),
            "text_sha256",
        )
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return exact_duplicates(read_corpus(spark, tables_dir))
