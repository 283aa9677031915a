"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds, for each position, the hash of everything
before it: a polynomial in a fixed base over the code points, modulo two primes.  The
difference of two entries, brought to a common power, is the hash of the span
between them, so any two spans compare in constant time, and the longest common
extension of two positions is found by binary search.

A text's fingerprint is the hash of the whole text followed by the smallest
mixed hashes among all its short spans.  Those samples agree as far as the
texts share spans, wherever these stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, text_or_empty
from breakwatch.sources.sinks import use_shared_checkpoints

_PRIMES = np.array([[2_147_483_647], [2_147_483_629]], np.uint64)
_BASES = (911_382_323, 972_663_749)
SPAN = 8
# Texts below this length also enter their spans of two code points.
SHORT_TEXT = 32
SAMPLES = 48


class _Powers:
    """Powers of both bases and of their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones((2, 1), np.uint64)

    def until(self, n: int) -> None:
        while self.up.shape[1] <= n:
            size = self.up.shape[1]
            for name, sign in (("up", 1), ("down", -1)):
                known = getattr(self, name)
                step = np.array([[pow(b, sign * size, int(p[0]))] for b, p in zip(_BASES, _PRIMES)], np.uint64)
                setattr(self, name, np.concatenate([known, known * step % _PRIMES], axis=1))


_powers = _Powers()


class PrefixHashes:
    """The prefix array of one text."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        _powers.until(self.length)
        terms = codes * _powers.up[:, : self.length] % _PRIMES
        # Sums of terms below 2**31 fit 64 bits for any text that fits a row.
        self.sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum(terms, axis=1) % _PRIMES], axis=1)

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The hash of ``text[start:end]``; equal spans have equal hashes, wherever they stand."""
        value = (self.sums[:, end] + _PRIMES[:, 0] - self.sums[:, start]) * _powers.down[:, start] % _PRIMES[:, 0]
        return int(value[0]), int(value[1])

    def spans(self, size: int) -> np.ndarray:
        """Mixed 64-bit hashes of all spans of ``size`` code points."""
        count = self.length - size + 1
        if count < 1:
            return np.zeros(0, np.uint64)
        values = (self.sums[:, size:] + _PRIMES - self.sums[:, :count]) * _powers.down[:, :count] % _PRIMES
        mixed = (values[0] << np.uint64(31) | values[1]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0xD6E8FEB86659FD93)


def longest_common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many code points agree from position ``i`` of one text and ``j`` of the other on."""
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def _smallest(values: np.ndarray, wanted: int) -> np.ndarray:
    """The smallest distinct values, in order."""
    if len(values) > 8 * wanted:
        low = np.unique(np.partition(values, 4 * wanted)[: 4 * wanted])
        if len(low) >= wanted:
            return low[:wanted]
    return np.unique(values)[:wanted]


def fingerprint_of(hashes: PrefixHashes) -> str:
    """The length and hash of the whole text, then its samples, all in hexadecimal."""
    spans = hashes.spans(SPAN)
    if hashes.length < SHORT_TEXT:
        spans = np.concatenate([spans, hashes.spans(2)])
    samples = (_smallest(spans, SAMPLES) >> np.uint64(32)).astype(">u4").tobytes().hex()
    first, second = hashes.span(0, hashes.length)
    return f"{hashes.length:x}-{first:08x}{second:08x}-{samples}"


def likeness_of(a: str, b: str) -> float:
    """The share (0 to 1) of their spans that two texts have in common, judged by their fingerprints.

    Twice the common spans over the spans of both, as estimated from the samples; 1 for equal texts.
    """
    if a == b:
        return 1.0
    x, y = (f.rsplit("-", 1)[1] for f in (a, b))
    x, y = ({s[i : i + 8] for i in range(0, len(s), 8)} for s in (x, y))
    if not x or not y:
        return 0.0
    # Above the largest sample of a full fingerprint, the other text's samples have no counterpart.
    full = max(len(x), len(y)) == SAMPLES
    lowest = sorted(x | y)[:SAMPLES] if full else x | y
    share = sum(s in x and s in y for s in lowest) / len(lowest)
    return 2 * share / (1 + share)


def fingerprint(column: Column) -> Column:
    """The fingerprint of each whole text."""

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(PrefixHashes(t)) for t in texts], dtype=object)

    return F.pandas_udf(measure, "string").asNondeterministic()(column)


def likeness(a: Column, b: Column) -> Column:
    """The likeness of two fingerprints."""

    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([likeness_of(x, y) for x, y in zip(left, right)], dtype=float)

    return F.pandas_udf(compare, "double")(a, b)


def with_next_row(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add values of the next row by descending ``doc_id``; the last row takes those of the first.

    ``columns`` maps new names to columns.  Rows with the same doc_id follow in the order of their text;
    rows without one come last.  Ids are cut into ranges of about equal size that are sorted apart, and each
    range gets a copy of the row that follows it, so no task orders the whole table.
    """
    spark = docs.sparkSession
    use_shared_checkpoints(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbers = docs.select(F.col("doc_id").cast("double").alias("_id"))
    cuts = numbers.approxQuantile("_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    split = Bucketizer(
        splits=[-np.inf, *sorted({*cuts, 0.0}), np.inf], inputCol="_id", outputCol="_range", handleInvalid="keep"
    )
    ranged = split.transform(docs.withColumn("_id", F.col("doc_id").cast("double"))).drop("_id")
    # Descending: the highest range comes first; rows without an id have a range of their own at the end.
    ranged = ranged.withColumn(
        "_range", F.when(F.col("doc_id").isNull(), F.lit(1)).otherwise(-F.col("_range")).cast("int")
    )
    # One row for each range.
    firsts = sorted(ranged.groupBy("_range").agg(F.max("doc_id")).collect())
    guests = [(own[1], before[0]) for before, own in zip([firsts[-1], *firsts[:-1]], firsts)] if firsts else []
    guest = spark.createDataFrame(guests, "_first long, _guest int")
    seats = F.array(
        F.struct(F.col("_range").alias("range"), F.lit(0).alias("visits")),
        F.struct(F.col("_guest").alias("range"), F.lit(1).alias("visits")),
    )
    seated = (
        ranged.join(F.broadcast(guest), F.col("doc_id").eqNullSafe(F.col("_first")), "left")
        .withColumn("_seat", F.explode(seats))
        .where("_seat.range IS NOT NULL")
    )
    in_order = Window.partitionBy("_seat.range").orderBy("_seat.visits", F.col("doc_id").desc_nulls_last(), "text")
    following = [F.lead(c).over(in_order).alias(new) for new, c in columns.items()]
    return seated.select("*", *following).where("_seat.visits = 0").select(*docs.columns, *columns)


def edited_text(text: str = "text", following: str = "next_text") -> Column:
    """The text whose second half gives way to the beginning of another one."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are."""
    docs = read_corpus(spark, tables_dir).select("doc_id", text_or_empty().alias("text"))
    marked = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    paired = with_next_row(marked, {"next_text": "text", "next_fingerprint": "fingerprint"})
    return (
        paired.select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            "fingerprint",
            "next_fingerprint",
            edited_text().alias("edited"),
        )
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )
