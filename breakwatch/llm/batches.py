"""Helpers shared by operators that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.sources.tables import table_path

# Characters held in working arrays at a time; a longer text is a slice of its own.
SLICE_CHARS = 2_000_000


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A corpus table as it is stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def slices(texts: Iterable[Sized], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts (or arrays) with at most ``limit`` characters (or entries) together."""
    start, held, end = 0, 0, 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > limit:
            yield start, i
            start, held = i, 0
        held += len(text)
        end = i + 1
    if start < end:
        yield start, end
