"""Correction batches that replace whole employee-days of cards.

A correction row names an (employee_id, business_date) and carries one
replacement card; rows without start and end are tombstones that clear the
day.  For each corrected day the latest batch wins (by submitted_at, then the
larger batch_id).  Everything is set-based: the winner per day is an
aggregate, and the merge is a join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakwatch.operators.sessions import KEYS

CARD_COLUMNS = ["source", "source_id", "employee_id", "business_date", "start_date", "end_date"]


def _named(corrections: DataFrame) -> DataFrame:
    return corrections.where(F.col("employee_id").isNotNull())


def apply_card_corrections(distinct_cards: DataFrame, corrections: DataFrame) -> DataFrame:
    """Cards after merging the correction batches (latest batch per day wins).

    Cards that name their ``source`` keep it; all others come from ``card``.
    """
    named = _named(corrections)
    version = F.struct(F.col("submitted_at"), F.col("batch_id"))
    winners = named.groupBy(*KEYS).agg(F.max(version).alias("_win"))
    replacement = (
        named.join(winners, KEYS)
        .where((version == F.col("_win")) & F.col("start_date").isNotNull())
        .select(
            F.lit("correction").alias("source"),
            F.col("correction_id").alias("source_id"),
            *KEYS,
            "start_date",
            "end_date",
        )
    )
    kept = distinct_cards.join(winners.select(*KEYS), KEYS, "left_anti").select(
        (F.col("source") if "source" in distinct_cards.columns else F.lit("card")).alias("source"),
        F.col("id").alias("source_id"),
        *KEYS,
        "start_date",
        "end_date",
    )
    return kept.unionByName(replacement)


def delete_date_range(cards: DataFrame, lo: date, hi: date) -> DataFrame:
    """Cards whose business date is NULL or outside [lo, hi] (a reversed range deletes nothing)."""
    inside = F.col("business_date").between(F.lit(lo), F.lit(hi))
    return cards.where(~F.coalesce(inside, F.lit(False)))
