"""Per-card session arithmetic: breaks, own hours and hours worked earlier in the day.

Cards are grouped by (employee_id, business_date), NULL keys forming their own
groups, and ordered by start (NULL first) then id.  For each card:

- ``break_minutes``: minutes from its end to the next card's start (NULL for
  the day's last card; negative when cards overlap);
- ``session_hours``: its own minutes / 60, truncated to six decimals;
- ``prior_hours``: the sum of ``session_hours`` of all earlier cards of the day
  (NULL for the first card, or when every earlier value is NULL).

Hours are carried internally as exact micro-hours (``_session_micro``,
``_prior_micro``, ``_total_micro``) so the rule tests compare integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakwatch.functions.timecalc import (
    epoch_minute,
    micro_hours_to_decimal,
    minutes_to_micro_hours,
)
from breakwatch.operators.ordered import DEFAULT_HOT_ROWS, ordered_group_scan

KEYS = ["employee_id", "business_date"]

# Chunk value for cards without a start; they sort first in every group.
_NO_START_CHUNK = -(2**62)


def profile_cards(
    cards: DataFrame,
    *,
    tie_break: Sequence[str] = ("id",),
    distinct_on: str | None = "id",
    with_next: bool = False,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    group_source: DataFrame | None = None,
) -> DataFrame:
    """Add the session columns to cards (``employee_id`` already normalised).

    ``tie_break`` orders cards with equal starts and must end in a unique
    column; ``distinct_on`` collapses re-delivered copies of a card.  Cards made
    by joins or grouping should name the table that they come from as ``group_source``.
    """
    c = (
        cards.withColumn("_start_min", epoch_minute(F.col("start_date")))
        .withColumn("_end_min", epoch_minute(F.col("end_date")))
        .withColumn(
            "_session_micro", minutes_to_micro_hours(F.col("_end_min") - F.col("_start_min"))
        )
    )
    lead = {"_next_start_min": "_start_min"}
    if with_next:
        lead.update({"_next_start": "start_date", "_next_card": tie_break[-1]})
    scanned = ordered_group_scan(
        c,
        KEYS,
        ["start_date", *tie_break],
        lead=lead,
        running={"_prior_micro": ("sum", "_session_micro")},
        distinct_on=distinct_on,
        chunk=F.coalesce(F.col("_start_min"), F.lit(_NO_START_CHUNK)),
        hot_rows=hot_rows,
        group_source=cards if group_source is None else group_source,
    )
    return scanned.withColumn(
        "_break_minutes", F.col("_next_start_min") - F.col("_end_min")
    ).withColumn(
        "_total_micro", F.coalesce(F.col("_prior_micro"), F.lit(0)) + F.col("_session_micro")
    )


def present_profile(profiled: DataFrame, card_id: str = "id") -> DataFrame:
    """The public per-card profile columns."""
    return profiled.select(
        "employee_id",
        "business_date",
        F.col(card_id).alias("card_id"),
        F.col("start_date").alias("session_start"),
        F.col("end_date").alias("session_end"),
        F.col("_break_minutes").alias("break_minutes"),
        micro_hours_to_decimal(F.col("_session_micro")).alias("session_hours"),
        micro_hours_to_decimal(F.col("_prior_micro")).alias("prior_hours"),
    )


def session_profile(cards: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per card with its following break, own hours and prior hours."""
    return present_profile(profile_cards(cards, hot_rows=hot_rows))


def break_list(cards: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every break between consecutive cards of an employee-day, with its length in minutes."""
    p = profile_cards(cards, with_next=True, hot_rows=hot_rows)
    return p.where(F.col("_next_card").isNotNull()).select(
        "employee_id",
        "business_date",
        F.col("id").alias("card_id"),
        F.col("_next_card").alias("next_card_id"),
        F.col("end_date").alias("break_start"),
        F.col("_next_start").alias("break_end"),
        F.col("_break_minutes").alias("break_minutes"),
    )


def daily_hours(cards: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Worked hours, card counts, first start and last end per employee-day.

    The copies of a card are collapsed by the ordered pass, and the
    aggregate then runs on the partitioning that pass already produced.
    """
    return day_totals(profile_cards(cards, hot_rows=hot_rows))


def day_totals(profiled: DataFrame) -> DataFrame:
    """Per employee-day totals of profiled cards."""
    return profiled.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("cards"),
        F.count(F.when(F.col("start_date").isNotNull() & F.col("end_date").isNull(), 1)).alias(
            "open_cards"
        ),
        micro_hours_to_decimal(F.sum("_session_micro")).alias("worked_hours"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
    )
