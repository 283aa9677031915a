"""Card-table hygiene: closing open cards, defects, copies, overlaps and id spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakwatch.functions.ids import normalize_employee
from breakwatch.functions.timecalc import at_hour, epoch_minute
from breakwatch.operators.ordered import DEFAULT_HOT_ROWS, ordered_group_scan
from breakwatch.operators.sessions import KEYS
from breakwatch.schemas import CLOSING_HOUR

CONTENT = ["employee_id", "business_date", "start_date", "end_date"]


def close_open_cards(cards: DataFrame, hour: int = CLOSING_HOUR) -> DataFrame:
    """Set the end of open or non-positive cards to ``hour``:00 on their business date.

    A card with no start is left alone; a start after closing time yields an
    inverted card, as in the source data.
    """
    needs = F.col("start_date").isNotNull() & (
        F.col("end_date").isNull() | (F.col("end_date") <= F.col("start_date"))
    )
    return cards.withColumn("closed", needs).withColumn(
        "end_date",
        F.when(F.col("closed"), at_hour(F.col("business_date"), hour)).otherwise(F.col("end_date")),
    )


def card_quality_report(cards: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per card id with a flag per defect; a flag whose test involves NULL is false."""
    scanned = ordered_group_scan(
        cards,
        KEYS,
        ["start_date", "id"],
        lag={"_prev_end": "end_date"},
        distinct_on="id",
        chunk=F.coalesce(epoch_minute(F.col("start_date")), F.lit(-(2**62))),
        hot_rows=hot_rows,
    )

    def flag(c):
        return F.coalesce(c, F.lit(False))

    start, end, day = F.col("start_date"), F.col("end_date"), F.col("business_date")
    return scanned.select(
        "id",
        flag(start.isNotNull() & end.isNull()).alias("open"),
        flag(end < start).alias("inverted"),
        flag(end == start).alias("zero_length"),
        start.isNull().alias("no_start"),
        F.col("employee_id").isNull().alias("no_employee"),
        day.isNull().alias("no_business_date"),
        flag(end.cast("date") > day).alias("past_midnight"),
        flag(start.cast("date") != day).alias("off_date"),
        flag(F.col("_prev_end") > start).alias("overlaps_previous"),
    )


def duplicate_cards(raw_cards: DataFrame) -> DataFrame:
    """Contents (employee, date, start, end) delivered in two or more raw rows.

    A plain grouped aggregate: partial aggregation before the shuffle keeps a
    content with very many copies from landing whole on one task.
    """
    content = raw_cards.withColumn("employee_id", normalize_employee(F.col("employee_id")))
    return (
        content.groupBy(*CONTENT)
        .agg(
            F.count_distinct("id").alias("ids"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("id").alias("first_id"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def dedupe_time_cards(cards: DataFrame) -> DataFrame:
    """One card per distinct content: the row with the smallest id, unchanged."""
    return cards.groupBy(*CONTENT).agg(
        F.min("id").alias("id"), F.min_by("loaded_at", "id").alias("loaded_at")
    ).select("id", "business_date", "start_date", "end_date", "employee_id", "loaded_at")


def _valid(cards: DataFrame) -> DataFrame:
    return cards.where(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") > F.col("start_date"))
    )


def overlapping_sessions(cards: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """For each valid card, how many other valid cards of its employee-day it overlaps.

    Re-delivered copies of a card give identical events, which sort next to
    each other and are collapsed inside the ordered pass.

    Counted without pairing cards: card i overlaps the cards that start
    before it ends, minus those that end no later than it starts, minus
    itself.  Both counts are running counts over one time-ordered stream of
    start and end events per employee-day (ends sort before starts at equal
    times), so the work is a sort, not a self-join.
    """
    valid = _valid(cards).select(*KEYS, "id", "start_date", "end_date")
    starts = valid.select(*KEYS, "id", F.col("start_date").alias("_t"), F.lit(1).alias("_kind"))
    ends = valid.select(*KEYS, "id", F.col("end_date").alias("_t"), F.lit(0).alias("_kind"))
    events = starts.unionByName(ends).withColumn(
        "_event", F.col("id") * F.lit(2) + F.col("_kind")
    ).withColumn(
        "_is_start", F.when(F.col("_kind") == 1, F.lit(1))
    ).withColumn("_is_end", F.when(F.col("_kind") == 0, F.lit(1)))
    scanned = ordered_group_scan(
        events,
        KEYS,
        ["_t", "_kind", "id"],
        running={"_starts_before": ("count", "_is_start"), "_ends_before": ("count", "_is_end")},
        distinct_on="_event",
        chunk=epoch_minute(F.col("_t")),
        hot_rows=hot_rows,
        group_source=cards,
    )
    # Both events of a card share its employee-day, so grouping by the day's
    # keys plus the card id reuses the scan's partitioning: no extra shuffle.
    per_card = scanned.groupBy(*KEYS, "id").agg(
        F.max(F.when(F.col("_kind") == 0, F.col("_starts_before"))).alias("_s"),
        F.max(F.when(F.col("_kind") == 1, F.col("_ends_before"))).alias("_e"),
    )
    return per_card.select(
        "id", *KEYS, (F.col("_s") - F.col("_e") - F.lit(1)).cast("long").alias("overlaps")
    )


def merge_overlapping_sessions(cards: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per employee-day, maximal blocks of time covered by valid cards (touching cards merge).

    Gaps and islands: a card opens a new block when it starts after every
    earlier card has ended (running maximum of ends); each card then belongs
    to the block opened by the latest block-opening start at or before it.
    """
    valid = _valid(cards).select(*KEYS, "id", "start_date", "end_date")
    order = ["start_date", "end_date", "id"]
    chunk = epoch_minute(F.col("start_date"))
    first = ordered_group_scan(
        valid,
        KEYS,
        order,
        running={"_max_end": ("max", "end_date")},
        distinct_on="id",
        chunk=chunk,
        hot_rows=hot_rows,
        group_source=cards,
    )
    flagged = first.withColumn(
        "_opens",
        F.when(
            F.col("_max_end").isNull() | (F.col("start_date") > F.col("_max_end")),
            F.col("start_date"),
        ),
    )
    second = ordered_group_scan(
        flagged, KEYS, order, running={"_open_before": ("max", "_opens")}, chunk=chunk, hot_rows=hot_rows, group_source=cards
    )
    blocks = second.withColumn("block_start", F.greatest(F.col("_opens"), F.col("_open_before")))
    return blocks.groupBy(*KEYS, "block_start").agg(
        F.max("end_date").alias("block_end"), F.count(F.lit(1)).alias("cards")
    )


def employee_id_variants(raw_distinct_cards: DataFrame) -> DataFrame:
    """Every raw spelling of each normalised employee id, with row counts."""
    spelled = raw_distinct_cards.select(
        normalize_employee(F.col("employee_id")).alias("employee_id"),
        F.col("employee_id").alias("raw_employee_id"),
    ).where(F.col("employee_id").isNotNull())
    counts = spelled.groupBy("employee_id", "raw_employee_id").agg(F.count(F.lit(1)).alias("cards"))
    # One row per spelling: the window only sees an employee's few spellings.
    return counts.withColumn(
        "spellings", F.count(F.lit(1)).over(Window.partitionBy("employee_id")).cast("long")
    )


def business_date_mismatch(distinct_cards: DataFrame) -> DataFrame:
    """Cards whose start falls on another calendar day than their business date."""
    offset = F.datediff(F.col("start_date").cast("date"), F.col("business_date"))
    return distinct_cards.where(
        F.col("start_date").isNotNull() & F.col("business_date").isNotNull() & (offset != 0)
    ).select("id", "employee_id", "business_date", "start_date", offset.cast("int").alias("day_offset"))


def unknown_employees(distinct_cards: DataFrame, roster: DataFrame) -> DataFrame:
    """Card employee ids absent from the roster, with their card counts and date span.

    Cards are aggregated per employee first, so the anti-join only moves one
    row per employee.
    """
    per_employee = (
        distinct_cards.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
    )
    return per_employee.join(roster, "employee_id", "left_anti")


def late_arrivals(distinct_cards: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per business date: cards, cards loaded at or after 00:00 two days later, and the longest delay."""
    day = F.col("business_date")
    late = F.col("loaded_at") >= F.date_add(day, late_after_days).cast("timestamp_ntz")
    return (
        distinct_cards.where(day.isNotNull())
        .groupBy("business_date")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count(F.when(late, 1)).alias("late_cards"),
            F.max(F.datediff(F.col("loaded_at").cast("date"), day)).cast("int").alias("max_days_late"),
        )
    )


def rule_table_check(rules: DataFrame) -> DataFrame:
    """Per rule: which values are missing, which earlier rule it repeats, and its deadline."""
    same = Window.partitionBy("min_break_minutes", "break_required_after", "take_break_within")
    first_id = F.min("id").over(same)
    return rules.select(
        "id",
        F.col("min_break_minutes").isNull().alias("missing_min_break"),
        F.col("break_required_after").isNull().alias("missing_after"),
        F.col("take_break_within").isNull().alias("missing_within"),
        F.when(first_id < F.col("id"), first_id).alias("duplicate_of"),
        (F.col("break_required_after") + F.col("take_break_within"))
        .cast("decimal(11,2)")
        .alias("deadline_hours"),
    )


def roster_day_grid(roster: DataFrame, distinct_cards: DataFrame) -> DataFrame:
    """Every roster employee on every date of the card span, with that day's card count.

    The span is two scalars from a global aggregate; each roster row expands
    it to its own dates, and card counts arrive pre-aggregated per employee-day.
    """
    lo, hi = distinct_cards.agg(F.min("business_date"), F.max("business_date")).first()
    if lo is None:
        dates = F.array().cast("array<date>")
    else:
        dates = F.sequence(F.lit(lo), F.lit(hi))
    grid = roster.select("employee_id", F.explode(dates).alias("business_date"))
    counts = (
        distinct_cards.where(F.col("employee_id").isNotNull() & F.col("business_date").isNotNull())
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("cards"))
    )
    return grid.join(counts, KEYS, "left").select(
        *KEYS, F.coalesce(F.col("cards"), F.lit(0)).cast("long").alias("cards")
    )
