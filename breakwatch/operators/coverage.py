"""Stretches of time covered by cards, breaks and punched sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakwatch.functions.timecalc import epoch_micros, epoch_minute
from breakwatch.operators.ordered import DEFAULT_HOT_ROWS, ordered_group_scan
from breakwatch.operators.sessions import KEYS, profile_cards

_MINUTE = 60_000_000


def _hour_number(ts: Column) -> Column:
    minute = epoch_minute(ts)
    return ((minute - F.pmod(minute, F.lit(60))) / F.lit(60)).cast("int")


def _day_number(hour: Column) -> Column:
    return ((hour - F.pmod(hour, F.lit(24))) / F.lit(24)).cast("int")


def hourly_staffing(cards: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Distinct employees at work and on break in every clock hour that has any.

    An interval counts in each hour of which it covers some time.  Cards and the breaks after them
    come from one ordered pass.  An employee's hours of one calendar day are the bits of two numbers, so that
    one row for each day is shuffled before employees are counted.
    """
    profiled = profile_cards(cards.where(F.col("employee_id").isNotNull()), with_next=True, hot_rows=hot_rows)
    worked = F.struct(F.lit(1).alias("work"), F.lit(0).alias("rest"), F.col("start_date").alias("s"), F.col("end_date").alias("e"))
    # A break has a business date; a card without one still counts as work.
    rest_end = F.when(F.col("business_date").isNotNull(), F.col("_next_start"))
    rested = F.struct(F.lit(0).alias("work"), F.lit(1).alias("rest"), F.col("end_date").alias("s"), rest_end.alias("e"))
    spans = profiled.select("employee_id", F.inline(F.array(worked, rested))).where("e > s")
    last = _hour_number(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("e")))
    hours = spans.select("employee_id", "work", "rest", _hour_number(F.col("s")).alias("first"), last.alias("last"))
    days = hours.withColumn("day", F.explode(F.sequence(_day_number(F.col("first")), _day_number(F.col("last")))))
    from_hour = F.greatest(F.col("first") - F.col("day") * 24, F.lit(0))
    to_hour = F.least(F.col("last") - F.col("day") * 24, F.lit(23))
    covered = F.call_function("shiftleft", F.lit(1), to_hour + 1) - F.call_function("shiftleft", F.lit(1), from_hour)
    present = (
        days.select("employee_id", "day", *[(F.col(kind) * covered).alias(kind) for kind in ("work", "rest")])
        .groupBy("employee_id", "day")
        .agg(F.bit_or("work").alias("work"), F.bit_or("rest").alias("rest"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    in_hour = [F.call_function("shiftright", F.col(kind), F.col("hour")).bitwiseAND(F.lit(1)).alias(kind) for kind in ("work", "rest")]
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (
        present.select((F.col("day") * 24 + F.col("hour")).alias("hour"), *in_hour)
        .where("work + rest > 0")
        .groupBy("hour")
        .agg(F.sum("work").alias("working"), F.sum("rest").alias("on_break"))
        .select(F.timestamp_add("HOUR", F.col("hour"), epoch).alias("hour_start"), "working", "on_break")
    )


def covered_seconds(cards: DataFrame, sessions: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per employee-day, the time covered by cards, by punched sessions, and by both.

    Both inputs have the employee-day and ``start_date, end_date``; intervals without positive length
    are ignored.  Every interval opens and closes once, and running sums tell how many are open
    between two neighbouring moments, so copies and overlaps never count twice.
    """

    def moments(intervals: DataFrame, card: int, punch: int) -> DataFrame:
        ends = [
            F.struct(epoch_micros(F.col(c)).alias("at"), F.lit(card * d).alias("card"), F.lit(punch * d).alias("punch"))
            for c, d in (("start_date", 1), ("end_date", -1))
        ]
        return intervals.where("end_date > start_date").select(*KEYS, F.inline(F.array(*ends)))

    # Moments at the same instant have no time between them, so their order is free.
    scanned = ordered_group_scan(
        moments(cards, 1, 0).unionByName(moments(sessions, 0, 1)),
        KEYS,
        ["at"],
        lead={"next_at": "at"},
        running={"cards_before": ("sum", "card"), "punches_before": ("sum", "punch")},
        chunk=F.col("at") - F.pmod(F.col("at"), F.lit(_MINUTE)),
        hot_rows=hot_rows,
    )
    in_card = F.coalesce("cards_before", F.lit(0)) + F.col("card") > 0
    in_punch = F.coalesce("punches_before", F.lit(0)) + F.col("punch") > 0

    def seconds(condition: Column) -> Column:
        micros = F.sum(F.when(condition, F.col("next_at") - F.col("at")).otherwise(0))
        return (micros.cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")

    return scanned.groupBy(*KEYS).agg(
        seconds(in_card).alias("card_seconds"),
        seconds(in_punch).alias("punch_seconds"),
        seconds(in_card & in_punch).alias("shared_seconds"),
    )
