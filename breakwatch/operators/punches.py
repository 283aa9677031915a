"""Clock punches: points in time that open a work slot or a break slot.

Punches are grouped by (employee_id, business_date), NULL ids forming their
own group, and ordered by punch time then punch id.  Re-sent copies of a
punch_id are collapsed inside the ordered pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakwatch.functions.timecalc import at_hour, epoch_micros, epoch_minute
from breakwatch.operators.ordered import DEFAULT_HOT_ROWS, ordered_group_scan
from breakwatch.operators.sessions import KEYS
from breakwatch.schemas import CLOSING_HOUR

_ORDER = ["punch_ts", "punch_id"]
PUNCH_COLUMNS = ["punch_id", "employee_id", "business_date", "punch_ts", "is_break", "recorded_at"]


def _scan(punches: DataFrame, hot_rows: int | None, **kwargs) -> DataFrame:
    return ordered_group_scan(
        punches,
        KEYS,
        _ORDER,
        distinct_on="punch_id",
        chunk=F.coalesce(epoch_minute(F.col("punch_ts")), F.lit(-(2**62))),
        hot_rows=hot_rows,
        **kwargs,
    )


def punches_to_slots(punches: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each punch opens a slot ending at the next punch of its day; the last slot stays open."""
    scanned = _scan(punches, hot_rows, lead={"_next_ts": "punch_ts"})
    return scanned.select(
        F.col("punch_id").alias("slot_id"),
        *KEYS,
        F.col("punch_ts").alias("slot_start"),
        F.col("_next_ts").alias("slot_end"),
        "is_break",
    )


def close_slots(slots: DataFrame, hour: int = CLOSING_HOUR) -> DataFrame:
    """Keep work slots and close any whose end is missing or not after its start."""
    work = slots.where(F.col("is_break") == 0)
    needs = F.col("slot_end").isNull() | (F.col("slot_end") <= F.col("slot_start"))
    return work.select(
        F.col("slot_id").alias("card_id"),
        *KEYS,
        F.col("slot_start").alias("start_date"),
        F.when(needs, at_hour(F.col("business_date"), hour)).otherwise(F.col("slot_end")).alias("end_date"),
    )


def punches_to_cards(punches: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Closed work cards from raw punches (double taps are not merged)."""
    return close_slots(punches_to_slots(punches, hot_rows=hot_rows))


def dedupe_punches(
    punches: DataFrame, *, tap_seconds: int = 60, hot_rows: int | None = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Drop re-sent copies and double taps (same kind as the previous punch, at most 60 s later)."""
    p = punches.withColumn("_us", epoch_micros(F.col("punch_ts")))
    scanned = _scan(p, hot_rows, lag={"_prev_us": "_us", "_prev_kind": "is_break", "_prev_id": "punch_id"})
    tap = (
        F.col("_prev_id").isNotNull()
        & F.col("_prev_kind").eqNullSafe(F.col("is_break"))
        & ((F.col("_us") - F.col("_prev_us")) <= F.lit(tap_seconds * 1_000_000))
    )
    return scanned.where(~F.coalesce(tap, F.lit(False))).select(*PUNCH_COLUMNS)


def infer_punch_kinds(punches: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Kind implied by position: the opening punch opens work, then breaks and work alternate."""
    scanned = _scan(punches, hot_rows, position="_pos")
    inferred = F.when(F.col("_pos") % 2 == 0, F.lit(1)).otherwise(F.lit(0))
    return scanned.select(
        "punch_id",
        *KEYS,
        inferred.cast("int").alias("inferred_is_break"),
        "is_break",
        (F.col("is_break") == inferred).alias("agrees"),
    )


def punch_day_summary(distinct_punches: DataFrame) -> DataFrame:
    """Per employee-day: punches by kind, first and last punch, and whether the day clocked out."""
    kind = F.col("is_break")
    last_kind = F.max_by(kind, F.struct(F.col("punch_ts"), F.col("punch_id")))
    return distinct_punches.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("punches"),
        F.count(F.when(kind == 0, 1)).alias("work_punches"),
        F.count(F.when(kind == 1, 1)).alias("break_punches"),
        F.count(F.when(kind.isNull(), 1)).alias("unknown_punches"),
        F.min("punch_ts").alias("first_punch"),
        F.max("punch_ts").alias("last_punch"),
        (last_kind == 1).alias("clocked_out"),
    )
