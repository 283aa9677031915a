"""When an employee-day's worked time reaches the hours at which breaks are due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakwatch.functions.timecalc import epoch_micros, epoch_minute
from breakwatch.operators.ordered import DEFAULT_HOT_ROWS, ordered_group_scan
from breakwatch.operators.rules import DEFAULT_BROADCAST_LIMIT, pair_with_rules
from breakwatch.operators.sessions import KEYS

# Microseconds in a millionth of an hour, the unit of the rules.
_MICROS = 3_600


def worked_stretches(sessions: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """What each session adds to the time that its employee-day's earlier ones cover.

    ``sessions`` has the employee-day, ``card_id``, ``start_date`` and ``end_date``; those without positive length are
    left out.  ``_from`` is where the added time begins, ``_before`` and ``_after`` are the microseconds worked up to its
    two ends.
    """
    timed = sessions.where("end_date > start_date").select(
        *KEYS, "card_id", "start_date", epoch_micros(F.col("start_date")).alias("_start"), epoch_micros(F.col("end_date")).alias("_end")
    )
    scan = {"keys": KEYS, "order": ["start_date", "card_id"], "chunk": epoch_minute(F.col("start_date")), "hot_rows": hot_rows, "group_source": sessions}
    reached = ordered_group_scan(timed, running={"_covered_to": ("max", "_end")}, **scan)
    begin = F.greatest("_start", "_covered_to")
    added = reached.withColumn("_added", F.greatest(F.col("_end") - begin, F.lit(0))).withColumn("_begin", begin)
    summed = ordered_group_scan(added, running={"_before": ("sum", "_added")}, **scan)
    return summed.select(
        *KEYS,
        _later("start_date", F.col("_begin") - F.col("_start")).alias("_from"),
        F.col("_before").isNull().alias("_first"),
        F.coalesce("_before", F.lit(0)).alias("_before"),
        (F.coalesce("_before", F.lit(0)) + F.col("_added")).alias("_after"),
    )


def _later(moment: str, micros: Column) -> Column:
    seconds = (micros.cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.col(moment) + F.make_dt_interval(secs=seconds)


def break_due_times(
    sessions: DataFrame, rules: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Per employee-day and rule whose hours are reached: when a break becomes due, and by when it must begin.

    Time covered by several sessions counts once, and breaks do not reset it.  Hours of zero or less are reached
    when the first session starts.  ``break_by`` is NULL where its hours are unknown or not reached.
    """
    after = F.col("break_required_after")

    def moment(is_deadline: bool, hours: Column) -> Column:
        return F.struct(
            F.struct(F.col("id").alias("rule_id"), F.lit(is_deadline).alias("is_deadline")).alias("id"),
            F.greatest(hours, F.lit(0)).cast("decimal(12,2)").alias("break_required_after"),
            F.lit(None).cast("int").alias("min_break_minutes"),
            F.lit(None).cast("decimal(12,2)").alias("take_break_within"),
            hours.isNotNull().alias("known"),
        )

    moments = rules.select(F.inline(F.array(moment(False, after), moment(True, after + F.col("take_break_within"))))).where("known")
    # Whole millionths of an hour are enough to find candidates; the condition is exact.
    stretches = worked_stretches(sessions, hot_rows=hot_rows)
    for edge in ("before", "after"):
        name = {"before": "_prior_micro", "after": "_total_micro"}[edge]
        stretches = stretches.withColumn(name, F.expr(f"_{edge} div {_MICROS}"))
    wanted = F.col("_after_micro") * _MICROS
    reached = (wanted <= F.col("_after")) & ((wanted > F.col("_before")) | (F.col("_first") & (wanted == 0)))
    at = _later("_from", wanted - F.col("_before"))
    return (
        pair_with_rules(stretches, moments, reached, broadcast_limit=broadcast_limit)
        .groupBy(*KEYS, F.col("rule_id.rule_id").alias("rule_id"))
        .agg(
            F.max(F.when(~F.col("rule_id.is_deadline"), at)).alias("due_at"),
            F.max(F.when(F.col("rule_id.is_deadline"), at)).alias("break_by"),
        )
        .where("due_at IS NOT NULL")
    )
