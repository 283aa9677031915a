"""Break-rule compliance: violation counts per card, per employee-day and per rule."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakwatch.functions.timecalc import micro_hours_to_decimal
from breakwatch.operators.rules import (
    DEFAULT_BROADCAST_LIMIT,
    count_per_group,
    crossed,
    late,
    pair_with_rules,
    prepare_rules,
    rules_fit_broadcast,
    short,
    violated,
)
from breakwatch.operators.sessions import KEYS


def daily_violations(
    profiled: DataFrame,
    rules: DataFrame,
    *,
    count_first_session: bool = False,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Unsatisfied rules per employee-day, zero-count days included.

    ``count_first_session`` lets a day's first card violate too, treating its
    missing prior hours as zero.
    """
    return count_per_group(
        profiled,
        rules,
        KEYS,
        count_first_session=count_first_session,
        broadcast_limit=broadcast_limit,
    )


def dated_daily_violations(
    profiled: DataFrame, versions: DataFrame, *, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Unsatisfied rules per employee-day, each card judged by the version of every rule in force on its business date.

    ``versions`` has the columns of the rule table and ``in_force_from``; a version holds until the next one of its
    ``id`` begins.  On a day without a version, NULL included, no rule applies.  The cards are shuffled once, as without versions.
    """
    until = F.lead("in_force_from").over(Window.partitionBy("id").orderBy("in_force_from"))
    rules = versions.withColumn("id", F.struct("id", "in_force_from", until.alias("until")))
    day, until = F.col("business_date"), F.col("rule_id.until")
    in_force = (day >= F.col("rule_id.in_force_from")) & (until.isNull() | (day < until))
    return count_per_group(profiled, rules, KEYS, broadcast_limit=broadcast_limit, applies=in_force)


def violation_report(daily: DataFrame) -> DataFrame:
    """Employee-days with at least one violation, ordered by employee then date (NULLs first)."""
    return daily.where(F.col("violations") > 0).orderBy(
        F.col("employee_id").asc_nulls_first(), F.col("business_date").asc_nulls_first()
    )


def session_violation_counts(
    profiled: DataFrame, rules: DataFrame, *, card_id: str = "id", broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Violated rules per card, 0 when none."""
    counts = count_per_group(
        profiled, rules, [*KEYS, card_id], broadcast_limit=broadcast_limit
    )
    return counts.select(*KEYS, F.col(card_id).alias("card_id"), "violations")


def session_rule_matches(
    profiled: DataFrame, rules: DataFrame, *, card_id: str = "id", broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Every violating (card, rule) pair, with which part of the rule failed."""
    pairs = pair_with_rules(profiled, rules, violated(), broadcast_limit=broadcast_limit)
    return pairs.select(
        *KEYS,
        F.col(card_id).alias("card_id"),
        "rule_id",
        micro_hours_to_decimal(F.col("_total_micro")).alias("total_hours"),
        F.coalesce(late(), F.lit(False)).alias("late"),
        F.coalesce(short(), F.lit(False)).alias("short"),
    )


def session_rule_checks(
    profiled: DataFrame, rules: DataFrame, *, card_id: str = "id", broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Every (card, rule) pair whose threshold the card crosses, with the test outcomes."""
    pairs = pair_with_rules(profiled, rules, crossed(), broadcast_limit=broadcast_limit)
    return pairs.select(
        *KEYS,
        F.col(card_id).alias("card_id"),
        "rule_id",
        late().alias("late"),
        short().alias("short"),
        (late() | short()).alias("violated"),
    )


def violation_reasons_by_day(
    profiled: DataFrame, rules: DataFrame, *, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Per employee-day, violations split into late-only, short-only and both; zero days kept."""
    is_late = F.coalesce(late(), F.lit(False))
    is_short = F.coalesce(short(), F.lit(False))
    hit = violated() & F.col("rule_id").isNotNull()
    aggs = [
        F.count(F.when(hit & is_late & ~is_short, 1)).cast("int").alias("late_only"),
        F.count(F.when(hit & is_short & ~is_late, 1)).cast("int").alias("short_only"),
        F.count(F.when(hit & is_late & is_short, 1)).cast("int").alias("both"),
    ]
    if rules_fit_broadcast(rules, broadcast_limit):
        joined = profiled.join(F.broadcast(prepare_rules(rules)), violated(), "left")
        out = joined.groupBy(*KEYS).agg(*aggs)
    else:
        pairs = pair_with_rules(profiled, rules, violated(), broadcast_limit=broadcast_limit)
        counts = pairs.groupBy(*KEYS).agg(*aggs)
        groups = profiled.select(*KEYS).distinct()
        cond = [groups[k].eqNullSafe(counts[k]) for k in KEYS]
        out = groups.join(counts, cond, "left").select(
            *[groups[k] for k in KEYS],
            *[F.coalesce(counts[c], F.lit(0)).alias(c) for c in ("late_only", "short_only", "both")],
        )
    return out.withColumn(
        "violations", (F.col("late_only") + F.col("short_only") + F.col("both")).cast("int")
    )


def violations_by_rule(
    profiled: DataFrame, rules: DataFrame, *, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Per rule: violating pairs, split by late and short, and employee-days affected."""
    matches = session_rule_matches(profiled, rules, broadcast_limit=broadcast_limit)
    per_rule = matches.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count(F.when(F.col("late"), 1)).alias("late_count"),
        F.count(F.when(F.col("short"), 1)).alias("short_count"),
        F.count(F.when(F.col("late") & F.col("short"), 1)).alias("both_count"),
        F.count_distinct(F.struct(*KEYS)).alias("employee_days"),
    )
    all_rules = rules.select(F.col("id").alias("rule_id"))
    return all_rules.join(per_rule, "rule_id", "left").select(
        "rule_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("violations", "late_count", "short_count", "both_count", "employee_days")
        ],
    )


def compare_first_session_modes(
    profiled: DataFrame, rules: DataFrame, *, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Employee-days whose count rises when a day's first card may also violate.

    Both counts come from one join: every pair violating by the default
    definition also violates when the first card counts, so the join keeps the
    wider set and the aggregate counts both.
    """
    wide = violated(count_first_session=True)
    narrow = F.coalesce(violated(count_first_session=False), F.lit(False))
    aggs = [
        F.count(F.when(F.col("rule_id").isNotNull() & narrow, 1)).cast("int").alias("default_violations"),
        F.count(F.col("rule_id")).cast("int").alias("first_session_violations"),
    ]
    if rules_fit_broadcast(rules, broadcast_limit):
        counts = profiled.join(F.broadcast(prepare_rules(rules)), wide, "left").groupBy(*KEYS).agg(*aggs)
    else:
        pairs = pair_with_rules(
            profiled, rules, wide, count_first_session=True, broadcast_limit=broadcast_limit
        )
        counts = pairs.groupBy(*KEYS).agg(*aggs)
    return counts.where(
        F.col("default_violations") != F.col("first_session_violations")
    ).select(
        *KEYS,
        "default_violations",
        "first_session_violations",
        (F.col("first_session_violations") - F.col("default_violations")).cast("int").alias("difference"),
    )


def threshold_sensitivity(
    profiled: DataFrame,
    rules: DataFrame,
    shifts_minutes: tuple[int, ...] = (-30, -15, 0, 15, 30),
    *,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Violations if every rule's threshold moved by each shift, summarised per shift.

    Each shift must be a whole number of minutes that is a multiple of 3, so
    that it is an exact number of micro-hours.  The rule table is expanded by
    the shifts (rules x shifts rows) and paired with the cards in one join;
    per-day counts for every shift come from one aggregate.
    """
    if any(s % 3 for s in shifts_minutes):
        raise ValueError("threshold shifts must be multiples of 3 minutes")
    if not rules_fit_broadcast(rules, max(broadcast_limit // max(len(shifts_minutes), 1), 1)):
        return _sensitivity_by_shift(profiled, rules, shifts_minutes, broadcast_limit)
    shifted = (
        prepare_rules(rules)
        .withColumn("_shift", F.explode(F.array(*[F.lit(s) for s in shifts_minutes])))
        # One minute is 10^6 / 60 micro-hours; for multiples of 3 minutes the
        # shift is exactly (minutes / 3) * 50000.
        .withColumn("_delta", (F.col("_shift") / F.lit(3)).cast("long") * F.lit(50_000))
        .withColumn("_after_micro", F.col("_after_micro") + F.col("_delta"))
        .withColumn("_deadline_micro", F.col("_deadline_micro") + F.col("_delta"))
    )
    joined = profiled.join(F.broadcast(shifted), violated(), "left")
    per_day = joined.groupBy(*KEYS).agg(
        *[F.count(F.when(F.col("_shift") == s, 1)).alias(f"_v{i}") for i, s in enumerate(shifts_minutes)]
    )
    stacked = per_day.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("shift_minutes"), F.col(f"_v{i}").alias("violations"))
                    for i, s in enumerate(shifts_minutes)
                ]
            )
        ).alias("r")
    )
    return stacked.groupBy(F.col("r.shift_minutes").alias("shift_minutes")).agg(
        F.count(F.lit(1)).alias("employee_days"),
        F.count(F.when(F.col("r.violations") > 0, 1)).alias("violating_days"),
        F.sum("r.violations").cast("long").alias("violations"),
    )


def _sensitivity_by_shift(
    profiled: DataFrame, rules: DataFrame, shifts_minutes: tuple[int, ...], broadcast_limit: int
) -> DataFrame:
    """The same summary for a rule table that is not broadcast: one pairing per shift."""
    parts = []
    for shift in shifts_minutes:
        # Multiples of 3 minutes are whole hundredths of an hour.
        moved = F.col("break_required_after") + F.lit(Decimal(shift // 3 * 5) / 100).cast("decimal(10,2)")
        shifted = rules.withColumn("break_required_after", moved)
        daily = count_per_group(profiled, shifted, KEYS, broadcast_limit=broadcast_limit)
        parts.append(
            daily.agg(
                F.lit(shift).alias("shift_minutes"),
                F.count(F.lit(1)).alias("employee_days"),
                F.count(F.when(F.col("violations") > 0, 1)).alias("violating_days"),
                F.sum("violations").cast("long").alias("violations"),
            )
        )
    return reduce(DataFrame.union, parts)
