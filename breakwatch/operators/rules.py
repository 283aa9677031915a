"""Pairing cards with break rules.

A rule has no employee or date key: every rule applies to every employee-day,
so pairing is a theta join.  For a card with prior hours P and total hours
T = coalesce(P, 0) + own hours, and a rule (min break M, threshold A, window W):

- crossed:  P <= A <= T   (a NULL P fails, so a day's first card never crosses
  unless ``count_first_session`` treats a NULL P as 0);
- late:     T > A + W;
- short:    coalesce(break, M) < M   (ending the day is an adequate break);
- violated: crossed and (late or short), under three-valued logic.

The rule table is tiny by nature, so it is broadcast — but only after its row
count has been checked against ``broadcast_limit``.  Beyond that the join runs
as an equi-join on whole-hour buckets of the threshold, which Spark can shuffle
like any other join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakwatch.functions.timecalc import MICROS_PER_HOUR, hours_to_micro_hours

# Largest rule table that is broadcast to every task.
DEFAULT_BROADCAST_LIMIT = 1_000


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rule columns in micro-hours for exact integer comparisons."""
    after = hours_to_micro_hours(F.col("break_required_after"))
    within = hours_to_micro_hours(F.col("take_break_within"))
    return rules.select(
        F.col("id").alias("rule_id"),
        F.col("min_break_minutes").alias("_min_break"),
        after.alias("_after_micro"),
        (after + within).alias("_deadline_micro"),
    )


def _low(count_first_session: bool) -> Column:
    prior = F.col("_prior_micro")
    return F.coalesce(prior, F.lit(0)) if count_first_session else prior


def crossed(count_first_session: bool = False) -> Column:
    return (_low(count_first_session) <= F.col("_after_micro")) & (
        F.col("_after_micro") <= F.col("_total_micro")
    )


def late() -> Column:
    return F.col("_total_micro") > F.col("_deadline_micro")


def short() -> Column:
    return F.coalesce(F.col("_break_minutes").cast("long"), F.col("_min_break").cast("long")) < F.col(
        "_min_break"
    ).cast("long")


def violated(count_first_session: bool = False) -> Column:
    return crossed(count_first_session) & (late() | short())


def _floor_hours(micro: Column) -> Column:
    unit = F.lit(MICROS_PER_HOUR).cast("long")
    return ((micro - F.pmod(micro, unit)) / unit).cast("long")


_FITS: dict = {}


def rules_fit_broadcast(rules: DataFrame, limit: int) -> bool:
    """Whether the rule table is small enough to ship to every task.

    The answer is kept per rule-table plan and its files, so the many reports
    of one run check the table once and a grown table is checked again.
    """
    key = (rules.semanticHash(), tuple(sorted(rules.inputFiles())), limit)
    if key not in _FITS:
        if len(_FITS) > 256:
            _FITS.clear()
        _FITS[key] = rules.limit(limit + 1).count() <= limit
    return _FITS[key]


def pair_with_rules(
    profiled: DataFrame,
    rules: DataFrame,
    condition: Column,
    *,
    count_first_session: bool = False,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Inner join of profiled cards with the rules they cross and that satisfy ``condition``.

    ``condition`` must imply ``crossed(count_first_session)``.
    """
    prepared = prepare_rules(rules)
    if rules_fit_broadcast(rules, broadcast_limit):
        return profiled.join(F.broadcast(prepared), condition, "inner")
    # Range join through hour buckets: a crossing card spans the buckets from
    # floor(low) to floor(total); a rule sits in the bucket of its threshold.
    low = _low(count_first_session)
    buckets = F.when(
        low <= F.col("_total_micro"),
        F.sequence(_floor_hours(low), _floor_hours(F.col("_total_micro"))),
    )
    exploded = profiled.withColumn("_hb", F.explode(buckets))
    bucketed = prepared.withColumn("_hb", _floor_hours(F.col("_after_micro")))
    return exploded.join(bucketed, "_hb").where(condition).drop("_hb")


def count_per_group(
    profiled: DataFrame,
    rules: DataFrame,
    keys: list[str],
    *,
    count_first_session: bool = False,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    name: str = "violations",
    applies: Column | None = None,
) -> DataFrame:
    """Number of violating (card, rule) pairs per group of ``keys``; 0 for groups without any.

    ``applies`` may limit the cards that a rule is tested on; it sees the rule's id as ``rule_id``.
    """
    cond = violated(count_first_session) if applies is None else applies & violated(count_first_session)
    prepared = prepare_rules(rules)
    if rules_fit_broadcast(rules, broadcast_limit):
        # Left broadcast nested-loop join: every card survives, a card without
        # a violated rule carries a NULL rule_id, which count() skips.
        return (
            profiled.join(F.broadcast(prepared), cond, "left")
            .groupBy(*keys)
            .agg(F.count("rule_id").cast("int").alias(name))
        )
    pairs = pair_with_rules(
        profiled, rules, cond, count_first_session=count_first_session, broadcast_limit=broadcast_limit
    )
    counts = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    groups = profiled.select(*keys).distinct()
    cond_keys = [groups[k].eqNullSafe(counts[k]) for k in keys]
    return groups.join(counts, cond_keys, "left").select(
        *[groups[k] for k in keys], F.coalesce(counts["_n"], F.lit(0)).cast("int").alias(name)
    )
