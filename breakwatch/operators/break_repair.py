"""The least extra break time that makes an employee-day comply with the break rules.

A day is its blocks of unbroken work.  Breaks may grow, and a block may be split, but blocks never merge, and a
rule looks only at the hours worked before and at the end of a stretch.  So each block can be repaired by itself, from its
place in the day's hours and the break behind it; the day's plan is the sum of these repairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakwatch.functions.timecalc import MICROS_PER_HOUR, epoch_minute
from breakwatch.operators.cards import merge_overlapping_sessions
from breakwatch.operators.ordered import DEFAULT_HOT_ROWS, ordered_group_scan
from breakwatch.operators.rules import crossed, pair_with_rules
from breakwatch.operators.sessions import KEYS
from breakwatch.sources.sinks import use_shared_checkpoints

_MINUTES = 60
_REPAIR = "added long, inside long, stops array<long>, resumes array<long>"
_SCHEDULE = "array<struct<start_date:timestamp_ntz,end_date:timestamp_ntz>>"


def repair_block(
    before: int, end: int, pause: int | None, rules: Sequence[tuple[int, int | None, int | None]]
) -> tuple[int, list[int], list[int]] | None:
    """Cheapest way to make one block comply, or None if there is none.

    The block is worked from minute ``before`` to minute ``end`` of the day's working time and followed by a break of
    ``pause`` minutes (None: the day ends).  A rule is (threshold, deadline, least break), the first two in millionths of
    an hour.  Returns the added minutes, and when work stops and resumes inside the block, in minutes after its start.

    Between two thresholds or deadlines all places for a break are alike, and two breaks there are never better than one.
    So only the minutes next to these values are tried.  For the same reason, a block may begin and end at any minute between
    the same two of them: the breaks are found once for all such blocks.
    """
    rules = tuple(rules)
    near = _near(rules)
    first, last = bisect_left(near, before), bisect_left(near, end)
    start = before if before in near[first : first + 1] or not near else near[first - 1] + 1 if first else near[0] - 1
    stop = end if end in near[last : last + 1] or not near else near[last] - 1 if last < len(near) else near[-1] + 1
    # A break that is longer than any rule asks for is as good as one of that length.
    enough = max((least or 0 for _, _, least in rules), default=0)
    found = _best_breaks(start, stop, None if pause is None else min(pause, enough), rules)
    if found is None:
        return None
    stops, resumes, shift = [], [], 0
    for place, added in found[1]:
        stops.append(place - before + shift)
        shift += added
        resumes.append(place - before + shift)
    return found[0], stops, resumes


@lru_cache(maxsize=1_000)
def _near(rules: tuple[tuple[int, int | None, int | None], ...]) -> list[int]:
    """The minutes next to the thresholds and deadlines, in order."""
    return sorted({value * _MINUTES // MICROS_PER_HOUR + d for rule in rules for value in rule[:2] if value is not None for d in (-1, 0, 1)})


@lru_cache(maxsize=100_000)
def _best_breaks(
    before: int, end: int, pause: int | None, rules: tuple[tuple[int, int | None, int | None], ...]
) -> tuple[int, list[tuple[int, int]]] | None:
    """The fewest minutes to add to a block, and each break inside it: its place and length.

    The best chain of stretches is found from left to right.
    """
    places = [before, *(p for p in _near(rules) if before < p < end), end]
    last = len(places) - 1
    best: list[tuple[int, int, int] | None] = [(0, 0, 0)]
    for i in range(1, last + 1):
        stop = places[i] * MICROS_PER_HOUR
        options = []
        for j in range(i):
            if best[j] is None:
                continue
            start = places[j] * MICROS_PER_HOUR
            met = [r for r in rules if start <= r[0] * _MINUTES <= stop]
            if any(deadline is not None and stop > deadline * _MINUTES for _, deadline, _ in met):
                continue
            needed = max((least or 0 for _, _, least in met), default=0)
            if i < last:
                added = max(1, needed)
            else:
                added = 0 if pause is None else max(0, needed - pause)
            options.append((best[j][0] + added, j, added))
        best.append(min(options, default=None))
    if best[last] is None:
        return None
    total, i, _ = best[last]
    breaks = []
    while i > 0:
        breaks.append((places[i], best[i][2]))
        i = best[i][1]
    return total, breaks[::-1]


def _repair_blocks(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for before, end, pause, rules in batches:
        rows = []
        for first, last, rest, own in zip(before.tolist(), end.tolist(), pause.tolist(), rules):
            found = repair_block(first, last, None if pd.isna(rest) else int(rest), [tuple(r.values()) for r in own])
            if found is None:
                rows.append((None, None, None, None))
            else:
                added, stops, resumes = found
                rows.append((added, sum(resumes) - sum(stops), stops, resumes))
        yield pd.DataFrame(rows, columns=["added", "inside", "stops", "resumes"]).astype({"added": "Int64", "inside": "Int64"})


def _later(moment: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, moment)


def break_repair_plan(cards: DataFrame, rules: DataFrame, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per employee-day that breaks a rule: the fewest minutes of break to add, and a schedule with them.

    Hours are exact, not truncated.  ``added_minutes`` and ``schedule`` are NULL where no added break helps, as when a
    deadline comes before the first minute at which a break could satisfy its rule.
    """
    scan = {
        "keys": KEYS, "order": ["block_start"], "chunk": epoch_minute(F.col("block_start")),
        "hot_rows": hot_rows, "group_source": cards,
    }
    blocks = (
        merge_overlapping_sessions(cards, hot_rows=hot_rows)
        .withColumn("_start_min", epoch_minute(F.col("block_start")))
        .withColumn("_end_min", epoch_minute(F.col("block_end")))
        .withColumn("_minutes", F.col("_end_min") - F.col("_start_min"))
    )
    placed = ordered_group_scan(blocks, lead={"_next_min": "_start_min"}, running={"_before": ("sum", "_minutes")}, **scan).select(
        *KEYS, "block_start", "block_end", "_before",
        (F.col("_before") + F.col("_minutes")).alias("_end"), (F.col("_next_min") - F.col("_end_min")).alias("_pause"),
    )
    # The blocks are read twice below, to find repairs and to lay out the day.
    use_shared_checkpoints(cards.sparkSession)
    placed = placed.checkpoint()
    # A threshold is a whole number of micro-hours: it is crossed between the first after the start and the last before the end.
    exact = placed.withColumn("_prior_micro", F.expr(f"(_before * {MICROS_PER_HOUR} + {_MINUTES - 1}) div {_MINUTES}")).withColumn(
        "_total_micro", F.expr(f"_end * {MICROS_PER_HOUR} div {_MINUTES}")
    )
    late = F.col("_end") * MICROS_PER_HOUR > F.col("_deadline_micro") * _MINUTES
    rule = F.struct("_after_micro", "_deadline_micro", "_min_break")
    broken = (
        pair_with_rules(exact, rules, crossed())
        .groupBy(*KEYS, "block_start", "_before", "_end", "_pause")
        .agg(F.count_if(late | (F.col("_pause") < F.col("_min_break"))).alias("_violations"), F.collect_list(rule).alias("_rules"))
        .where("_violations > 0")
        .withColumn("_repair", F.pandas_udf(_repair_blocks, _REPAIR)("_before", "_end", "_pause", "_rules"))
        .select(*[F.col(k).alias(f"_{k}") for k in [*KEYS, "block_start"]], "_violations", "_repair.*")
    )
    same_block = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*KEYS, "block_start"]]
    moved = ordered_group_scan(placed.join(broken, same_block, "left"), running={"_moved": ("sum", "added")}, **scan).withColumn(
        "_begin", _later(F.col("block_start"), F.coalesce("_moved", F.lit(0)))
    )
    none = F.array().cast("array<long>")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.coalesce("resumes", none))
    finish = _later(F.col("block_end"), F.coalesce("_moved", F.lit(0)) + F.coalesce("inside", F.lit(0)))
    ends = F.concat(F.transform(F.coalesce("stops", none), lambda m: _later(F.col("_begin"), m)), F.array(finish))
    stretches = F.arrays_zip(
        F.transform(starts, lambda m: _later(F.col("_begin"), m)).alias("start_date"), ends.alias("end_date")
    )
    possible = F.bool_and(F.col("_violations").isNull() | F.col("added").isNotNull())
    in_order = F.array_sort(F.collect_list(F.struct("block_start", stretches.alias("stretches"))))
    return (
        moved.groupBy(*KEYS)
        .agg(
            F.sum("_violations").cast("int").alias("violations"),
            F.when(possible, F.sum("added")).alias("added_minutes"),
            F.when(possible, F.flatten(in_order["stretches"])).cast(_SCHEDULE).alias("schedule"),
        )
        .where("violations > 0")
    )
