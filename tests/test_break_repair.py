"""Repair plans against every possible plan of small days, and the laws of their schedules."""

import itertools
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from breakwatch.operators import break_repair
from breakwatch.operators.break_repair import break_repair_plan, repair_block
from tests.conftest import day_sessions, make_cards, make_rules

DAY = date(2024, 3, 4)


def _violations(stretches, rules):
    """Violated rules of a day; stretches are (start minute, end minute), rules (least break, after, within) in minutes."""
    found, worked = 0, 0
    for i, (start, end) in enumerate(stretches):
        total = worked + end - start
        pause = stretches[i + 1][0] - end if i + 1 < len(stretches) else None
        for least, after, within in rules:
            if i and after is not None and worked <= after <= total:
                late = within is not None and total > after + within
                found += late or (pause is not None and least is not None and pause < least)
        worked = total
    return found


def _plans(blocks, most):
    """Every plan with at most ``most`` minutes at each place, as (added minutes, stretches)."""
    places = [(b, m) for b, (start, end) in enumerate(blocks) for m in range(1, end - start + (b + 1 < len(blocks)))]
    for breaks in itertools.product(range(most + 1), repeat=len(places)):
        pauses, out, shift = dict(zip(places, breaks)), [], 0
        for b, (start, end) in enumerate(blocks):
            begin = start + shift
            for minute in range(1, end - start):
                if pauses[b, minute]:
                    out.append((begin, start + minute + shift))
                    shift += pauses[b, minute]
                    begin = start + minute + shift
            out.append((begin, end + shift))
            shift += pauses.get((b, end - start), 0)
        yield shift, out


def test_plans_are_the_cheapest_of_all(spark):
    rng = random.Random(3)
    days, rules = [], [(2, 3, 1), (1, 5, 2), (None, 4, 3), (2, 6, None)]
    for _ in range(25):
        start, blocks = 0, []
        for length in rng.choice([(2, 5), (3, 4), (1, 2, 4), (4, 2, 1), (1, 6)]):
            blocks.append((start, start + length))
            start += length + rng.randint(1, 3)
        days.append(blocks)
    midnight = datetime(2024, 3, 4)
    rows = [
        (100 * d + i, DAY, midnight + timedelta(minutes=s), midnight + timedelta(minutes=e), f"e{d}")
        for d, blocks in enumerate(days)
        for i, (s, e) in enumerate(blocks)
    ]
    hours = [
        (i, least, None if after is None else Decimal(after) / 60, None if within is None else Decimal(within) / 60)
        for i, (least, after, within) in enumerate(rules)
    ]
    # Two decimals of an hour are 36 seconds: the nearest values stand for the rules in minutes.
    table = make_rules(spark, [(i, m, a and round(a, 2), w and round(w, 2)) for i, m, a, w in hours])
    exact = [(m, a and float(round(a, 2)) * 60, w and float(round(w, 2)) * 60) for _, m, a, w in hours]
    found = {r.employee_id: r for r in break_repair_plan(make_cards(spark, rows), table).collect()}
    assert found
    for d, blocks in enumerate(days):
        broken = _violations(blocks, exact)
        if not broken:
            assert f"e{d}" not in found
            continue
        plan = found[f"e{d}"]
        costs = [added for added, stretches in _plans(blocks, 2) if not _violations(stretches, exact)]
        assert (plan.violations, plan.added_minutes) == (broken, min(costs, default=None))
        if costs:
            minutes = [tuple(int((t - midnight).total_seconds()) // 60 for t in s) for s in plan.schedule]
            assert not _violations(minutes, exact)
            assert minutes[-1][1] == blocks[-1][1] + plan.added_minutes
            assert sum(e - s for s, e in minutes) == sum(e - s for s, e in blocks)


def test_default_rules_on_a_long_day(spark):
    long_day = day_sessions(DAY, [("06:00:30", "08:00:10"), ("08:10", "20:30")])
    resent = [(9, *long_day[1][1:])]
    short_break = [(20 + i, None, *card[2:4], None) for i, card in enumerate(day_sessions(DAY, [("06:00", "10:00"), ("10:30", "13:00"), ("13:10", "14:00")]))]
    fine = [(30 + i, *card[1:4], "fine") for i, card in enumerate(day_sessions(DAY, [("08:00", "12:00"), ("12:30", "16:30")]))]
    plans = {r.employee_id: r for r in break_repair_plan(make_cards(spark, long_day + resent + short_break + fine), make_rules(spark)).collect()}
    assert set(plans) == {"e", None}
    assert (plans[None].violations, plans[None].added_minutes) == (1, 20)
    assert [s.start_date.strftime("%H:%M") for s in plans[None].schedule] == ["06:00", "10:30", "13:30"]
    # 14 hours 20 minutes are over the 11 by which the first rule wants a break: one split before then is enough.
    assert (plans["e"].violations, plans["e"].added_minutes) == (1, 30)
    assert plans["e"].schedule[-1].end_date == datetime(2024, 3, 4, 21, 0)


@pytest.mark.parametrize("pause", [None, 0, 45])
def test_no_plan_when_the_deadline_is_before_the_first_whole_minute(pause):
    # Due after 1.505 hours (90.3 minutes) and at once: no break can start there.
    assert repair_block(60, 120, pause, [(1_505_000, 1_505_000, 30)]) is None


def test_empty_table(spark):
    assert break_repair_plan(make_cards(spark, []), make_rules(spark)).count() == 0


def test_breaks_are_found_once_for_blocks_between_the_same_thresholds():
    break_repair._best_breaks.cache_clear()
    rules = [(5_000_000, 6_000_000, 30)]
    found = {(before, end): break_repair.repair_block(before, end, None, rules) for before in range(200) for end in range(400, 500)}
    assert {total for total, _, _ in found.values()} == {30}
    assert all(before + stops[0] == found[0, 400][1][0] for (before, _), (_, stops, _) in found.items())
    assert break_repair._best_breaks.cache_info().misses == 1
