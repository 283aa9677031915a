"""When breaks become due, from made-up punches that arrive in several files, late and repeated."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.conftest import make_rules

from breakwatch import schemas
from breakwatch.operators.due_times import break_due_times
from breakwatch.streaming.jobs import streaming_break_due_times

DAY = date(2024, 3, 4)
RULES = [
    (1, 30, Decimal("2.00"), Decimal("1.00")), (2, 30, Decimal("0.00"), None), (3, None, Decimal("2.50"), Decimal("9.00")),
    (4, 30, None, Decimal("1.00")), (5, 30, Decimal("-1.00"), Decimal("1.25")), (6, 30, Decimal("2.00"), Decimal("1.00")),
]


def _at(text):
    return datetime.fromisoformat(f"{DAY} {text}")


def _punches(spark, folder, rows):
    full = [(i, e, DAY, _at(t), kind, _at(t)) for i, e, t, kind in rows]
    spark.createDataFrame(full, schemas.CLOCK_PUNCHES).coalesce(1).write.mode("append").parquet(f"{folder}/clock_punches.parquet")


def _due(df, employee="a"):
    return {r.rule_id: (str(r.due_at)[11:], r.break_by and str(r.break_by)[11:]) for r in df.collect() if r.employee_id == employee}


def test_late_punches_correct_due_times_given_before(spark, scratch):
    make_rules(spark, RULES[:1]).write.parquet(f"{scratch}/break_rules.parquet")
    run = lambda: streaming_break_due_times(spark, scratch, out_dir=f"{scratch}/out")
    _punches(spark, scratch, [(1, " A", "08:00", 0), (2, "b", "09:00:00.5", 0), (3, "c", "07:00", 0)])
    # The sessions are still open.
    first = run()
    assert _due(first) == {1: ("10:00:00", "11:00:00")} and _due(first, "b") == {1: ("11:00:00.500000", "12:00:00.500000")}
    _punches(spark, scratch, [(4, "a", "09:00", 1), (5, "a", "09:30", 0), (1, " A", "08:00", 0), (6, "c", "07:30", 1)])
    second = run()
    assert _due(second) == {1: ("10:30:00", "11:30:00")} and _due(second, "c") == {}
    assert _due(second, "b") == _due(first, "b")
    assert _due(run()) == _due(second)


def test_due_times_equal_a_plain_version(spark):
    rng = random.Random(9)
    sessions, expected = [], set()
    for employee in [None, *"abcdefghij"]:
        spans = []
        for _ in range(rng.randrange(7)):
            start = _at("06:00") + timedelta(seconds=rng.randrange(20_000), microseconds=rng.randrange(3))
            spans.append((start, start + timedelta(minutes=rng.choice([-5, 0, 15, 60, 120]))))
        sessions += [(len(sessions) + i, employee, DAY, *span) for i, span in enumerate(spans)]
        spans = [s for s in spans if s[1] > s[0]]
        edges = sorted({moment for span in spans for moment in span})

        def reached(hours):
            left = timedelta(hours=float(max(hours, 0)))
            if left == timedelta(0) and edges:
                return edges[0]
            for a, b in zip(edges, edges[1:]):
                if any(s <= a and b <= e for s, e in spans):
                    if b - a >= left:
                        return a + left
                    left -= b - a

        for rule, _, after, within in RULES:
            if after is not None and (due := reached(after)):
                expected.add((employee, DAY, rule, due, None if within is None else reached(after + within)))
    table = spark.createDataFrame(sessions, "card_id long, employee_id string, business_date date, start_date timestamp_ntz, end_date timestamp_ntz")
    for options in ({}, {"hot_rows": 2, "broadcast_limit": 1}):
        assert {tuple(r) for r in break_due_times(table, make_rules(spark, RULES), **options).collect()} == expected
    assert len(expected) > 20
