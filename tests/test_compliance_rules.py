"""Break-rule semantics on hand-worked cards and rule tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from breakwatch.operators import compliance
from breakwatch.operators.sessions import profile_cards
from tests.conftest import day_sessions, make_cards, make_rules

A = "00000000-0000-0000-0000-00000000000a"
B = "00000000-0000-0000-0000-00000000000b"
FEB27, FEB28 = date(2023, 2, 27), date(2023, 2, 28)

SAMPLE = [
    (1, FEB28, datetime(2023, 2, 28, 5, 55), datetime(2023, 2, 28, 9, 24), A),
    (2, FEB28, datetime(2023, 2, 28, 9, 55), datetime(2023, 2, 28, 16, 18), A),
    (3, FEB27, datetime(2023, 2, 27, 6, 0), datetime(2023, 2, 27, 17, 20), A),
    (4, FEB28, datetime(2023, 2, 28, 5, 20), datetime(2023, 2, 28, 8, 30), B),
    (5, FEB28, datetime(2023, 2, 28, 8, 45), datetime(2023, 2, 28, 13, 3), B),
    (6, FEB28, datetime(2023, 2, 28, 13, 33), datetime(2023, 2, 28, 17, 0), B),
    (7, FEB28, datetime(2023, 2, 28, 17, 25), datetime(2023, 2, 28, 19, 0), B),
]


def daily(spark, cards, rules=None, **kw):
    rows = compliance.daily_violations(
        profile_cards(cards, hot_rows=kw.pop("hot_rows", None)),
        rules if rules is not None else make_rules(spark),
        **kw,
    ).collect()
    return {(r.employee_id, r.business_date): r.violations for r in rows}


def test_golden_sample(spark):
    cards = make_cards(spark, SAMPLE)
    assert daily(spark, cards) == {(A, FEB27): 0, (A, FEB28): 0, (B, FEB28): 1}
    assert daily(spark, cards, count_first_session=True) == {(A, FEB27): 1, (A, FEB28): 0, (B, FEB28): 1}


def test_golden_sample_report(spark):
    cards = make_cards(spark, SAMPLE)
    report = compliance.violation_report(
        compliance.daily_violations(profile_cards(cards), make_rules(spark))
    ).collect()
    assert [(r.employee_id, r.business_date, r.violations) for r in report] == [(B, FEB28, 1)]


def test_sample_profile_hours(spark):
    from breakwatch.operators.sessions import present_profile

    rows = {r.card_id: r for r in present_profile(profile_cards(make_cards(spark, SAMPLE))).collect()}
    assert rows[1].prior_hours is None and rows[1].break_minutes == 31
    assert rows[2].session_hours == Decimal("6.383333") and rows[2].prior_hours == Decimal("3.483333")
    assert rows[6].prior_hours == Decimal("7.466666") and rows[6].break_minutes == 25
    assert rows[7].break_minutes is None


MAR1 = date(2023, 3, 1)
EDGE_CASES = {
    "E01": ([("06:00", "19:00")], 0, 1),
    "E02": ([("06:00", "13:00"), ("13:10", "14:00")], 0, 1),
    "E03": ([("06:00", "07:00"), ("07:30", "18:00")], 1, 1),
    "E04": ([("06:00", "07:00"), ("07:30", "17:30")], 0, 0),
    "E05": ([("06:00", "09:00"), ("09:30", "12:30"), ("12:40", "13:40"), ("13:50", "14:50")], 2, 2),
    "E06": ([("06:00", "09:20"), ("09:50", "12:30"), ("12:40", "13:40")], 0, 0),
    "E07": ([("06:00", "08:00"), ("08:30", "13:00:59"), ("13:30", "14:00")], 0, 0),
    "E08": ([("06:00", "08:00"), ("08:30", "13:30"), ("13:00", "14:00")], 1, 1),
    "E09": ([("06:00", "08:00"), ("08:30", None), ("09:00", "14:00"), ("14:10", "15:00")], 1, 1),
    "E10": ([("05:00", "06:00"), ("06:30", "15:30"), ("15:40", "16:00")], 2, 2),
    "E11": ([("04:00", "05:00"), ("05:30", "17:30"), ("17:40", "18:00")], 3, 3),
    "E12": ([("20:00", "23:00"), ("23:30", "+04:00"), ("+04:15", "+05:00")], 1, 1),
    "E14": ([("06:00", "13:00"), ("13:30", "11:30"), ("14:00", "16:00"), ("16:10", "16:30")], 1, 1),
}


@pytest.mark.parametrize("case", sorted(EDGE_CASES))
@pytest.mark.parametrize("hot_rows", [None, 1])
def test_edge_cases(spark, case, hot_rows):
    sessions, expected, expected_first = EDGE_CASES[case]
    cards = make_cards(spark, day_sessions(MAR1, sessions))
    assert daily(spark, cards, hot_rows=hot_rows) == {("e", MAR1): expected}
    assert daily(spark, cards, count_first_session=True, hot_rows=hot_rows) == {("e", MAR1): expected_first}


def test_null_employee_is_its_own_group(spark):
    sessions = EDGE_CASES["E03"][0]
    cards = make_cards(spark, day_sessions(MAR1, sessions, employee=None))
    assert daily(spark, cards) == {(None, MAR1): 1}


def _e03_and_b(spark):
    e03 = day_sessions(MAR1, EDGE_CASES["E03"][0], employee="e03")
    e03 = [(100 + i, d, s, e, emp) for (i, d, s, e, emp) in e03]
    return make_cards(spark, SAMPLE + e03)


@pytest.mark.parametrize(
    "name,rules,b_count,e03_count",
    [
        ("R1", [], 0, 0),
        (
            "R2",
            [
                (1, 30, Decimal("6.00"), Decimal("5.00")),
                (2, 30, Decimal("9.00"), Decimal("9.00")),
                (3, 30, Decimal("12.00"), Decimal("11.00")),
                (4, 30, Decimal("9.00"), Decimal("9.00")),
            ],
            2,
            1,
        ),
        ("R3", [(i, None, a, w) for (i, _, a, w) in [(1, 30, Decimal("6.00"), Decimal("5.00")), (2, 30, Decimal("9.00"), Decimal("9.00")), (3, 30, Decimal("12.00"), Decimal("11.00"))]], 0, 1),
        ("R4", [(1, 30, Decimal("6.00"), None), (2, 30, Decimal("9.00"), None), (3, 30, Decimal("12.00"), None)], 1, 0),
        ("R5", [(1, 30, None, Decimal("5.00")), (2, 30, None, Decimal("9.00")), (3, 30, None, Decimal("11.00"))], 0, 0),
    ],
)
@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_rule_tables(spark, name, rules, b_count, e03_count, broadcast_limit):
    result = compliance.daily_violations(
        profile_cards(_e03_and_b(spark)), make_rules(spark, rules), broadcast_limit=broadcast_limit
    ).collect()
    got = {(r.employee_id, r.business_date): r.violations for r in result}
    assert got[(B, FEB28)] == b_count
    assert got[("e03", MAR1)] == e03_count
    assert len(got) == 4  # every employee-day appears, zeros included


def test_copies_do_not_create_short_breaks(spark):
    rows = day_sessions(MAR1, EDGE_CASES["E04"][0])
    cards = make_cards(spark, rows + rows)  # exact re-deliveries of every card
    assert daily(spark, cards) == {("e", MAR1): 0}


def test_counts_add_up_across_rule_subsets(spark):
    cards = _e03_and_b(spark)
    rules = make_rules(spark)
    whole = daily(spark, cards, rules)
    part1 = daily(spark, cards, rules.where("id = 1"))
    part2 = daily(spark, cards, rules.where("id <> 1"))
    assert {k: part1[k] + part2[k] for k in whole} == whole


def test_dated_rules_judge_each_day_by_its_own_version(spark):
    days = [date(2021, 12, 31), date(2022, 1, 1), date(2022, 4, 10), date(2022, 4, 11), None]
    cards = []
    for day in days:
        base = day or date(2022, 1, 1)
        cards += [(len(cards) + i, day, *row[2:]) for i, row in enumerate(day_sessions(base, [("08:00", "12:00"), ("12:20", "20:00")]))]
    # A rule that forbids the second session from 2022-04-11 on; another one begins on that day.
    versions = [
        (1, None, Decimal("5.00"), Decimal("9.00"), date(2022, 1, 1)),
        (1, None, Decimal("5.00"), Decimal("1.00"), date(2022, 4, 11)),
        (2, None, Decimal("6.00"), Decimal("1.00"), date(2022, 4, 11)),
    ]
    table = spark.createDataFrame(versions, "id long, min_break_minutes int, break_required_after decimal(10,2), take_break_within decimal(10,2), in_force_from date")
    for limit in (1_000, 1):
        counts = compliance.dated_daily_violations(profile_cards(make_cards(spark, cards)), table, broadcast_limit=limit)
        assert {r.business_date: r.violations for r in counts.collect()} == dict(zip(days, [0, 0, 0, 2, 0]))
