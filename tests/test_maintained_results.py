"""Results that follow their tables: refreshes, views, streams and seeds over changing input."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.conftest import make_rules, ts
from pyspark.sql import functions as F

from breakwatch import schemas
from breakwatch.functions.text import parse_date_text, strip_blanks
from breakwatch.operators import compliance, ordered, sessions
from breakwatch.operators.imports import import_card_text
from breakwatch.operators.sessions import profile_cards
from breakwatch.plans import card_jobs, compliance_reports, operations
from breakwatch.streaming import incremental, jobs as streaming

DAY = date(2024, 3, 4)


def _write_cards(spark, folder, rows):
    """Append cards given as (id, employee, start hour, end hour, loaded_at)."""
    cards = [(i, DAY, datetime(2024, 3, 4, a), datetime(2024, 3, 4, b), e, ts(at)) for i, e, a, b, at in rows]
    spark.createDataFrame(cards, schemas.TIME_CARDS).coalesce(1).write.mode("append").parquet(f"{folder}/time_cards.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


FIRST = [(1, "a", 8, 12, "2024-03-05 01:00"), (2, "b", 8, 12, "2024-03-05 01:00")]
LATER = [(3, "a", 12, 20, "2024-03-05 02:00")]
LATEST = [(4, "c", 6, 9, "2024-03-08 02:00"), (5, "b", 12, 21, "2024-03-08 03:00")]


def test_incremental_refresh_sees_cards_that_arrive_between_runs(spark, scratch):
    make_rules(spark).write.parquet(f"{scratch}/break_rules.parquet")
    for arrived in (FIRST, LATER, LATEST):
        _write_cards(spark, scratch, arrived)
        refreshed = operations.incremental_daily_violations(spark, scratch, out_dir=f"{scratch}/out")
        assert _rows(refreshed) == _rows(compliance_reports.daily_violations(spark, scratch))


def test_view_follows_new_files(spark, scratch):
    make_rules(spark).write.parquet(f"{scratch}/break_rules.parquet")
    _write_cards(spark, scratch, FIRST)
    before = _rows(compliance_reports.violations_view(spark, scratch, view_name="live_counts"))
    _write_cards(spark, scratch, LATER + LATEST)
    after = _rows(spark.table("live_counts"))
    assert before == [("a", DAY, 0), ("b", DAY, 0)]
    assert after == _rows(compliance_reports.daily_violations(spark, scratch)) and len(after) == 3


def test_streams_read_a_folder_given_as_a_uri_and_survive_an_empty_first_file(spark, scratch):
    make_rules(spark).write.parquet(f"{scratch}/break_rules.parquet")
    _write_cards(spark, scratch, [])
    source = f"file://{scratch}"
    assert streaming.streaming_daily_violations(spark, source, out_dir=f"{scratch}/out").count() == 0
    _write_cards(spark, scratch, FIRST + LATER)
    counts = streaming.streaming_daily_violations(spark, source, out_dir=f"{scratch}/out")
    assert _rows(counts) == _rows(compliance_reports.daily_violations(spark, scratch))


def test_reports_over_two_folders_stay_apart(spark, scratch):
    reports = []
    for name, rows in (("x", FIRST + LATER), ("y", LATEST + FIRST)):
        make_rules(spark).write.parquet(f"{scratch}/{name}/break_rules.parquet")
        _write_cards(spark, f"{scratch}/{name}", rows)
        reports.append(compliance_reports.violation_report(spark, f"{scratch}/{name}"))
    assert [{r.employee_id for r in report.collect()} for report in reports] == [{"a"}, {"b"}]


def test_an_empty_rule_table_is_seeded_once(spark, scratch):
    make_rules(spark, []).write.parquet(f"{scratch}/break_rules.parquet")
    for _ in range(2):
        seeded = card_jobs.seed_rules_if_empty(spark, scratch)
        assert sorted((r.id, r.break_required_after) for r in seeded.collect()) == [
            (1, Decimal("6.00")), (2, Decimal("9.00")), (3, Decimal("12.00")),
        ]


def test_sensitivity_is_the_same_beyond_the_broadcast_limit(spark, scratch):
    _write_cards(spark, scratch, FIRST + LATER + LATEST)
    cards = profile_cards(spark.read.schema(schemas.TIME_CARDS).parquet(f"{scratch}/time_cards.parquet"))
    below = compliance.threshold_sensitivity(cards, make_rules(spark))
    beyond = compliance.threshold_sensitivity(cards, make_rules(spark), broadcast_limit=1)
    assert _rows(below) == _rows(beyond) and len(_rows(below)) == 5


def test_many_hot_groups_are_stored_once(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_MAX_LISTED_HOT_GROUPS", 3)
    rows = spark.range(200).select((F.col("id") % 10).alias("g"), F.col("id").alias("n"))
    scan = dict(keys=["g"], order=["n"], lead={"following": "n"}, position="place")
    split = ordered.ordered_group_scan(rows, chunk=F.floor(F.col("n") / 50), hot_rows=5, **scan)
    assert _rows(split) == _rows(ordered.ordered_group_scan(rows, **scan))


def test_imported_text_is_trimmed_of_tabs_and_rejects_line_ends(spark):
    # Made-up lines: an id between tabs, and a date that ends in a line break.
    lines = [(1, "\tAB \t", "3/4/2024", "3/4/2024 8:00", None, None), (2, "x", "3/4/2024\n", "3/4/2024 8:00", None, None)]
    cards = import_card_text(spark.createDataFrame(lines, schemas.CARD_IMPORTS)).collect()
    assert [(c.line_id, c.employee_id) for c in cards] == [(1, "ab")]
    value = spark.createDataFrame([("a \n",)], "t string").select(strip_blanks(F.col("t")), parse_date_text(F.lit("2024-03-04\n")))
    assert tuple(value.first()) == ("a \n", None)


def test_late_cards_change_only_their_own_days(spark, scratch):
    make_rules(spark, [(1, 30, Decimal(5), Decimal(1))]).write.parquet(f"{scratch}/break_rules.parquet")
    on_time, late = "2024-03-05 01:00", "2024-03-06 00:00"
    _write_cards(
        spark,
        scratch,
        [
            (1, "a", 6, 10, on_time), (2, "a", 10, 20, late),
            (3, "b", 6, 10, on_time), (4, "b", 10, 20, on_time),
            (5, "c", 6, 7, on_time), (6, "c", 8, 9, late),
            (7, None, 6, 10, late), (8, None, 10, 20, late), (8, None, 10, 20, late),
        ],
    )
    assert {tuple(r) for r in operations.late_arrival_impact(spark, scratch).collect()} == {("a", DAY, 0, 1, 1), (None, DAY, 0, 1, 2)}


def test_a_later_refresh_takes_cards_of_the_touched_dates_only(spark, scratch, monkeypatch):
    start = datetime(2024, 3, 4, 9)
    days = [start + timedelta(days=d) for d in range(4)]
    rows = [(i, at.date(), at, at + timedelta(hours=2), "a", at) for i, at in enumerate(days)]
    rows.append((9, days[1].date(), days[1] + timedelta(hours=5), None, "a", days[3] + timedelta(days=1)))
    cards, rules = spark.createDataFrame(rows, schemas.TIME_CARDS), spark.createDataFrame(schemas.DEFAULT_RULES, schemas.BREAK_RULES)
    scopes, profile = [], sessions.profile_cards
    monkeypatch.setattr(sessions, "profile_cards", lambda scope: scopes.append(scope) or profile(scope))
    for night in (1, 2):
        incremental.refresh_daily_violations(spark, cards, rules, f"{scratch}/state", datetime(2024, 3, 7 + night))
    plans = [scope._jdf.queryExecution().optimizedPlan().toString() for scope in scopes]
    # Every date is touched at first; then only those with cards at or after the last one seen.
    assert "Join" not in plans[0] and re.search(r"business_date#\d+ (=|IN|INSET) ", plans[1])
    assert spark.read.parquet(f"{scratch}/state/daily_violations").count() == 4
