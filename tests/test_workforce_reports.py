"""Hand-worked cases of staffing, reconciliation, first load and safe publishing."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from tests.conftest import make_cards, ts
from pyspark.sql import functions as F

from breakwatch import schemas
from breakwatch.operators import compliance, coverage
from breakwatch.operators.sessions import profile_cards
from breakwatch.plans import operations
from breakwatch.sources.sinks import publish, read_published

DAY = date(2024, 3, 4)


def _cards(spark, *spans, employee="a"):
    rows = [(i, DAY, ts(f"2024-03-{s}"), ts(f"2024-03-{e}"), employee) for i, (s, e) in enumerate(spans)]
    return make_cards(spark, rows)


def test_staffing_counts_every_hour_touched_but_no_bare_boundary(spark):
    cards = _cards(spark, ("04 22:30", "05 00:00"), ("05 00:20", "05 01:00:00.000001"))
    rows = {r.hour_start: (r.working, r.on_break) for r in coverage.hourly_staffing(cards).collect()}
    assert rows == {
        ts("2024-03-04 22:00"): (1, 0),
        ts("2024-03-04 23:00"): (1, 0),
        ts("2024-03-05 00:00"): (1, 1),
        ts("2024-03-05 01:00"): (1, 0),
    }


def test_staffing_shuffles_an_employee_once_for_each_day_not_hour(spark):
    # One made-up card from the last day before 1970 to the third after, and its copy under another id.
    span = (date(1970, 1, 1), ts("1969-12-31 22:10"), ts("1970-01-03 00:00:00.5"), "a")
    staffing = coverage.hourly_staffing(make_cards(spark, [(1, *span), (2, *span)]))
    rows = sorted(tuple(r) for r in staffing.where("working > 0").collect())
    assert rows == [(ts("1969-12-31 22:00") + timedelta(hours=h), 1, 0) for h in range(51)]
    plan = staffing._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "employee_id" in line and "hour#" in line]


@pytest.mark.parametrize("hot_rows", [None, 2])
def test_time_covered_several_times_counts_once(spark, hot_rows):
    cards = _cards(spark, ("04 08:00", "04 10:00"), ("04 08:00", "04 10:00"), ("04 09:00", "04 11:00"), ("04 12:00", "04 11:00"))
    punched = _cards(spark, ("04 10:30", "04 10:45"), ("04 10:45", "04 12:00:00.5"))
    other = _cards(spark, ("04 08:00", "04 08:01"), employee=None)
    covered = coverage.covered_seconds(cards, punched.union(other), hot_rows=hot_rows)
    assert {tuple(r) for r in covered.collect()} == {
        ("a", DAY, Decimal("10800"), Decimal("5400.5"), Decimal("1800")),
        (None, DAY, Decimal(0), Decimal(60), Decimal(0)),
    }


def test_first_load_fills_empty_tables_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(operations, "FIRST_LOAD_RANGE", (date(2023, 2, 25), date(2023, 3, 2)))
    spark.createDataFrame([("x",), ("y",)], schemas.ROSTER).write.parquet(f"{scratch}/roster.parquet")
    first = operations.bootstrap_tables(spark, scratch, out_dir=f"{scratch}/out")
    again = operations.bootstrap_tables(spark, scratch, seed=7, out_dir=f"{scratch}/out")
    rows = first.collect()
    assert sorted(rows) == sorted(again.collect()) and len({r.id for r in rows}) == len(rows)
    days = first.groupBy("business_date", "employee_id").count().collect()
    sample = {r for r in days if r.business_date in (date(2023, 2, 27), date(2023, 2, 28))}
    assert sorted(r["count"] for r in sample) == [1, 2, 4]
    others = [r for r in days if r not in sample]
    assert len(others) == 8 and all(r["count"] in (2, 3) and r.employee_id in "xy" for r in others)
    rules = read_published(spark, f"{scratch}/out/installation/break_rules", schemas.BREAK_RULES)
    shown = compliance.daily_violations(profile_cards(first), rules).where(~F.col("employee_id").isin("x", "y"))
    assert sorted(r.violations for r in shown.collect()) == [0, 0, 1]


def test_a_write_that_fails_leaves_the_published_table(spark, scratch):
    publish(spark, spark.range(3), f"{scratch}/t")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, broken, f"{scratch}/t")
    assert read_published(spark, f"{scratch}/t", spark.range(1).schema).count() == 3
    publish(spark, spark.range(2), f"{scratch}/t")
    assert read_published(spark, f"{scratch}/t", spark.range(1).schema).count() == 2
