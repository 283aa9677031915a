"""Physical plans keep the shape the jobs are designed for."""

import contextlib
import io
import re

from breakwatch.operators import compliance
from breakwatch.operators.sessions import profile_cards
from breakwatch.sources import tables
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_daily_counts_need_one_shuffle_and_no_python(spark):
    d = data_dir("sf0.001")
    df = compliance.daily_violations(
        profile_cards(tables.time_cards(spark, d)), tables.break_rules(spark, d)
    )
    plan = _plan(df)
    shuffles = re.findall(r"(?<!Broadcast)Exchange \(\d+\)", plan)
    assert len(shuffles) == 1, plan
    assert "hashpartitioning(employee_id" in plan
    assert "BroadcastNestedLoopJoin LeftOuter BuildRight" in plan
    assert "Python" not in plan
    # loaded_at is never read by the counts.
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert any("start_date" in s and "loaded_at" not in s for s in scans)


def test_pay_period_filter_reaches_the_scan(spark):
    from datetime import date

    from pyspark.sql import functions as F

    d = data_dir("sf0.001")
    cards = tables.time_cards(spark, d).where(
        F.col("business_date").between(F.lit(date(2023, 1, 1)), F.lit(date(2023, 1, 31)))
    )
    plan = _plan(compliance.daily_violations(profile_cards(cards), tables.break_rules(spark, d)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(business_date", plan), plan


def test_generated_cards_come_from_all_partitions(spark):
    """A roster fits in one partition, its cards for years do not; the cards of an employee stay together."""
    from datetime import date

    from breakwatch.operators.generate import generate_time_cards

    employees = spark.createDataFrame([(f"e{i}",) for i in range(40)], "employee_id string").coalesce(1)
    cards = generate_time_cards(employees, date(2024, 1, 1), date(2024, 1, 3))
    assert cards.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
