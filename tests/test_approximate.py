"""Jobs whose output is approximate or free within bounds, checked against exact computations."""

import math

from pyspark.sql import functions as F

from breakwatch.plans import card_jobs, compliance_reports, import_jobs, operations
from breakwatch.sources import tables
from tests.conftest import data_dir


def test_distinct_employee_estimates(spark):
    d = data_dir("sf0.01")
    est = {r.business_date: r.employees_estimate for r in operations.approx_distinct_employees_per_day(spark, d).collect()}
    cards = tables.load_time_cards(spark, d).where("business_date IS NOT NULL AND employee_id IS NOT NULL")
    exact = {r.business_date: r.n for r in cards.groupBy("business_date").agg(F.count_distinct("employee_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_daily_hours_quantiles_have_ranks_near_the_exact_ones(spark):
    d = data_dir("sf0.01")
    got = {r.month: r for r in operations.approx_daily_hours_quantiles(spark, d).collect()}
    daily = card_jobs.daily_hours(spark, d).where("business_date IS NOT NULL AND worked_hours IS NOT NULL")
    values = {}
    for r in daily.select(F.trunc("business_date", "month").alias("m"), F.col("worked_hours").cast("double").alias("h")).collect():
        values.setdefault(r.m, []).append(r.h)
    assert got.keys() == values.keys()
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[month].days == n
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_audit_sample_size_and_rows(spark):
    d = data_dir("sf0.01")
    sample = compliance_reports.audit_sample_days(spark, d)
    daily = compliance_reports.daily_violations(spark, d)
    n = daily.count()
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert sample.exceptAll(daily).count() == 0
    def rows(df):
        return sorted(tuple(str(x) for x in r) for r in df.collect())

    assert rows(sample) == rows(compliance_reports.audit_sample_days(spark, d))


def test_preview_rows_are_card_rows(spark):
    d = data_dir("sf0.001")
    preview = card_jobs.preview_cards(spark, d)
    assert preview.count() == 100
    assert preview.distinct().count() == 100
    assert preview.exceptAll(tables.load_time_cards(spark, d)).count() == 0


def test_card_ids_cover_one_to_n_in_date_order(spark):
    d = data_dir("sf0.01")
    rows = import_jobs.assign_card_ids(spark, d).collect()
    accepted = import_jobs.import_card_text(spark, d).count()
    assert sorted(r.card_id for r in rows) == list(range(1, accepted + 1))
    by_id = sorted(rows, key=lambda r: r.card_id)
    assert [r.business_date for r in by_id] == sorted(r.business_date for r in rows)
