"""Laws that hold whatever the data: partition independence, id ranges, generation shape."""

from datetime import date, datetime

from pyspark.sql import functions as F

from breakwatch.operators import cards as card_ops
from breakwatch.operators import punches as punch_ops
from breakwatch.operators.generate import generate_time_cards
from breakwatch.operators.sessions import present_profile, profile_cards
from breakwatch.sources import tables
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _norm(rows):
    return sorted(tuple(str(x) for x in r) for r in rows)


def test_hot_split_matches_whole_window(spark):
    cards = tables.time_cards(spark, data_dir("sf0.001"))
    whole = present_profile(profile_cards(cards, hot_rows=None))
    split = present_profile(profile_cards(cards, hot_rows=2))
    assert _norm(whole.collect()) == _norm(split.collect())


def test_ordered_jobs_do_not_depend_on_splitting(spark):
    d = data_dir("sf0.001")
    cards = tables.load_time_cards(spark, d)
    punches = tables.clock_punches(spark, d)
    for job, source in [
        (card_ops.card_quality_report, cards),
        (card_ops.overlapping_sessions, cards),
        (card_ops.merge_overlapping_sessions, cards),
        (punch_ops.punches_to_slots, punches),
        (punch_ops.dedupe_punches, punches),
        (punch_ops.infer_punch_kinds, punches),
    ]:
        assert _norm(job(source, hot_rows=None).collect()) == _norm(job(source, hot_rows=3).collect()), job


def test_profile_ignores_row_order_and_partitioning(spark):
    cards = tables.time_cards(spark, data_dir("sf0.001"))
    a = present_profile(profile_cards(cards))
    b = present_profile(profile_cards(cards.repartition(13).orderBy(F.rand(7))))
    assert _norm(a.collect()) == _norm(b.collect())


def test_generated_cards_follow_the_schedule(spark):
    roster = spark.createDataFrame([(f"emp-{i:03d}",) for i in range(25)], "employee_id string")
    cards = generate_time_cards(roster, date(2024, 1, 1), date(2024, 1, 10), seed=42)
    rows = cards.collect()
    assert len({r.id for r in rows}) == len(rows)
    per_day = {}
    for r in rows:
        per_day.setdefault((r.employee_id, r.business_date), []).append(r)
    assert len(per_day) == 25 * 10
    for (emp, day), day_cards in per_day.items():
        assert len(day_cards) in (2, 3)
        starts = sorted(c.start_date for c in day_cards)
        assert starts[0] == datetime(day.year, day.month, day.day, 8, 0)
        for c in day_cards:
            assert datetime(day.year, day.month, day.day, 8) <= c.start_date <= datetime(day.year, day.month, day.day, 16)
            assert c.start_date < c.end_date <= datetime(day.year, day.month, day.day, 22)
    again = generate_time_cards(roster.repartition(5), date(2024, 1, 1), date(2024, 1, 10), seed=42)
    assert _rows(cards) == _rows(again)


def test_reversed_range_generates_nothing(spark):
    roster = spark.createDataFrame([("a",), ("b",)], "employee_id string")
    assert generate_time_cards(roster, date(2024, 2, 1), date(2024, 1, 1)).count() == 0


def test_overlap_counts_are_even_per_day(spark):
    out = card_ops.overlapping_sessions(tables.load_time_cards(spark, data_dir("sf0.001")))
    sums = out.groupBy("employee_id", "business_date").agg(F.sum("overlaps").alias("s")).collect()
    assert all(r.s % 2 == 0 for r in sums)
