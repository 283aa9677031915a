"""Table maintenance: seeding, range deletion and replacement, text parsing."""

from datetime import date, datetime

from pyspark.sql import functions as F

from breakwatch import schemas
from breakwatch.functions.text import parse_date_text, parse_timestamp_text
from breakwatch.operators import corrections as corr_ops
from breakwatch.plans import card_jobs
from tests.conftest import make_cards


def test_seed_rules_only_when_empty(spark, scratch):
    target = f"{scratch}/rules"
    first = card_jobs.seed_rules_if_empty(spark, "/unused", target=target).collect()
    assert sorted(tuple(r) for r in first) == sorted(schemas.DEFAULT_RULES)
    second = card_jobs.seed_rules_if_empty(spark, "/unused", target=target).collect()
    assert sorted(tuple(r) for r in second) == sorted(tuple(r) for r in first)


def test_delete_range_keeps_null_and_outside_dates(spark):
    cards = make_cards(
        spark,
        [
            (1, date(2023, 2, 26), None, None, "a"),
            (2, date(2023, 2, 27), None, None, "a"),
            (3, date(2023, 2, 28), None, None, "a"),
            (4, None, datetime(2023, 2, 27, 9), None, "a"),
            (5, date(2023, 3, 1), datetime(2023, 2, 28, 23), None, "a"),
        ],
    )
    once = corr_ops.delete_date_range(cards, date(2023, 2, 27), date(2023, 2, 28))
    assert sorted(r.id for r in once.collect()) == [1, 4, 5]
    twice = corr_ops.delete_date_range(once, date(2023, 2, 27), date(2023, 2, 28))
    assert sorted(r.id for r in twice.collect()) == [1, 4, 5]
    reversed_range = corr_ops.delete_date_range(cards, date(2023, 2, 28), date(2023, 2, 27))
    assert reversed_range.count() == 5


def test_text_parsing(spark):
    # Made-up text values, including impossible dates and clock times.
    rows = [
        (" 2/28/2023\t", "2/28/2023 9:05", date(2023, 2, 28), datetime(2023, 2, 28, 9, 5)),
        ("2023-02-28", "2023-02-28T17:30:15", date(2023, 2, 28), datetime(2023, 2, 28, 17, 30, 15)),
        ("12/31/2022", "12/31/2022", date(2022, 12, 31), datetime(2022, 12, 31)),
        ("2/30/2023", "2/30/2023 9:15", None, None),
        ("N/A", "2023-02-28 25:61:00", None, None),
        ("", "", None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in rows], "d string, t string")
    out = df.select(parse_date_text(F.col("d")).alias("d"), parse_timestamp_text(F.col("t")).alias("t")).collect()
    assert [(r.d, r.t) for r in out] == [(d, t) for _, _, d, t in rows]


def test_preview_returns_different_cards_even_among_copies(spark, scratch):
    rows = [(1, None, None, None, " A ")] * 50 + [(i, None, None, None, "b") for i in range(2, 6)]
    make_cards(spark, rows).coalesce(1).write.parquet(f"{scratch}/time_cards.parquet")
    for n, expected in ((0, 0), (1, 1), (3, 3), (9, 5)):
        shown = card_jobs.preview_cards(spark, scratch, n=n).collect()
        assert len(shown) == len({r.id for r in shown}) == expected
        assert all(r.employee_id == ("a" if r.id == 1 else "b") for r in shown)
