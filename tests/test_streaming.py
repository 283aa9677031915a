"""Streaming jobs: several batches, late rows, re-sent rows and a restart give the batch result."""

import os
from datetime import date, datetime

from breakwatch import schemas
from breakwatch.operators import compliance
from breakwatch.operators.sessions import profile_cards
from breakwatch.streaming import jobs
from tests.conftest import make_rules


def _card(i, day, start, end, emp, loaded):
    return (i, day, start, end, emp, loaded)


D1, D2 = date(2023, 3, 1), date(2023, 3, 2)

# Made-up cards arriving in three deliveries; the third holds a late card for
# D1 that turns a fine day into a violating one, plus a re-sent copy.
FIRST = [
    _card(1, D1, datetime(2023, 3, 1, 6), datetime(2023, 3, 1, 7), "A", datetime(2023, 3, 1, 20)),
    _card(2, D1, datetime(2023, 3, 1, 7, 30), datetime(2023, 3, 1, 14), "A", datetime(2023, 3, 1, 20)),
]
SECOND = [
    _card(3, D2, datetime(2023, 3, 2, 6), datetime(2023, 3, 2, 13), " a ", datetime(2023, 3, 2, 20)),
    _card(4, None, datetime(2023, 3, 2, 6), None, "b", datetime(2023, 3, 2, 21)),
]
THIRD = [
    _card(5, D1, datetime(2023, 3, 1, 14, 10), datetime(2023, 3, 1, 18), "a", datetime(2023, 3, 5, 9)),
    _card(2, D1, datetime(2023, 3, 1, 7, 30), datetime(2023, 3, 1, 14), "A", datetime(2023, 3, 1, 20)),
]


def _deliver(spark, folder, name, part, rows, schema):
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_card_streams_survive_restarts_and_late_cards(spark, scratch):
    tables_dir = os.path.join(scratch, "tables")
    out = os.path.join(scratch, "out")
    make_rules(spark).write.parquet(os.path.join(tables_dir, "break_rules.parquet"))
    _deliver(spark, tables_dir, "time_cards", 1, FIRST, schemas.TIME_CARDS)
    jobs.streaming_card_ingest(spark, tables_dir, out_dir=out, max_files_per_trigger=1)
    jobs.streaming_daily_violations(spark, tables_dir, out_dir=out, max_files_per_trigger=1)
    # Restart after more deliveries, including a late card and a re-sent one.
    _deliver(spark, tables_dir, "time_cards", 2, SECOND, schemas.TIME_CARDS)
    _deliver(spark, tables_dir, "time_cards", 3, THIRD, schemas.TIME_CARDS)
    cards = jobs.streaming_card_ingest(spark, tables_dir, out_dir=out, max_files_per_trigger=1)
    daily = jobs.streaming_daily_violations(spark, tables_dir, out_dir=out, max_files_per_trigger=1)

    everything = spark.createDataFrame(FIRST + SECOND + THIRD, schemas.TIME_CARDS)
    from breakwatch.functions.ids import normalize_employee
    from pyspark.sql import functions as F

    normalized = everything.withColumn("employee_id", normalize_employee(F.col("employee_id")))
    assert _rows(cards) == _rows(normalized.dropDuplicates(["id"]))
    expected = compliance.daily_violations(profile_cards(normalized), make_rules(spark))
    assert _rows(daily) == _rows(expected)
    got = {(r.employee_id, r.business_date): r.violations for r in daily.collect()}
    assert got[("a", D1)] == 1  # the late card made D1 violate


def test_punch_stream_matches_batch(spark, scratch):
    from breakwatch.operators.punches import punches_to_cards

    tables_dir = os.path.join(scratch, "tables")
    rows = [
        (1, "x", D1, datetime(2023, 3, 1, 8), 0, datetime(2023, 3, 1, 8, 1)),
        (2, "x", D1, datetime(2023, 3, 1, 12), 1, datetime(2023, 3, 1, 12, 1)),
        (3, "x", D1, datetime(2023, 3, 1, 12, 30), 0, datetime(2023, 3, 1, 12, 31)),
    ]
    late = [
        (4, "x", D1, datetime(2023, 3, 1, 17), 1, datetime(2023, 3, 3, 9)),
        (2, "x", D1, datetime(2023, 3, 1, 12), 1, datetime(2023, 3, 1, 12, 1)),
    ]
    _deliver(spark, tables_dir, "clock_punches", 1, rows, schemas.CLOCK_PUNCHES)
    jobs.streaming_punch_sessions(spark, tables_dir, out_dir=os.path.join(scratch, "out"))
    _deliver(spark, tables_dir, "clock_punches", 2, late, schemas.CLOCK_PUNCHES)
    cards = jobs.streaming_punch_sessions(spark, tables_dir, out_dir=os.path.join(scratch, "out"))
    expected = punches_to_cards(spark.createDataFrame(rows + late, schemas.CLOCK_PUNCHES))
    assert _rows(cards) == _rows(expected)
    ends = {r.card_id: r.end_date for r in cards.collect()}
    assert ends[3] == datetime(2023, 3, 1, 17)  # the late clock-out closed the open slot
