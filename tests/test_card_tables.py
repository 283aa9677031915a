"""The card table and its changes in place, on a few made-up cards."""

import glob
from datetime import date, datetime

import pytest
from tests.conftest import make_cards

from breakwatch import schemas
from breakwatch.operators.corrections import apply_card_corrections
from breakwatch.plans import card_jobs, card_tables, import_jobs, operations
from breakwatch.sources import tables
from breakwatch.sources.layered import LayeredTable

DAYS = [date(2024, 3, d) for d in range(1, 6)]
NINE, TEN = datetime(2024, 3, 4, 9), datetime(2024, 3, 4, 10)


@pytest.fixture
def cards(spark, scratch):
    """Two cards on each of five days, and one without a day."""
    rows = [(10 * k + i, day, NINE, TEN, e) for k, day in enumerate(DAYS) for i, e in enumerate("ab")] + [(99, None, NINE, None, "a")]
    table = LayeredTable(spark, f"{scratch}/store", "cards", schemas.TIME_CARDS)
    table.change("load", make_cards(spark, rows))
    return table


def _ids(table):
    return sorted(r.id for r in table.read().select("id").collect())


def _files(table):
    return set(glob.glob(f"{table.store}/layers/**/*.parquet", recursive=True))


def test_clearing_days_writes_and_reads_no_cards(cards):
    before, files = _ids(cards), _files(cards)
    branch = cards.branch("cleared")
    for _ in range(2):
        card_tables.clear_days(branch, DAYS[1], DAYS[2])
    card_tables.clear_days(branch, DAYS[4], DAYS[3])  # a reversed range clears nothing
    assert _ids(branch) == [0, 1, 30, 31, 40, 41, 99]
    assert _files(cards) == files and _ids(cards) == before
    assert len(branch.changes()) == 2


def test_a_stopped_change_is_not_seen(cards, monkeypatch):
    before = _ids(cards)
    rows = cards.read().limit(1)
    create = cards.spark.createDataFrame

    def stop(data, schema=None, **options):
        raise RuntimeError("stopped after the rows were written")

    monkeypatch.setattr(cards.spark, "createDataFrame", stop)
    with pytest.raises(RuntimeError):
        cards.change("append", rows, clear=[(DAYS[0], DAYS[0])])
    monkeypatch.setattr(cards.spark, "createDataFrame", create)
    assert _ids(cards) == before
    cards.change("append", rows, clear=[(DAYS[0], DAYS[0])])
    assert len(_ids(cards)) == len(before) - 1


def test_replacing_days_writes_only_these(spark, cards):
    named = [(7, 1, "c", DAYS[1], NINE, TEN, NINE), (5, 1, "d", DAYS[1], NINE, None, NINE), (6, 1, "d", DAYS[2], None, None, NINE), (8, 1, "d", DAYS[4], NINE, TEN, NINE)]
    corrections = spark.createDataFrame(named, schemas.CARD_CORRECTIONS)
    files, branch = _files(cards), cards.branch("replaced")
    for _ in range(2):
        card_tables.replace_days(branch, corrections, DAYS[1], DAYS[2])
    assert _ids(branch) == [0, 1, 30, 31, 40, 41, 99, 100, 101]
    assert {r.id: r.employee_id for r in branch.read().where("id > 99").collect()} == {100: "d", 101: "c"}
    assert all(f"business_date={DAYS[1]}" in path for path in _files(cards) - files)


def test_lines_are_appended_once(spark, cards):
    branch = cards.branch("imports", card_tables.IMPORTED_CARDS)
    line = "line_id long, employee_id string, business_date date, start_date timestamp_ntz, end_date timestamp_ntz"
    lines = [(3, "x", DAYS[0], NINE, TEN), (1, "y", DAYS[1], NINE, None)]
    for given in (lines, lines, [*lines, (2, "z", DAYS[0], NINE, TEN)]):
        card_tables.append_lines(branch, spark.createDataFrame(given, line))
    added = branch.read().where("line_id IS NOT NULL").collect()
    assert {(r.line_id, r.id, r.employee_id) for r in added} == {(1, 100, "y"), (3, 101, "x"), (2, 102, "z")}
    assert len(branch.changes()) == 3 and len(_ids(branch)) == 14


# Made-up batches: the second clears a day that the first one filled, the third names no employee.
BATCHES = [
    (1, 1, "a", DAYS[0], NINE, TEN, datetime(2024, 3, 6)),
    (2, 1, "a", DAYS[1], NINE, TEN, datetime(2024, 3, 6)),
    (9, 1, "c", DAYS[1], NINE, TEN, datetime(2024, 3, 6)),
    (3, 2, "a", DAYS[0], None, None, datetime(2024, 3, 7)),
    (4, 3, None, DAYS[0], NINE, TEN, datetime(2024, 3, 8)),
    (5, 4, "b", DAYS[0], NINE, TEN, datetime(2024, 3, 9)),
]
AUDIT = [(1, 3, 2, 3), (2, 1, 1, 0), (3, 0, 0, 0), (4, 1, 1, 1)]


def _audit(applied):
    return [(b.batch_id, c["employee_days"], c["cards_removed"], c["cards_added"]) for b, c in applied]


def _corrected(spark, cards, rows):
    merged = apply_card_corrections(cards.read(), spark.createDataFrame(rows, schemas.CARD_CORRECTIONS))
    return sorted((r.source, r.source_id) for r in merged.collect())


def test_a_stopped_run_goes_on_with_the_next_batch(spark, cards, monkeypatch):
    corrections = spark.createDataFrame(BATCHES, schemas.CARD_CORRECTIONS)
    apply, started = card_tables._apply_batch, []

    def stop_at_third(table, batch, change):
        started.append(change.split()[1])
        if len(started) == 3:
            raise RuntimeError("stopped")
        apply(table, batch, change)

    monkeypatch.setattr(card_tables, "_apply_batch", stop_at_third)
    with pytest.raises(RuntimeError):
        card_tables.apply_batches(cards, corrections)
    assert _audit(card_tables.apply_batches(cards, corrections)) == AUDIT
    assert _audit(card_tables.apply_batches(cards, corrections)) == AUDIT
    assert started == ["1", "2", "3", "3", "4"]
    table = cards.branch("corrected_cards", card_tables.CORRECTED_CARDS)
    found = sorted((r.source or "card", r.id) for r in table.read().collect())
    assert found == _corrected(spark, cards, BATCHES)


def test_a_batch_that_arrives_late_is_applied_in_its_place(spark, cards):
    later = [row for row in BATCHES if row[1] != 2]
    card_tables.apply_batches(cards, spark.createDataFrame(later, schemas.CARD_CORRECTIONS))
    for _ in range(2):
        assert _audit(card_tables.apply_batches(cards, spark.createDataFrame(BATCHES, schemas.CARD_CORRECTIONS))) == AUDIT


def test_jobs_may_be_repeated_and_follow_new_files(spark, scratch):
    source = f"{scratch}/in"
    make_cards(spark, [(1, DAYS[0], NINE, TEN, " A "), (1, DAYS[0], NINE, TEN, " A ")]).write.parquet(f"{source}/time_cards.parquet")
    text = [(4, " B", "3/2/2024", "3/2/2024 8:00", None, None), (5, "b", "never", "", None, None)]
    spark.createDataFrame(text, schemas.CARD_IMPORTS).write.parquet(f"{source}/card_imports.parquet")
    spark.createDataFrame([("a",), ("b",)], schemas.ROSTER).write.parquet(f"{source}/roster.parquet")
    out = f"{scratch}/out"
    for _ in range(2):
        assert [(r.id, r.employee_id) for r in card_jobs.load_time_cards(spark, source, out_dir=out).collect()] == [(1, "a")]
        appended = import_jobs.append_time_cards(spark, source, out_dir=out).collect()
        assert sorted((r.id, r.employee_id) for r in appended) == [(1, "a"), (2, "b")]
    make_cards(spark, [(7, DAYS[0], NINE, TEN, "c")]).write.mode("append").parquet(f"{source}/time_cards.parquet")
    assert sorted(r.id for r in import_jobs.append_time_cards(spark, source, out_dir=out).collect()) == [1, 7, 8]
    assert card_jobs.delete_date_range(spark, source, lo=DAYS[0], hi=DAYS[0], out_dir=out).count() == 0

    first, again, other = (
        sorted(operations.generate_time_cards(spark, source, end=date(2024, 1, 3), seed=seed, out_dir=out).collect()) for seed in (1, 1, 2)
    )
    assert first == again and not {r.id for r in first} & {r.id for r in other}
    assert tables.largest_card_id(spark, source) == 7


def test_many_batches_share_one_layer(spark, cards):
    """Later batches for the same day see what the ones before them left; the number of layers does not follow theirs."""
    rows = [(100 + n, n, "a", DAYS[n % 2], NINE, TEN if n % 3 else None, datetime(2024, 3, 6, n)) for n in range(12)]
    applied = card_tables.apply_batches(cards, spark.createDataFrame(rows, schemas.CARD_CORRECTIONS))
    assert _audit(applied) == [(n, 1, 1, 1) for n in range(12)]
    table = cards.branch("corrected_cards", card_tables.CORRECTED_CARDS)
    assert len({change.layer for change in table.changes()}) == 2
    assert sorted((r.source or "card", r.id) for r in table.read().collect()) == _corrected(spark, cards, rows)
