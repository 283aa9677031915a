"""The card table, and the changes that are made to it in place.

The loaded cards are one layered table.  Each maintenance job works on a branch
of it, so that it starts from the cards as loaded, copies none of them and writes
only what it adds.  Every change here may be repeated: what has been made is left out.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakwatch import schemas
from breakwatch.operators.identity import assign_ids, id_chunk
from breakwatch.operators.sessions import KEYS
from breakwatch.sources import tables
from breakwatch.sources.layered import SINCE, UNTIL, LayeredTable, files_state
from breakwatch.sources.sinks import output_path

CARD_COLUMNS = ["id", "business_date", "start_date", "end_date", "employee_id"]
# Cards that came from text lines keep the line's id, corrected ones the word "correction".
IMPORTED_CARDS = T.StructType([*schemas.TIME_CARDS, T.StructField("line_id", T.LongType())])
CORRECTED_CARDS = T.StructType([*schemas.TIME_CARDS, T.StructField("source", T.StringType())])


def loaded_cards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> LayeredTable:
    """The card table with the delivered cards; they are loaded again only when their files have changed."""
    table = LayeredTable(spark, output_path(spark, "cards", out_dir, tables_dir), "time_cards", schemas.TIME_CARDS)
    load = f"load {files_state(spark, tables.table_path(tables_dir, 'time_cards'))}"
    changes = table.changes()
    if not changes or changes[-1].change != load:
        table.change(load, tables.load_time_cards(spark, tables_dir), clear=[(None, None)])
    return table


def next_card_id(table: LayeredTable) -> int:
    return (table.read().agg(F.max("id")).first()[0] or 0) + 1


def append_lines(table: LayeredTable, accepted: DataFrame) -> None:
    """Append parsed text cards whose ``line_id`` the table does not have yet, with ids after the largest one."""
    present = table.read().where("line_id IS NOT NULL").select("line_id")
    new = accepted.join(present, "line_id", "left_anti")
    if not new.isEmpty():
        numbered = assign_ids(new, ["line_id"], id_chunk("line_id"), start=next_card_id(table), name="id")
        table.change("append text cards", numbered.select(*CARD_COLUMNS, "line_id"))


def clear_days(table: LayeredTable, lo: date, hi: date) -> None:
    """Remove the cards of the business dates from ``lo`` to ``hi``; no card is read or written."""
    change = f"clear {lo} to {hi}"
    if lo <= hi and table.changes()[-1:] and table.changes()[-1].change != change:
        table.change(change, clear=[(lo, hi)])


def replace_days(table: LayeredTable, corrections: DataFrame, lo: date, hi: date) -> None:
    """Clear the days from ``lo`` to ``hi`` and load the replacement cards for them, in one change.

    Only these days are written.  Ids follow the largest one in the order of ``correction_id``.  The same replacement made twice
    in a row is made once.
    """
    incoming = corrections.where(F.col("business_date").between(F.lit(lo), F.lit(hi)) & F.col("start_date").isNotNull())
    count, digest = incoming.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    change = f"replace {lo} to {hi} by {count} cards, {digest}"
    changes = table.changes()
    if lo > hi or (changes and changes[-1].change == change):
        return
    numbered = assign_ids(incoming, ["correction_id"], id_chunk("correction_id"), start=next_card_id(table), name="id")
    table.change(change, numbered.select(*CARD_COLUMNS), clear=[(lo, hi)])


def _batch_name(batch: Row) -> str:
    return f"batch {batch.batch_id} of {batch.submitted_at}"


def apply_batches(cards: LayeredTable, corrections: DataFrame, name: str = "corrected_cards") -> list[tuple[Row, dict[str, int]]]:
    """Apply correction batches to a branch of ``cards`` one after another, and return each with what it changed.

    A batch replaces the cards of the employee-days that it names.  The rows of all new batches are written in one layer,
    with the batches that add and remove each, and then one batch after another is applied.  The
    counts are part of the logged change, so a stopped run goes on with the first batch that is not in the log.  If a batch
    arrives that belongs before applied ones, those after it are applied again, from the state before it.
    """
    batches = corrections.select("submitted_at", "batch_id").distinct().orderBy("submitted_at", "batch_id").collect()
    names = [_batch_name(batch) for batch in batches]
    table = cards.branch(name, CORRECTED_CARDS)
    loaded = len(table.inherited)
    while True:
        changes = table.changes()
        applied = [row.change for row in changes[loaded:]]
        in_order = next((i for i, (a, b) in enumerate(zip(applied, names)) if a != b), min(len(applied), len(names)))
        if in_order == len(applied):
            break
        table = table.branch(f"{name}/before-{len(batches)}", upto=loaded + in_order)
    if in_order < len(batches):
        prepared = _prepare_batches(table, corrections, batches[in_order:])
        try:
            for batch, change in zip(batches[in_order:], names[in_order:]):
                _apply_batch(prepared, batch, change)
        finally:
            if prepared.applied:
                table.log(prepared.applied)
    return [(batch, row.counts) for batch, row in zip(batches, table.changes()[loaded:])]


@dataclass
class _PreparedBatches:
    """Batches whose rows lie in one layer of the table, and the log entries of those applied so far."""

    first: int
    layer: str
    dates: list[date]
    counts: dict[int, Row]
    applied: list[tuple] = field(default_factory=list)


def _prepare_batches(table: LayeredTable, corrections: DataFrame, batches: list[Row]) -> _PreparedBatches:
    """Write the cards of all dates that the batches name, each with the batch that adds it and the next one for its day."""
    spark, first = table.spark, len(table.changes())
    order = spark.createDataFrame(
        [(b.submitted_at, b.batch_id, first + i) for i, b in enumerate(batches)], f"submitted_at timestamp_ntz, batch_id long, {SINCE} int"
    )
    named = corrections.where(F.col("employee_id").isNotNull()).join(F.broadcast(order), ["submitted_at", "batch_id"])
    in_turn = Window.partitionBy(*KEYS).orderBy(SINCE)
    days = named.select(*KEYS, SINCE).distinct().withColumn(UNTIL, F.lead(SINCE).over(in_turn))
    added = named.where(F.col("start_date").isNotNull()).join(days, [*KEYS, SINCE]).select(
        F.col("correction_id").alias("id"), *CARD_COLUMNS[1:], F.lit("correction").alias("source"), SINCE, UNTIL
    )
    dates = [row[0] for row in days.select("business_date").where("business_date IS NOT NULL").distinct().orderBy("business_date").collect()]
    replaced = days.groupBy(*KEYS).agg(F.min(SINCE).alias(UNTIL))
    present = table.read().where(F.col("business_date").isin(dates)).join(replaced, KEYS, "left")
    layer = table.add_layer(present.unionByName(added, allowMissingColumns=True))

    numbers = spark.read.schema(f"{SINCE} int, {UNTIL} int").parquet(table.layer_path(layer))
    changed = [
        days.select(F.col(SINCE).alias("number"), F.lit("employee_days").alias("what")),
        numbers.select(F.col(UNTIL).alias("number"), F.lit("cards_removed").alias("what")),
        numbers.select(F.col(SINCE).alias("number"), F.lit("cards_added").alias("what")),
    ]
    counts = reduce(DataFrame.union, changed).where("number IS NOT NULL").groupBy("number").agg(
        *[F.count_if(F.col("what") == what).alias(what) for what in ("employee_days", "cards_removed", "cards_added")]
    )
    return _PreparedBatches(first, layer, dates, {row.number: row for row in counts.collect()})


def _apply_batch(prepared: _PreparedBatches, batch: Row, change: str) -> None:
    number = prepared.first + len(prepared.applied)
    found = prepared.counts.get(number)
    counts = {name: found[name] if found else 0 for name in ("employee_days", "cards_removed", "cards_added")}
    # The layer holds all cards of its dates, so the first batch takes these out of the layers before it.
    cleared = [] if prepared.applied else _ranges(prepared.dates)
    prepared.applied.append((number, change, prepared.layer, cleared, counts))


def _ranges(dates: list[date]) -> list[tuple[date, date]]:
    """Sorted dates as ranges without gaps."""
    ranges: list[tuple[date, date]] = []
    for day in dates:
        if ranges and day - ranges[-1][1] == timedelta(days=1):
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
    return ranges
