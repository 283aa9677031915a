"""Structured Streaming jobs over arriving cards and punches.

Each job reads its input folder as a file stream, processes micro-batches
with ``foreachBatch`` and keeps its progress in a checkpoint under the shared
folder, so a restarted query resumes after the last committed batch.  With
``available_now`` (the default) the query processes everything present and
stops, which is how a scheduled catch-up run uses it; without it the query
keeps running and picks up new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch import schemas
from breakwatch.functions.ids import normalize_employee
from breakwatch.operators import compliance
from breakwatch.operators.due_times import break_due_times
from breakwatch.operators.punches import punches_to_cards
from breakwatch.operators.sessions import KEYS, profile_cards
from breakwatch.plans.punch_reports import PUNCHES_TO_CARDS_SQL
from breakwatch.sources.layered import LayeredTable
from breakwatch.sources.tables import break_rules, table_path
from breakwatch.streaming.incremental import (
    append_new_rows,
    read_if_exists,
    refresh_dates,
    state_folder,
)
from breakwatch.sources.sinks import is_folder, read_written, use_shared_checkpoints

def _file_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None) -> DataFrame:
    """A file stream of one table: the folder ``<name>.parquet`` when it is one, else the
    files named ``<name>.parquet`` directly under ``tables_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    source = table_path(tables_dir, name)
    if is_folder(spark, source):
        return reader.parquet(source)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool, mode: str = "append") -> None:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def _card_batch(batch: DataFrame) -> DataFrame:
    return batch.withColumn("employee_id", normalize_employee(F.col("employee_id")))


def streaming_card_ingest(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest arriving time cards into a card table partitioned by business date, one row per id."""
    folder = state_folder(spark, "streams/card_ingest", tables_dir, out_dir)
    table = f"{folder}/time_cards"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(spark, _card_batch(batch), table, "id", schemas.TIME_CARDS)

    stream = _file_stream(spark, tables_dir, "time_cards", schemas.TIME_CARDS, max_files_per_trigger)
    _run(stream, handle, f"{folder}/_checkpoint", available_now)
    return read_if_exists(spark, table, schemas.TIME_CARDS) or spark.createDataFrame([], schemas.TIME_CARDS)


def streaming_daily_violations(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-employee-day violation counts current as cards arrive, late cards included.

    Each batch lands in the card table, then every business date it touched
    is recounted from all cards of that date and its partition replaced.
    """
    folder = state_folder(spark, "streams/daily_violations", tables_dir, out_dir)
    cards_table, counts_table = f"{folder}/time_cards", f"{folder}/daily_violations"
    rules = spark.read.schema(schemas.BREAK_RULES).parquet(table_path(tables_dir, "break_rules"))

    def count(cards: DataFrame) -> DataFrame:
        return compliance.daily_violations(profile_cards(cards, distinct_on=None), rules)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates, with_null = append_new_rows(spark, _card_batch(batch), cards_table, "id", schemas.TIME_CARDS)
        if not dates and not with_null:
            return  # nothing has arrived, and there may be no table yet
        cards = read_written(spark, cards_table, schemas.TIME_CARDS)
        refresh_dates(spark, cards, count, counts_table, dates, with_null)

    stream = _file_stream(spark, tables_dir, "time_cards", schemas.TIME_CARDS, max_files_per_trigger)
    _run(stream, handle, f"{folder}/_checkpoint", available_now)
    return read_if_exists(spark, counts_table, schemas.DAILY_VIOLATIONS) or spark.createDataFrame(
        [], schemas.DAILY_VIOLATIONS
    )


PUNCH_CARD_SCHEMA = schemas.T.StructType(
    [
        schemas.T.StructField("card_id", schemas.T.LongType()),
        schemas.T.StructField("employee_id", schemas.T.StringType()),
        schemas.T.StructField("business_date", schemas.T.DateType()),
        schemas.T.StructField("start_date", schemas.T.TimestampNTZType()),
        schemas.T.StructField("end_date", schemas.T.TimestampNTZType()),
    ]
)


def streaming_punch_sessions(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Turn arriving punches into work cards, rebuilding each touched day's cards.

    A late punch can split a slot or close an open one, so a touched day is
    rebuilt from all of its punches rather than patched.
    """
    folder = state_folder(spark, "streams/punch_sessions", tables_dir, out_dir)
    punch_table, cards_table = f"{folder}/clock_punches", f"{folder}/punch_cards"

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates, with_null = append_new_rows(
            spark, _card_batch(batch), punch_table, "punch_id", schemas.CLOCK_PUNCHES
        )
        if not dates and not with_null:
            return
        punches = read_written(spark, punch_table, schemas.CLOCK_PUNCHES)
        refresh_dates(spark, punches, punches_to_cards, cards_table, dates, with_null)

    stream = _file_stream(spark, tables_dir, "clock_punches", schemas.CLOCK_PUNCHES, max_files_per_trigger)
    _run(stream, handle, f"{folder}/_checkpoint", available_now)
    return read_if_exists(spark, cards_table, PUNCH_CARD_SCHEMA) or spark.createDataFrame([], PUNCH_CARD_SCHEMA)


DUE_TIMES = schemas.T.StructType(
    [
        schemas.T.StructField("employee_id", schemas.T.StringType()),
        schemas.T.StructField("business_date", schemas.T.DateType()),
        schemas.T.StructField("rule_id", schemas.T.LongType()),
        schemas.T.StructField("due_at", schemas.T.TimestampNTZType()),
        schemas.T.StructField("break_by", schemas.T.TimestampNTZType()),
    ]
)
# Changes after which the table of due times is written anew as one layer.
_CHANGES_UNTIL_COMPACT = 200


def streaming_break_due_times(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tell from arriving punches when each employee becomes due for a break, and by when it must begin.

    The stream's state holds the distinct punches of every employee-day.  A batch hands on the days that it changed with all of
    their punches, so a late one corrects due times given before, and one sent again changes nothing.  A session
    that is still open counts as worked until the closing hour, which gives its due times in advance.
    Each batch enters the table of due times whole and once, also if it is repeated after a stop.
    """
    folder = state_folder(spark, "streams/break_due_times", tables_dir, out_dir)
    table = LayeredTable(spark, f"{folder}/due", "break_due_times", DUE_TIMES)
    rules = break_rules(spark, tables_dir)

    def handle(days: DataFrame, batch_id: int) -> None:
        name, changes = f"batch {batch_id}", table.changes()
        if any(row.change == name for row in changes):
            return
        days = days.checkpoint()
        touched = [row[0] for row in days.select("business_date").distinct().collect()]
        if not touched:
            return
        due = break_due_times(punches_to_cards(days.select(*KEYS, F.inline("punches"))), rules)
        changed = days.select(*[F.col(k).alias(f"_{k}") for k in KEYS])
        same = F.col("employee_id").eqNullSafe(F.col("_employee_id")) & F.col("business_date").eqNullSafe(F.col("_business_date"))
        others = table.read().where(F.col("business_date").isin(touched)).join(changed, same, "left_anti")
        table.change(name, others.unionByName(due), clear=[(day, day) for day in sorted(touched)])
        if len(changes) % _CHANGES_UNTIL_COMPACT == _CHANGES_UNTIL_COMPACT - 1:
            table.compact()

    use_shared_checkpoints(spark)
    punch = F.struct("punch_id", "punch_ts", "is_break")
    stream = _card_batch(_file_stream(spark, tables_dir, "clock_punches", schemas.CLOCK_PUNCHES, max_files_per_trigger))
    days = stream.groupBy(*KEYS).agg(F.collect_set(punch).alias("punches"))
    _run(days, handle, f"{folder}/_checkpoint", available_now, "update")
    return table.read()


# Reference SQL (DuckDB dialect): time between neighbouring starts and ends counts where a session covers it.
BREAK_DUE_TIMES_SQL = f"""
WITH sessions AS (SELECT * FROM ({PUNCHES_TO_CARDS_SQL}) WHERE end_date > start_date),
edges AS (
    SELECT DISTINCT employee_id, business_date, unnest([start_date, end_date]) AS moment FROM sessions
),
pieces AS (
    SELECT *, lead(moment) OVER (PARTITION BY employee_id, business_date ORDER BY moment) AS following FROM edges
),
worked AS (
    SELECT p.*, epoch_us(following) - epoch_us(moment) AS length FROM pieces p
    WHERE EXISTS (FROM sessions s WHERE s.employee_id IS NOT DISTINCT FROM p.employee_id AND s.business_date = p.business_date
                  AND s.start_date <= p.moment AND s.end_date >= p.following)
),
sums AS (
    SELECT *, sum(length) OVER (PARTITION BY employee_id, business_date ORDER BY moment) AS upto FROM worked
),
moments AS (
    SELECT id AS rule_id, greatest(0, break_required_after * 3600000000)::BIGINT AS due,
           CASE WHEN take_break_within IS NOT NULL
                THEN greatest(0, (break_required_after + take_break_within) * 3600000000)::BIGINT END AS latest
    FROM break_rules WHERE break_required_after IS NOT NULL
)
SELECT employee_id, business_date, rule_id,
       min_by(moment + to_microseconds((due - upto + length)::BIGINT), moment) FILTER (WHERE upto >= due) AS due_at,
       min_by(moment + to_microseconds((latest - upto + length)::BIGINT), moment) FILTER (WHERE upto >= latest) AS break_by
FROM sums CROSS JOIN moments GROUP BY ALL HAVING due_at IS NOT NULL
"""
