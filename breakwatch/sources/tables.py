"""Typed scans of the input tables.

Every table lives as ``<tables_dir>/<name>.parquet``.  Readers pass the
declared schema instead of inferring one, normalise employee ids the same way
everywhere, and leave all other values exactly as delivered: open, inverted,
overlapping and past-midnight cards are legal input and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch import schemas
from breakwatch.functions.ids import normalize_employee


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """Scan one Parquet table with its declared schema."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def raw_time_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time cards exactly as delivered (re-deliveries and raw id spellings kept)."""
    return read_table(spark, tables_dir, "time_cards", schemas.TIME_CARDS)


def time_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time cards with normalised employee ids; re-deliveries of an id are NOT yet collapsed.

    Jobs that order cards per employee-day collapse copies inside their own
    window pass (copies share every value, so they sort next to each other),
    which saves a shuffle on ``id``.  ``load_time_cards`` collapses them
    explicitly for jobs that need one row per id without ordering.
    """
    raw = raw_time_cards(spark, tables_dir)
    return raw.withColumn("employee_id", normalize_employee(F.col("employee_id")))


def one_row_per(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: rows sharing it are exact copies, so a plain distinct collapses them.

    The tables promise that rows equal in their id are copies.  ``distinct``
    plans as a hash aggregate with map-side combining, so a heavily
    re-delivered row never lands whole on one task.
    """
    return df.distinct()


def load_time_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card id, employee ids normalised, every other value as delivered."""
    return one_row_per(time_cards(spark, tables_dir), "id").select(*schemas.TIME_CARDS.fieldNames())


def largest_card_id(spark: SparkSession, tables_dir: str) -> int:
    """The largest card id, 0 without cards; copies do not matter, so only the id column is scanned."""
    return raw_time_cards(spark, tables_dir).agg(F.max("id")).first()[0] or 0


def break_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table; a rule repeating another under a new id stays a separate rule."""
    return read_table(spark, tables_dir, "break_rules", schemas.BREAK_RULES)


def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known employee ids, normalised."""
    r = read_table(spark, tables_dir, "roster", schemas.ROSTER)
    return (
        r.select(normalize_employee(F.col("employee_id")).alias("employee_id"))
        .where(F.col("employee_id").isNotNull())
        .distinct()
    )


def raw_clock_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "clock_punches", schemas.CLOCK_PUNCHES)


def clock_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punches with normalised employee ids; re-sent copies of a punch_id are not yet collapsed."""
    raw = raw_clock_punches(spark, tables_dir)
    return raw.withColumn("employee_id", normalize_employee(F.col("employee_id")))


def card_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_imports", schemas.CARD_IMPORTS)


def card_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correction rows, one per correction_id (a batch delivered twice counts once)."""
    raw = read_table(spark, tables_dir, "card_corrections", schemas.CARD_CORRECTIONS)
    return one_row_per(raw.withColumn("employee_id", normalize_employee(F.col("employee_id"))), "correction_id")
