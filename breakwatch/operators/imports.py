"""Time cards delivered as text lines: parsing, quarantine of unreadable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakwatch.functions.ids import normalize_employee
from breakwatch.functions.text import is_blank, parse_date_text, parse_timestamp_text, strip_blanks


def _parsed(lines: DataFrame) -> DataFrame:
    # Parse once per field, then classify the line from the parsed columns.
    parsed = lines.select(
        "line_id",
        normalize_employee(strip_blanks(F.col("employee_id"))).alias("employee_id"),
        parse_date_text(F.col("business_date")).alias("_day"),
        parse_timestamp_text(F.col("start_text")).alias("_start"),
        parse_timestamp_text(F.col("end_text")).alias("_end_parsed"),
        is_blank(F.col("start_text")).alias("_no_start"),
        is_blank(F.col("end_text")).alias("_no_end"),
        F.col("start_text").alias("raw_start"),
        F.col("end_text").alias("raw_end"),
    )
    reason = (
        F.when(F.col("_day").isNull(), F.lit("business_date"))
        .when(F.col("_no_start") | F.col("_start").isNull(), F.lit("start"))
        .when(~F.col("_no_end") & F.col("_end_parsed").isNull(), F.lit("end"))
    )
    return parsed.withColumn("_reason", reason).withColumn(
        "_end", F.when(~F.col("_no_end"), F.col("_end_parsed"))
    )


def import_card_text(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed cards (an empty end means an open card)."""
    return (
        _parsed(lines)
        .where(F.col("_reason").isNull())
        .select(
            "line_id",
            "employee_id",
            F.col("_day").alias("business_date"),
            F.col("_start").alias("start_date"),
            F.col("_end").alias("end_date"),
        )
    )


def card_import_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with the first failing field and the raw texts."""
    return (
        _parsed(lines)
        .where(F.col("_reason").isNotNull())
        .select("line_id", F.col("_reason").alias("reason"), "raw_start", "raw_end")
    )
