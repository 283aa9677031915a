"""Declared schemas of the input tables and the default break rules.

Readers enforce these types instead of inferring them, so that a file written
with a slightly different physical type still produces the same plan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

TIME_CARDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

BREAK_RULES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("min_break_minutes", T.IntegerType()),
        T.StructField("break_required_after", T.DecimalType(10, 2)),
        T.StructField("take_break_within", T.DecimalType(10, 2)),
    ]
)

ROSTER = T.StructType([T.StructField("employee_id", T.StringType())])

CLOCK_PUNCHES = T.StructType(
    [
        T.StructField("punch_id", T.LongType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("punch_ts", T.TimestampNTZType()),
        T.StructField("is_break", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

CARD_IMPORTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("business_date", T.StringType()),
        T.StructField("start_text", T.StringType()),
        T.StructField("end_text", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

CARD_CORRECTIONS = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

# The three break rules a new rule table is seeded with:
# (id, min_break_minutes, break_required_after hours, take_break_within hours).
DEFAULT_RULES = [
    (1, 30, Decimal("6.00"), Decimal("5.00")),
    (2, 30, Decimal("9.00"), Decimal("9.00")),
    (3, 30, Decimal("12.00"), Decimal("11.00")),
]

# Hour of the business date at which open or non-positive cards are closed.
CLOSING_HOUR = 22

# Result schema of the daily violation counts.
DAILY_VIOLATIONS = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("violations", T.IntegerType()),
    ]
)
