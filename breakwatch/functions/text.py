"""Parsing of card dates and times delivered as text.

Accepted date text: ``M/d/yyyy`` (one- or two-digit month and day) or
``yyyy-MM-dd``.  Accepted time text: ``M/d/yyyy H:mm``, ``M/d/yyyy``
(midnight), ``yyyy-MM-dd HH:mm:ss`` or the same with ``T`` between date and
time.  Values are trimmed of spaces and tabs first.

Each accepted layout is recognised by an anchored pattern and rewritten to
ISO text, which ``try_cast`` turns into a DATE or TIMESTAMP_NTZ: an
impossible calendar date or clock time becomes NULL instead of failing the
job, and no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts and their ISO rewrites.
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
US_DATE_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
ISO_DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})\z"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def parse_date_text(text: Column) -> Column:
    """A DATE from accepted date text; NULL when empty, malformed or impossible."""
    t = strip_blanks(text)
    iso = (
        F.when(t.rlike(US_DATE), F.regexp_replace(t, US_DATE, "$3-$1-$2"))
        .when(t.rlike(ISO_DATE), t)
    )
    return iso.try_cast("date")


def parse_timestamp_text(text: Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ from accepted time text; NULL when empty, malformed or impossible."""
    t = strip_blanks(text)
    iso = (
        F.when(t.rlike(US_DATE_TIME), F.regexp_replace(t, US_DATE_TIME, "$3-$1-$2 $4:$5:00"))
        .when(t.rlike(ISO_DATE_TIME), F.regexp_replace(t, ISO_DATE_TIME, "$1-$2-$3 $4:$5:$6"))
        .when(t.rlike(US_DATE), F.regexp_replace(t, US_DATE, "$3-$1-$2 00:00:00"))
    )
    return iso.try_cast("timestamp_ntz")


def is_blank(text: Column) -> Column:
    """NULL or empty after trimming spaces and tabs."""
    return text.isNull() | (strip_blanks(text) == F.lit(""))
