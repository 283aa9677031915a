"""Zone-free time arithmetic on wall-clock (TIMESTAMP_NTZ) columns.

Minutes are counted as minute boundaries crossed (both ends truncated to the
minute), and hours are kept as exact integer micro-hours: minutes * 10^6 / 60
truncated toward zero.  Working in integers keeps every comparison exact and
avoids the session time zone entirely, so results do not depend on where or
with which zone setting the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 1_000_000


def epoch_minute(ts: Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts`` truncated to the minute."""
    return (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(1440)
        + F.hour(ts).cast("long") * F.lit(60)
        + F.minute(ts).cast("long")
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Signed count of minute boundaries from ``start`` to ``end``; NULL if either is NULL."""
    return epoch_minute(end) - epoch_minute(start)


def minutes_to_micro_hours(minutes: Column) -> Column:
    """Exact hours for a minute count, as micro-hours truncated toward zero (long).

    The division runs in decimal arithmetic (11 fractional digits, far more than
    the 1/60 steps need) and the cast to long truncates toward zero, like SQL
    integer division.
    """
    scaled = (minutes.cast("long") * F.lit(MICROS_PER_HOUR)).cast("decimal(20,0)")
    return (scaled / F.lit(60)).cast("long")


def micro_hours_to_decimal(micro: Column, precision: int = 18) -> Column:
    """Micro-hours (long) as a decimal(precision, 6) number of hours, exactly."""
    return (micro.cast(f"decimal({precision},0)") / F.lit(MICROS_PER_HOUR)).cast(
        f"decimal({precision},6)"
    )


def hours_to_micro_hours(hours: Column) -> Column:
    """A decimal number of hours (scale <= 6) as exact micro-hours (long)."""
    return (hours.cast("decimal(20,6)") * F.lit(MICROS_PER_HOUR)).cast("long")


def at_hour(day: Column, hour: int) -> Column:
    """Wall-clock timestamp ``hour``:00 on date ``day`` (NULL for a NULL date)."""
    return F.timestamp_add("HOUR", F.lit(hour), day.cast("timestamp_ntz"))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, iso_weekday(day) - F.lit(1))


def iso_weekday(day: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(day) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock value ``ts``, zone-free."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(ts.cast("date")).cast("long") * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )
