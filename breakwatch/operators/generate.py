"""Reproducible synthetic time cards for a roster and a date range.

For each employee and date d, with n = 3 or 4 draws and positive weights
w_1..w_n, the offsets o_i = 480 * w_i / sum(w) minutes (truncated) are added
to 08:00 and sorted.  The work cards are [08:00, o1] and [o2, o3], plus
[o4, 22:00] when n = 4; a card whose end is not after its start is closed at
22:00.  Every draw is a hash of (seed, employee, date, draw number), so each
employee-day is generated on its own, in any partitioning, identically on
retries — and the whole table is one narrow, shuffle-free projection over
roster x dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakwatch.functions.ids import seeded_hash32
from breakwatch.functions.timecalc import at_hour
from breakwatch.schemas import CLOSING_HOUR

WORKDAY_MINUTES = 480
OPENING_HOUR = 8


def date_spine(start: date | None, end: date | None) -> Column:
    """Array of the dates from start to end inclusive; empty when start is NULL or after end.

    A missing end means the current date.
    """
    lo = F.lit(start).cast("date")
    hi = F.lit(end).cast("date") if end is not None else F.current_date()
    return F.when(lo.isNotNull() & (lo <= hi), F.sequence(lo, hi)).otherwise(
        F.array().cast("array<date>")
    )


def generate_time_cards(
    employees: DataFrame, start: date | None, end: date | None = None, seed: int = 42
) -> DataFrame:
    """Synthetic cards for each distinct employee id over [start, end].

    ``employees`` has one column ``employee_id``.  Ids are
    ``(employee position * days + day index) * 3 + card number``, distinct by
    construction; employee positions come from a distributed numbering.
    """
    from breakwatch.operators.identity import assign_ids

    emp = employees.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    # Prefixes of a string never decrease along string order: a valid chunk.
    numbered = assign_ids(emp, ["employee_id"], F.substring("employee_id", 1, 3), start=0, name="_emp")
    # Few employees make very many cards: without a fixed number of partitions, these would all come from the few that hold a roster.
    spread = numbered.repartition(int(employees.sparkSession.conf.get("spark.sql.shuffle.partitions")), "employee_id")
    days = spread.select("employee_id", "_emp", F.posexplode(date_spine(start, end)).alias("_day_idx", "business_date"))
    n_days = F.lit(0) if start is None else F.datediff(
        F.lit(end).cast("date") if end is not None else F.current_date(), F.lit(start).cast("date")
    ) + F.lit(1)

    emp_col, day_col = F.col("employee_id"), F.col("business_date")
    draws = F.when(seeded_hash32(seed, F.lit("n"), emp_col, day_col) % 2 == 0, F.lit(3)).otherwise(F.lit(4))
    weights = F.transform(
        F.sequence(F.lit(1), draws), lambda i: seeded_hash32(seed, F.lit("w"), emp_col, day_col, i) + F.lit(1)
    )
    with_w = days.withColumn("_w", weights).withColumn(
        "_sum", F.aggregate(F.col("_w"), F.lit(0).cast("long"), lambda acc, x: acc + x)
    )

    def minutes(x: Column) -> Column:
        scaled = x * F.lit(WORKDAY_MINUTES)
        return ((scaled - F.pmod(scaled, F.col("_sum"))) / F.col("_sum")).cast("int")

    offsets = with_w.withColumn("_o", F.array_sort(F.transform(F.col("_w"), minutes)))
    opening = at_hour(day_col, OPENING_HOUR)
    closing = at_hour(day_col, CLOSING_HOUR)

    def at(i: int) -> Column:
        return F.timestamp_add("MINUTE", F.col("_o")[i], opening)

    cards = F.array(
        F.struct(F.lit(0).alias("k"), opening.alias("s"), at(0).alias("e")),
        F.struct(F.lit(1).alias("k"), at(1).alias("s"), at(2).alias("e")),
        F.struct(F.lit(2).alias("k"), F.when(F.size("_o") == 4, at(3)).alias("s"), closing.alias("e")),
    )
    exploded = offsets.select(
        "employee_id", "business_date", "_emp", "_day_idx", F.explode(F.filter(cards, lambda c: c["s"].isNotNull())).alias("c")
    )
    end_col = F.when(F.col("c.e") > F.col("c.s"), F.col("c.e")).otherwise(closing)
    return exploded.select(
        ((F.col("_emp") * n_days + F.col("_day_idx")) * F.lit(3) + F.col("c.k")).cast("long").alias("id"),
        "employee_id",
        "business_date",
        F.col("c.s").alias("start_date"),
        end_col.alias("end_date"),
    )
