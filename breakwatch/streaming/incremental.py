"""Keeping card tables and per-day results current as rows arrive.

The building blocks are shared by the streaming jobs and the nightly
incremental refresh:

- ``append_new_rows`` appends the rows of a batch whose id is not yet in the
  target table.  Copies of a row share its business date, so only the
  partitions of the batch's dates are read.  A batch that is replayed after
  a failure therefore adds nothing twice.
- ``refresh_dates`` recomputes a derived per-day table for the business
  dates a batch touched and overwrites exactly those partitions (dynamic
  partition overwrite).  Recomputing is a pure function of the source
  table, so a replay writes the same partitions again.

Both read and write only partitions named by the batch, so their cost
follows the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from breakwatch.sources.tables import one_row_per
from breakwatch.sources.sinks import output_path, read_if_exists, source_tag, write_table

DATE = "business_date"


def state_folder(spark: SparkSession, job: str, source: str, out_dir: str | None = None) -> str:
    """A folder for one job over one source, under ``out_dir`` or the shared folder."""
    return output_path(spark, f"{job}/{source_tag(source)}", out_dir, source)


def touched_dates(batch: DataFrame) -> tuple[list, bool]:
    """Distinct non-NULL business dates of a batch, and whether NULL dates occur.

    A batch spans a bounded number of calendar days, so the list is small.
    """
    rows = batch.select(DATE).distinct().collect()
    dates = [r[0] for r in rows if r[0] is not None]
    return dates, any(r[0] is None for r in rows)


def on_dates(dates: list, with_null: bool) -> Column:
    cond = F.col(DATE).isin(dates) if dates else F.lit(False)
    if with_null:
        cond = cond | F.col(DATE).isNull()
    return cond


def append_new_rows(spark: SparkSession, batch: DataFrame, table: str, key: str, schema: StructType) -> tuple[list, bool]:
    """Append the batch rows whose ``key`` is new to ``table``; return the dates the batch names."""
    distinct = one_row_per(batch, key)
    dates, with_null = touched_dates(distinct)
    if not dates and not with_null:
        return dates, with_null
    existing = read_if_exists(spark, table, schema)
    fresh = distinct
    if existing is not None:
        known = existing.where(on_dates(dates, with_null)).select(DATE, key)
        cond = [distinct[key] == known[key], distinct[DATE].eqNullSafe(known[DATE])]
        fresh = distinct.join(known, cond, "left_anti")
    write_table(fresh.select(*schema.fieldNames()), table, partition_by=[DATE], mode="append")
    return dates, with_null


def refresh_dates(
    spark: SparkSession,
    source: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    target: str,
    dates: list,
    with_null: bool,
) -> None:
    """Recompute ``derive`` over the source rows of the given dates and overwrite those partitions."""
    if not dates and not with_null:
        return
    result = derive(source.where(on_dates(dates, with_null)))
    write_table(result, target, partition_by=[DATE], replace_partitions=True)


HIGH_WATER = StructType.fromJson(
    {"type": "struct", "fields": [{"name": "cutoff", "type": "timestamp_ntz", "nullable": True, "metadata": {}}]}
)


def refresh_daily_violations(
    spark: SparkSession,
    cards: DataFrame,
    rules: DataFrame,
    state_dir: str,
    cutoff,
) -> None:
    """One nightly run: recount the employee-days touched by cards loaded since the last run.

    ``cards`` is the whole card feed with ``loaded_at``; the run sees the
    cards loaded up to ``cutoff``.  Touched employee-days are recounted over all
    of their cards loaded so far and replace their rows; others of the same dates keep theirs.  The
    high-water mark is the newest ``loaded_at`` that was read, never a later time, so cards that
    arrive afterwards are seen by the next run.  It is written last, so a run that stopped
    part-way is simply run again.
    """
    from breakwatch.operators import compliance
    from breakwatch.operators.sessions import profile_cards

    marks = read_if_exists(spark, f"{state_dir}/high_water", HIGH_WATER)
    previous = marks.first()[0] if marks is not None else None
    loaded = cards.where(F.col("loaded_at") <= F.lit(cutoff))
    # Cards at the mark itself are taken again: some with that very time may have arrived later.
    arrived = loaded if previous is None else loaded.where(F.col("loaded_at") >= F.lit(previous))
    newest = arrived.agg(F.max("loaded_at")).first()[0]
    if newest is None:
        return
    touched = arrived.select("employee_id", DATE).distinct()

    def same(rows: DataFrame) -> Column:
        return rows["employee_id"].eqNullSafe(touched["employee_id"]) & rows[DATE].eqNullSafe(touched[DATE])

    # A first run touches every day that it sees.  Later ones read the cards of the touched dates only: the join would
    # shuffle all others too.
    scope = loaded if previous is None else loaded.where(on_dates(*touched_dates(touched))).join(touched, same(loaded), "left_semi")
    counts = compliance.daily_violations(profile_cards(scope), rules)
    table = f"{state_dir}/daily_violations"
    present = read_if_exists(spark, table, counts.schema)
    if present is not None:
        dates = touched.select(F.col(DATE).alias("_date")).distinct()
        on_touched_dates = present.join(dates, present[DATE].eqNullSafe(dates["_date"]), "left_semi")
        counts = counts.unionByName(on_touched_dates.join(touched, same(on_touched_dates), "left_anti"))
    write_table(counts, table, partition_by=[DATE], replace_partitions=True)
    write_table(spark.createDataFrame([(newest,)], HIGH_WATER), f"{state_dir}/high_water")
