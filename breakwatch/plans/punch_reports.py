"""Reports for sites that record clock punches instead of time cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breakwatch.operators import compliance
from breakwatch.operators import punches as punch_ops
from breakwatch.operators.sessions import profile_cards
from breakwatch.sources import tables
from breakwatch.sources.sinks import output_path, write_and_read


def punches_to_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive work and break slots per employee-day; each day's last slot stays open."""
    return punch_ops.punches_to_slots(tables.clock_punches(spark, tables_dir))


def punches_to_cards(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Closed work cards built from the punches, written to a card table."""
    cards = punch_ops.punches_to_cards(tables.clock_punches(spark, tables_dir))
    return write_and_read(
        spark, cards, output_path(spark, "punch_cards", out_dir, tables_dir), partition_by=["business_date"]
    )


def dedupe_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The punch stream without re-sent copies and double taps."""
    return punch_ops.dedupe_punches(tables.clock_punches(spark, tables_dir))


def infer_punch_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each punch's kind inferred from its position in the day, against the recorded kind."""
    return punch_ops.infer_punch_kinds(tables.clock_punches(spark, tables_dir))


def punch_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee-day: punch counts by kind, first and last punch, clocked out or not."""
    distinct = tables.one_row_per(tables.clock_punches(spark, tables_dir), "punch_id")
    return punch_ops.punch_day_summary(distinct)


def punch_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily break-violation counts over the work cards derived from punches."""
    punches = tables.clock_punches(spark, tables_dir)
    cards = punch_ops.punches_to_cards(punches)
    profiled = profile_cards(cards.withColumnRenamed("card_id", "id"), distinct_on=None, group_source=punches)
    return compliance.daily_violations(profiled, tables.break_rules(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names.
PUNCHES_CTE_SQL = """
WITH p AS (
    SELECT DISTINCT punch_id, lower(trim(employee_id)) AS employee_id, business_date, punch_ts,
           is_break, recorded_at
    FROM clock_punches
),
s AS (
    SELECT *, lead(punch_ts) OVER (PARTITION BY employee_id, business_date ORDER BY punch_ts, punch_id) AS nxt,
           lag(punch_ts) OVER (PARTITION BY employee_id, business_date ORDER BY punch_ts, punch_id) AS prv_ts,
           lag(is_break) OVER (PARTITION BY employee_id, business_date ORDER BY punch_ts, punch_id) AS prv_kind,
           lag(punch_id) OVER (PARTITION BY employee_id, business_date ORDER BY punch_ts, punch_id) AS prv_id,
           row_number() OVER (PARTITION BY employee_id, business_date ORDER BY punch_ts, punch_id) AS pos
    FROM p
)
"""

PUNCHES_TO_SLOTS_SQL = (
    PUNCHES_CTE_SQL
    + """
SELECT punch_id AS slot_id, employee_id, business_date, punch_ts AS slot_start, nxt AS slot_end, is_break
FROM s
"""
)

PUNCH_CARDS_SQL = """
SELECT punch_id AS card_id, employee_id, business_date, punch_ts AS start_date,
       CASE WHEN nxt IS NULL OR nxt <= punch_ts THEN CAST(business_date AS TIMESTAMP) + INTERVAL 22 HOUR
            ELSE nxt END AS end_date
FROM s WHERE is_break = 0
"""

PUNCHES_TO_CARDS_SQL = PUNCHES_CTE_SQL + PUNCH_CARDS_SQL

DEDUPE_PUNCHES_SQL = (
    PUNCHES_CTE_SQL
    + """
SELECT punch_id, employee_id, business_date, punch_ts, is_break, recorded_at FROM s
WHERE NOT coalesce(prv_id IS NOT NULL AND prv_kind IS NOT DISTINCT FROM is_break
                   AND epoch_us(punch_ts) - epoch_us(prv_ts) <= 60000000, false)
"""
)

INFER_PUNCH_KINDS_SQL = (
    PUNCHES_CTE_SQL
    + """
SELECT punch_id, employee_id, business_date,
       CAST(CASE WHEN pos % 2 = 0 THEN 1 ELSE 0 END AS INTEGER) AS inferred_is_break, is_break,
       is_break = CASE WHEN pos % 2 = 0 THEN 1 ELSE 0 END AS agrees
FROM s
"""
)

PUNCH_DAY_SUMMARY_SQL = (
    PUNCHES_CTE_SQL
    + """
SELECT employee_id, business_date, CAST(count(*) AS BIGINT) AS punches,
       CAST(count(*) FILTER (WHERE is_break = 0) AS BIGINT) AS work_punches,
       CAST(count(*) FILTER (WHERE is_break = 1) AS BIGINT) AS break_punches,
       CAST(count(*) FILTER (WHERE is_break IS NULL) AS BIGINT) AS unknown_punches,
       min(punch_ts) AS first_punch, max(punch_ts) AS last_punch,
       nullif(arg_max(coalesce(is_break, -1), (punch_ts, punch_id)), -1) = 1 AS clocked_out
FROM p GROUP BY employee_id, business_date
"""
)

PUNCH_VIOLATION_REPORT_SQL = (
    PUNCHES_CTE_SQL
    + ", cards AS ("
    + PUNCH_CARDS_SQL
    + """
),
prof AS (
    SELECT *,
        date_diff('minute', end_date, lead(start_date) OVER w) AS break_minutes,
        (date_diff('minute', start_date, end_date)::BIGINT * 1000000) // 60 AS session_micro,
        sum((date_diff('minute', start_date, end_date)::BIGINT * 1000000) // 60)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_micro
    FROM cards
    WINDOW w AS (PARTITION BY employee_id, business_date ORDER BY start_date NULLS FIRST, card_id)
),
prof2 AS (SELECT *, coalesce(prior_micro, 0) + session_micro AS total_micro FROM prof),
rules AS (
    SELECT id AS rule_id, min_break_minutes,
           (break_required_after * 1000000)::BIGINT AS after_micro,
           ((break_required_after + take_break_within) * 1000000)::BIGINT AS deadline_micro
    FROM break_rules
)
SELECT p.employee_id, p.business_date, CAST(count(r.rule_id) AS INTEGER) AS violations
FROM prof2 p LEFT JOIN rules r ON
    p.prior_micro <= r.after_micro AND r.after_micro <= p.total_micro
    AND (p.total_micro > r.deadline_micro
         OR coalesce(p.break_minutes, r.min_break_minutes) < r.min_break_minutes)
GROUP BY p.employee_id, p.business_date
"""
)
