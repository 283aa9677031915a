"""Jobs that load, inspect and maintain the card and rule tables.

Each function reads the tables under ``tables_dir`` and returns a DataFrame;
jobs that maintain a table also write it (to ``out_dir`` or under the shared
folder) and return what was written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch import schemas
from breakwatch.functions.timecalc import week_start
from breakwatch.operators import cards as card_ops
from breakwatch.operators import compliance
from breakwatch.operators import corrections as corr_ops
from breakwatch.operators.sessions import KEYS, break_list as break_list_op
from breakwatch.operators.sessions import daily_hours as daily_hours_op
from breakwatch.operators.sessions import profile_cards, session_profile as session_profile_op
from breakwatch.plans import card_tables
from breakwatch.sources import tables
from breakwatch.sources.sinks import output_path, read_if_exists, read_written, write_and_read, write_table


# ---------------------------------------------------------------- loading

def load_time_cards(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw cards into the card table: typed, one row per id, partitioned by business date.

    Cards whose files have not changed are not loaded again; changed ones replace the whole table at once.
    """
    return card_tables.loaded_cards(spark, tables_dir, out_dir).read()


def load_break_rules(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Ingest the rule table with its declared types; repeated rules stay separate rows."""
    rules = tables.break_rules(spark, tables_dir)
    return write_and_read(spark, rules, output_path(spark, "break_rules", out_dir, tables_dir))


def preview_cards(spark: SparkSession, tables_dir: str, *, n: int = 100) -> DataFrame:
    """Any ``n`` cards of the card table, for a quick look (no ordering implied).

    The first rows usually hold enough different cards, so only they are read.  Where they are mostly
    copies of each other, the cards come from the whole table.
    """
    cards = tables.time_cards(spark, tables_dir).select(*schemas.TIME_CARDS.fieldNames())
    first = list(dict.fromkeys(cards.take(2 * n)))
    if len(first) < n:
        return tables.load_time_cards(spark, tables_dir).limit(n)
    return spark.createDataFrame(first[:n], cards.schema)


def seed_rules_if_empty(
    spark: SparkSession, tables_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the default rules into the rule table only when it has no rows.

    ``target`` is the rule table's folder; by default the ``break_rules``
    table under ``tables_dir``.  A table that already holds rules is returned unchanged.  Rules are
    appended, so nothing that lies in the folder is removed.
    """
    path = target or tables.table_path(tables_dir, "break_rules")
    current = read_if_exists(spark, path, schemas.BREAK_RULES)
    if current is None or current.isEmpty():
        write_table(spark.createDataFrame(schemas.DEFAULT_RULES, schemas.BREAK_RULES), path, mode="append")
        current = read_written(spark, path, schemas.BREAK_RULES)
    return current


# ---------------------------------------------------------------- hours and sessions

def session_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: its employee-day, bounds, following break, own hours and earlier hours that day."""
    return session_profile_op(tables.time_cards(spark, tables_dir))


def break_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every break between consecutive cards of an employee-day, with its length."""
    return break_list_op(tables.time_cards(spark, tables_dir))


def daily_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked hours, card counts, first start and last end per employee-day."""
    return daily_hours_op(tables.time_cards(spark, tables_dir))


def weekly_hours_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked hours, days and cards per employee per week (weeks start on Monday)."""
    daily = daily_hours(spark, tables_dir).where(
        F.col("employee_id").isNotNull() & F.col("business_date").isNotNull()
    )
    return daily.groupBy("employee_id", week_start(F.col("business_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("worked_hours").cast("decimal(22,6)").alias("worked_hours"),
        F.sum("cards").cast("long").alias("cards"),
    )


def hours_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days and violating days per whole-hour bucket of daily worked hours.

    Hours and counts are two aggregates of the same profiled cards; Spark
    reuses the shuffle below them, and the two per-day results (one row per
    employee-day each) are joined with NULL keys matching.
    """
    from breakwatch.functions.timecalc import MICROS_PER_HOUR

    profiled = profile_cards(tables.time_cards(spark, tables_dir))
    hours = profiled.groupBy(*KEYS).agg(F.sum("_session_micro").alias("_micro"))
    counts = compliance.daily_violations(profiled, tables.break_rules(spark, tables_dir))
    cond = [hours[k].eqNullSafe(counts[k]) for k in KEYS]
    daily = hours.join(counts, cond).select(hours["_micro"], counts["violations"])
    unit = F.lit(MICROS_PER_HOUR)
    bucket = ((F.col("_micro") - F.pmod(F.col("_micro"), unit)) / unit).cast("int")
    return daily.groupBy(bucket.alias("hours_bucket")).agg(
        F.count(F.lit(1)).alias("employee_days"),
        F.count(F.when(F.col("violations") > 0, 1)).alias("violating_days"),
    )


# ---------------------------------------------------------------- card hygiene

def close_open_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with open or non-positive ends closed at 22:00 on their business date."""
    return card_ops.close_open_cards(tables.load_time_cards(spark, tables_dir)).select(
        "id", "business_date", "start_date", "end_date", "employee_id", "closed"
    )


def closed_card_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily violation counts after open and non-positive cards are closed at 22:00."""
    closed = card_ops.close_open_cards(tables.time_cards(spark, tables_dir))
    return compliance.daily_violations(profile_cards(closed), tables.break_rules(spark, tables_dir))


def card_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's defects: open, inverted, zero-length, missing keys, overlaps, odd dates."""
    return card_ops.card_quality_report(tables.time_cards(spark, tables_dir))


def duplicate_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card contents delivered more than once, under the same id or under new ids."""
    return card_ops.duplicate_cards(tables.raw_time_cards(spark, tables_dir))


def dedupe_time_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card table with re-sent copies removed: one card per content, earliest id kept."""
    return card_ops.dedupe_time_cards(tables.time_cards(spark, tables_dir))


def deduped_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily violation counts after re-sent copies are removed (no false short breaks)."""
    cards = tables.time_cards(spark, tables_dir)
    deduped = card_ops.dedupe_time_cards(cards)
    return compliance.daily_violations(
        profile_cards(deduped, distinct_on=None, group_source=cards), tables.break_rules(spark, tables_dir)
    )


def overlapping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid card, how many other cards of its employee-day it overlaps."""
    return card_ops.overlapping_sessions(tables.time_cards(spark, tables_dir))


def merge_overlapping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee-day, the blocks of time covered by at least one card."""
    return card_ops.merge_overlapping_sessions(tables.time_cards(spark, tables_dir))


def employee_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling under which each employee id was delivered, with row counts."""
    raw = tables.one_row_per(tables.raw_time_cards(spark, tables_dir), "id")
    return card_ops.employee_id_variants(raw)


def rule_table_check(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Validate the rule table; the result is written beside it."""
    check = card_ops.rule_table_check(tables.break_rules(spark, tables_dir))
    return write_and_read(spark, check, output_path(spark, "break_rules_check", out_dir, tables_dir))


def business_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards starting on another calendar day than their business date."""
    return card_ops.business_date_mismatch(tables.load_time_cards(spark, tables_dir))


def unknown_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids on cards that are missing from the roster."""
    return card_ops.unknown_employees(
        tables.load_time_cards(spark, tables_dir), tables.roster(spark, tables_dir)
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date: cards, late cards and the longest delay in days."""
    return card_ops.late_arrivals(tables.load_time_cards(spark, tables_dir))


def roster_day_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster employee on every date of the card span, with that day's card count."""
    return card_ops.roster_day_grid(
        tables.roster(spark, tables_dir), tables.load_time_cards(spark, tables_dir)
    )


# ---------------------------------------------------------------- range maintenance

REPLACED_RANGE = (date(2023, 2, 27), date(2023, 2, 28))


def delete_date_range(
    spark: SparkSession,
    tables_dir: str,
    *,
    lo: date = REPLACED_RANGE[0],
    hi: date = REPLACED_RANGE[1],
    out_dir: str | None = None,
) -> DataFrame:
    """Remove every card keyed to a business date in [lo, hi] from the card table, without rewriting it."""
    table = card_tables.loaded_cards(spark, tables_dir, out_dir).branch("time_cards_range_deleted")
    card_tables.clear_days(table, lo, hi)
    return table.read()


def replace_date_range(
    spark: SparkSession,
    tables_dir: str,
    *,
    lo: date = REPLACED_RANGE[0],
    hi: date = REPLACED_RANGE[1],
    out_dir: str | None = None,
) -> DataFrame:
    """Clear [lo, hi] in the card table and load the correction rows of that range instead.

    Days of the range without replacements end up empty for every employee; other days are not written.
    New ids continue after the largest existing id, in correction_id order.
    """
    table = card_tables.loaded_cards(spark, tables_dir, out_dir).branch("time_cards_range_replaced")
    card_tables.replace_days(table, tables.card_corrections(spark, tables_dir), lo, hi)
    return table.read().select(*card_tables.CARD_COLUMNS)


# ---------------------------------------------------------------- corrections

def apply_card_corrections(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Merge correction batches into the card table, replacing whole days, latest batch winning.

    The merged table is a pure function of the cards and the set of
    corrections, so applying the batches again, or after a stop, writes the
    same table.
    """
    merged = corr_ops.apply_card_corrections(
        tables.load_time_cards(spark, tables_dir), tables.card_corrections(spark, tables_dir)
    )
    return write_and_read(
        spark, merged, output_path(spark, "time_cards_corrected", out_dir, tables_dir), partition_by=["business_date"]
    )


def corrected_violation_report(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """The violation report computed over the corrected cards."""
    cards, corrections = tables.time_cards(spark, tables_dir), tables.card_corrections(spark, tables_dir)
    merged = corr_ops.apply_card_corrections(tables.one_row_per(cards, "id"), corrections)
    days = cards.select(*KEYS).unionByName(corrections.select(*KEYS))
    profiled = profile_cards(merged, tie_break=("source", "source_id"), distinct_on=None, group_source=days)
    report = compliance.violation_report(
        compliance.daily_violations(profiled, tables.break_rules(spark, tables_dir))
    )
    written = write_and_read(spark, report, output_path(spark, "corrected_violation_report", out_dir, tables_dir))
    return compliance.violation_report(written)


def corrections_audit(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Apply the correction batches to the card table in submission order; one row per batch with what it changed."""
    cards = card_tables.loaded_cards(spark, tables_dir, out_dir)
    applied = card_tables.apply_batches(cards, tables.card_corrections(spark, tables_dir))
    rows = [(b.batch_id, b.submitted_at, *(c[n] for n in ("employee_days", "cards_removed", "cards_added"))) for b, c in applied]
    return spark.createDataFrame(
        rows, "batch_id long, submitted_at timestamp_ntz, employee_days long, cards_removed long, cards_added long"
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names.
LOADED_CARDS_CTE_SQL = """
WITH loaded AS (
    SELECT DISTINCT id, business_date, start_date, end_date,
           lower(trim(employee_id)) AS employee_id, loaded_at
    FROM time_cards
)
"""

LOAD_TIME_CARDS_SQL = LOADED_CARDS_CTE_SQL + "SELECT * FROM loaded"

LOAD_BREAK_RULES_SQL = "SELECT * FROM break_rules"

DAILY_HOURS_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
SELECT employee_id, business_date, CAST(count(*) AS BIGINT) AS cards,
       CAST(count(*) FILTER (WHERE start_date IS NOT NULL AND end_date IS NULL) AS BIGINT) AS open_cards,
       CAST(CAST(sum((date_diff('minute', start_date, end_date)::BIGINT * 1000000) // 60) AS DECIMAL(18,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS worked_hours,
       min(start_date) AS first_start, max(end_date) AS last_end
FROM loaded GROUP BY employee_id, business_date
"""
)

WEEKLY_HOURS_BY_EMPLOYEE_SQL = (
    "WITH dh AS ("
    + DAILY_HOURS_SQL
    + """)
SELECT employee_id, CAST(date_trunc('week', business_date) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS days, CAST(sum(worked_hours) AS DECIMAL(22,6)) AS worked_hours,
       CAST(sum(cards) AS BIGINT) AS cards
FROM dh WHERE employee_id IS NOT NULL AND business_date IS NOT NULL GROUP BY 1, 2
"""
)

CLOSE_OPEN_CARDS_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
SELECT id, business_date, start_date,
       CASE WHEN start_date IS NOT NULL AND (end_date IS NULL OR end_date <= start_date)
            THEN CAST(business_date AS TIMESTAMP) + INTERVAL 22 HOUR ELSE end_date END AS end_date,
       employee_id,
       start_date IS NOT NULL AND (end_date IS NULL OR end_date <= start_date) AS closed
FROM loaded
"""
)

CARD_QUALITY_REPORT_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
SELECT id,
       coalesce(start_date IS NOT NULL AND end_date IS NULL, false) AS open,
       coalesce(end_date < start_date, false) AS inverted,
       coalesce(end_date = start_date, false) AS zero_length,
       start_date IS NULL AS no_start,
       employee_id IS NULL AS no_employee,
       business_date IS NULL AS no_business_date,
       coalesce(CAST(end_date AS DATE) > business_date, false) AS past_midnight,
       coalesce(CAST(start_date AS DATE) <> business_date, false) AS off_date,
       coalesce(lag(end_date) OVER (PARTITION BY employee_id, business_date
                                    ORDER BY start_date NULLS FIRST, id) > start_date, false)
           AS overlaps_previous
FROM loaded
"""
)

DUPLICATE_CARDS_SQL = """
SELECT lower(trim(employee_id)) AS employee_id, business_date, start_date, end_date,
       CAST(count(DISTINCT id) AS BIGINT) AS ids, CAST(count(*) AS BIGINT) AS deliveries,
       min(id) AS first_id, min(loaded_at) AS first_loaded_at
FROM time_cards GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

DEDUPE_TIME_CARDS_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
SELECT min(id) AS id, business_date, start_date, end_date, employee_id, arg_min(loaded_at, id) AS loaded_at
FROM loaded GROUP BY employee_id, business_date, start_date, end_date
"""
)

VALID_CARDS_CTE_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
, valid AS (
    SELECT * FROM loaded
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date
)
"""
)

OVERLAPPING_SESSIONS_SQL = (
    VALID_CARDS_CTE_SQL
    + """
SELECT a.id, a.employee_id, a.business_date,
       CAST(count(b.id) AS BIGINT) AS overlaps
FROM valid a LEFT JOIN valid b
  ON a.employee_id IS NOT DISTINCT FROM b.employee_id
 AND a.business_date IS NOT DISTINCT FROM b.business_date
 AND a.id <> b.id AND a.start_date < b.end_date AND b.start_date < a.end_date
GROUP BY a.id, a.employee_id, a.business_date
"""
)

MERGE_OVERLAPPING_SESSIONS_SQL = (
    VALID_CARDS_CTE_SQL
    + """
, ordered AS (
    SELECT *, max(end_date) OVER (PARTITION BY employee_id, business_date
                                  ORDER BY start_date, end_date, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_end
    FROM valid
), flagged AS (
    SELECT *, sum(CASE WHEN max_end IS NULL OR start_date > max_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY employee_id, business_date ORDER BY start_date, end_date, id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block
    FROM ordered
)
SELECT employee_id, business_date, min(start_date) AS block_start, max(end_date) AS block_end,
       CAST(count(*) AS BIGINT) AS cards
FROM flagged GROUP BY employee_id, business_date, block
"""
)

EMPLOYEE_ID_VARIANTS_SQL = """
WITH raw AS (SELECT DISTINCT id, employee_id FROM time_cards),
c AS (
    SELECT lower(trim(employee_id)) AS employee_id, employee_id AS raw_employee_id,
           CAST(count(*) AS BIGINT) AS cards
    FROM raw WHERE employee_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(count(*) OVER (PARTITION BY employee_id) AS BIGINT) AS spellings FROM c
"""

RULE_TABLE_CHECK_SQL = """
SELECT id,
       min_break_minutes IS NULL AS missing_min_break,
       break_required_after IS NULL AS missing_after,
       take_break_within IS NULL AS missing_within,
       CASE WHEN min(id) OVER (PARTITION BY min_break_minutes, break_required_after, take_break_within) < id
            THEN min(id) OVER (PARTITION BY min_break_minutes, break_required_after, take_break_within) END
           AS duplicate_of,
       CAST(break_required_after + take_break_within AS DECIMAL(11,2)) AS deadline_hours
FROM break_rules
"""

BUSINESS_DATE_MISMATCH_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
SELECT id, employee_id, business_date, start_date,
       CAST(date_diff('day', business_date, CAST(start_date AS DATE)) AS INTEGER) AS day_offset
FROM loaded
WHERE start_date IS NOT NULL AND business_date IS NOT NULL AND CAST(start_date AS DATE) <> business_date
"""
)

UNKNOWN_EMPLOYEES_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
SELECT employee_id, CAST(count(*) AS BIGINT) AS cards, min(business_date) AS first_date,
       max(business_date) AS last_date
FROM loaded
WHERE employee_id IS NOT NULL
  AND employee_id NOT IN (SELECT lower(trim(employee_id)) FROM roster WHERE employee_id IS NOT NULL)
GROUP BY employee_id
"""
)

LATE_ARRIVALS_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
SELECT business_date, CAST(count(*) AS BIGINT) AS cards,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(business_date + 2 AS TIMESTAMP)) AS BIGINT) AS late_cards,
       CAST(max(date_diff('day', business_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_days_late
FROM loaded WHERE business_date IS NOT NULL GROUP BY business_date
"""
)

ROSTER_DAY_GRID_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
, r AS (SELECT DISTINCT lower(trim(employee_id)) AS employee_id FROM roster WHERE employee_id IS NOT NULL),
d AS (
    SELECT CAST(unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS DATE)
           AS business_date
    FROM loaded
),
c AS (SELECT employee_id, business_date, count(*) AS cards FROM loaded GROUP BY 1, 2)
SELECT r.employee_id, d.business_date, CAST(coalesce(c.cards, 0) AS BIGINT) AS cards
FROM r CROSS JOIN d
LEFT JOIN c ON c.employee_id = r.employee_id AND c.business_date = d.business_date
"""
)

DELETE_DATE_RANGE_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
SELECT * FROM loaded
WHERE business_date IS NULL OR business_date < DATE '2023-02-27' OR business_date > DATE '2023-02-28'
"""
)

CORRECTIONS_CTE_SQL = """
, corr AS (
    SELECT DISTINCT correction_id, batch_id, lower(trim(employee_id)) AS employee_id, business_date,
           start_date, end_date, submitted_at
    FROM card_corrections
)
"""

REPLACE_DATE_RANGE_SQL = (
    LOADED_CARDS_CTE_SQL
    + CORRECTIONS_CTE_SQL
    + """
SELECT id, business_date, start_date, end_date, employee_id FROM loaded
WHERE business_date IS NULL OR business_date < DATE '2023-02-27' OR business_date > DATE '2023-02-28'
UNION ALL
SELECT (SELECT max(id) FROM loaded) + row_number() OVER (ORDER BY correction_id) AS id,
       business_date, start_date, end_date, employee_id
FROM corr
WHERE business_date BETWEEN DATE '2023-02-27' AND DATE '2023-02-28' AND start_date IS NOT NULL
"""
)

_MERGED_CTE_SQL = (
    LOADED_CARDS_CTE_SQL
    + CORRECTIONS_CTE_SQL
    + """
, named AS (SELECT * FROM corr WHERE employee_id IS NOT NULL),
win AS (
    SELECT employee_id, business_date, max((submitted_at, batch_id)) AS w
    FROM named GROUP BY employee_id, business_date
),
merged AS (
    SELECT 'card' AS source, l.id AS source_id, l.employee_id, l.business_date, l.start_date, l.end_date
    FROM loaded l
    WHERE NOT EXISTS (SELECT 1 FROM win
                      WHERE win.employee_id = l.employee_id AND win.business_date = l.business_date)
    UNION ALL
    SELECT 'correction', n.correction_id, n.employee_id, n.business_date, n.start_date, n.end_date
    FROM named n JOIN win ON win.employee_id = n.employee_id AND win.business_date = n.business_date
    WHERE (n.submitted_at, n.batch_id) = win.w AND n.start_date IS NOT NULL
)
"""
)

APPLY_CARD_CORRECTIONS_SQL = _MERGED_CTE_SQL + "SELECT * FROM merged"

CORRECTIONS_AUDIT_SQL = (
    LOADED_CARDS_CTE_SQL
    + CORRECTIONS_CTE_SQL
    + """
, named AS (SELECT * FROM corr WHERE employee_id IS NOT NULL),
bd AS (
    SELECT batch_id, submitted_at, employee_id, business_date, count(start_date) AS added
    FROM named GROUP BY ALL
),
orig AS (SELECT employee_id, business_date, count(*) AS n FROM loaded GROUP BY ALL),
replay AS (
    SELECT bd.*, CASE WHEN row_number() OVER w = 1 THEN coalesce(orig.n, 0)
                      ELSE lag(added) OVER w END AS removed
    FROM bd LEFT JOIN orig USING (employee_id, business_date)
    WINDOW w AS (PARTITION BY employee_id, business_date ORDER BY submitted_at, batch_id)
)
SELECT batch_id, submitted_at, CAST(count(replay.employee_id) AS BIGINT) AS employee_days,
       CAST(coalesce(sum(removed), 0) AS BIGINT) AS cards_removed, CAST(coalesce(sum(added), 0) AS BIGINT) AS cards_added
FROM (SELECT DISTINCT batch_id, submitted_at FROM corr) LEFT JOIN replay USING (batch_id, submitted_at)
GROUP BY batch_id, submitted_at
"""
)


def _cards_profile_sql(cards_cte: str, order_tail: str, id_expr: str) -> str:
    """DuckDB text computing daily violations over the card CTE ``cards_in``."""
    return (
        cards_cte
        + f"""
, prof AS (
    SELECT *,
        date_diff('minute', end_date, lead(start_date) OVER w) AS break_minutes,
        (date_diff('minute', start_date, end_date)::BIGINT * 1000000) // 60 AS session_micro,
        sum((date_diff('minute', start_date, end_date)::BIGINT * 1000000) // 60)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_micro
    FROM cards_in
    WINDOW w AS (PARTITION BY employee_id, business_date ORDER BY start_date NULLS FIRST, {order_tail})
),
prof2 AS (SELECT *, coalesce(prior_micro, 0) + session_micro AS total_micro FROM prof),
rules AS (
    SELECT id AS rule_id, min_break_minutes,
           (break_required_after * 1000000)::BIGINT AS after_micro,
           ((break_required_after + take_break_within) * 1000000)::BIGINT AS deadline_micro
    FROM break_rules
),
daily AS (
    SELECT p.employee_id, p.business_date, CAST(count(r.rule_id) AS INTEGER) AS violations
    FROM prof2 p LEFT JOIN rules r ON
        p.prior_micro <= r.after_micro AND r.after_micro <= p.total_micro
        AND (p.total_micro > r.deadline_micro
             OR coalesce(p.break_minutes, r.min_break_minutes) < r.min_break_minutes)
    GROUP BY p.employee_id, p.business_date
)
"""
    )


CORRECTED_VIOLATION_REPORT_SQL = (
    _cards_profile_sql(_MERGED_CTE_SQL + ", cards_in AS (SELECT * FROM merged)", "source, source_id", "source_id")
    + "SELECT * FROM daily WHERE violations > 0 ORDER BY employee_id NULLS FIRST, business_date NULLS FIRST"
)

CLOSED_CARD_VIOLATIONS_SQL = (
    _cards_profile_sql(
        "WITH cards_in AS (" + CLOSE_OPEN_CARDS_SQL + ")", "id", "id"
    )
    + "SELECT * FROM daily"
)

DEDUPED_VIOLATION_REPORT_SQL = (
    _cards_profile_sql("WITH cards_in AS (" + DEDUPE_TIME_CARDS_SQL + ")", "id", "id")
    + "SELECT * FROM daily"
)

BREAK_LIST_SQL = (
    LOADED_CARDS_CTE_SQL
    + """
, n AS (
    SELECT *, lead(id) OVER w AS next_id, lead(start_date) OVER w AS next_start
    FROM loaded
    WINDOW w AS (PARTITION BY employee_id, business_date ORDER BY start_date NULLS FIRST, id)
)
SELECT employee_id, business_date, id AS card_id, next_id AS next_card_id,
       end_date AS break_start, next_start AS break_end,
       CAST(date_diff('minute', end_date, next_start) AS BIGINT) AS break_minutes
FROM n WHERE next_id IS NOT NULL
"""
)

HOURS_DISTRIBUTION_SQL = (
    _cards_profile_sql("WITH cards_in AS (SELECT * FROM (" + LOAD_TIME_CARDS_SQL + "))", "id", "id")
    + """
, hours AS (SELECT employee_id, business_date, sum(session_micro) AS micro FROM prof GROUP BY ALL)
SELECT CAST(floor(h.micro / 1000000.0) AS INTEGER) AS hours_bucket,
       CAST(count(*) AS BIGINT) AS employee_days,
       CAST(count(*) FILTER (WHERE d.violations > 0) AS BIGINT) AS violating_days
FROM hours h JOIN daily d
  ON h.employee_id IS NOT DISTINCT FROM d.employee_id AND h.business_date IS NOT DISTINCT FROM d.business_date
GROUP BY 1
"""
)
