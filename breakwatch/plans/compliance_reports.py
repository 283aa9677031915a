"""Compliance reports over the card and rule tables.

Each function reads the tables under ``tables_dir`` (``<name>.parquet``) and
returns a DataFrame.  They all rest on one ordered pass over the cards
(``profile_cards``) and one broadcast pairing with the rule table, so each
report costs one scan of the cards and one shuffle on the employee-day, plus
small pre-aggregated shuffles for the roll-ups.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.functions.timecalc import iso_weekday
from breakwatch.operators import compliance
from breakwatch.operators.ordered import DEFAULT_HOT_ROWS
from breakwatch.operators.sessions import profile_cards
from breakwatch.sources import tables
from breakwatch.sources.sinks import output_path, write_and_read


def profiled_cards(spark: SparkSession, tables_dir: str, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Cards of the card table with their session columns (one row per card id)."""
    return profile_cards(tables.time_cards(spark, tables_dir), hot_rows=hot_rows)


def daily_violations(spark: SparkSession, tables_dir: str, *, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Unsatisfied break rules for every employee and business day, zero-count days included."""
    return compliance.daily_violations(
        profiled_cards(spark, tables_dir, hot_rows), tables.break_rules(spark, tables_dir)
    )


def daily_violations_first_session_counted(
    spark: SparkSession, tables_dir: str, *, hot_rows: int | None = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Daily counts where a day's first card can also violate (missing prior hours taken as 0)."""
    return compliance.daily_violations(
        profiled_cards(spark, tables_dir, hot_rows),
        tables.break_rules(spark, tables_dir),
        count_first_session=True,
    )


def violation_report(
    spark: SparkSession, tables_dir: str, *, out_dir: str | None = None, hot_rows: int | None = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Employee-days with at least one unsatisfied rule, sorted by employee then date.

    The report is written (sorted) to ``out_dir/violation_report`` and the
    written rows are returned in report order.
    """
    report = compliance.violation_report(daily_violations(spark, tables_dir, hot_rows=hot_rows))
    written = write_and_read(spark, report, output_path(spark, "violation_report", out_dir, tables_dir))
    return compliance.violation_report(written)


def pay_period_violation_report(
    spark: SparkSession,
    tables_dir: str,
    *,
    lo: date = date(2023, 1, 1),
    hi: date = date(2023, 1, 31),
    out_dir: str | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """The violation report restricted to business dates in [lo, hi].

    A day's count depends only on that day's cards, so the date filter is
    applied to the cards and reaches the Parquet scan as a pushed filter.
    """
    cards = tables.time_cards(spark, tables_dir).where(
        F.col("business_date").between(F.lit(lo), F.lit(hi))
    )
    daily = compliance.daily_violations(
        profile_cards(cards, hot_rows=hot_rows), tables.break_rules(spark, tables_dir)
    )
    report = compliance.violation_report(daily)
    written = write_and_read(
        spark, report, output_path(spark, f"violation_report_{lo:%Y%m%d}_{hi:%Y%m%d}", out_dir, tables_dir)
    )
    return compliance.violation_report(written)


# Daily counts in Spark SQL.  Hours are whole micro-hours, minutes are boundaries crossed.
LIVE_DAILY_VIOLATIONS = """
WITH cards AS (
    SELECT DISTINCT id, business_date, start_date, end_date, loaded_at, lower(trim(employee_id)) AS employee_id,
        unix_date(CAST(start_date AS DATE)) * 1440L + hour(start_date) * 60 + minute(start_date) AS start_minute,
        unix_date(CAST(end_date AS DATE)) * 1440L + hour(end_date) * 60 + minute(end_date) AS end_minute
    FROM {cards}
),
profiled AS (
    SELECT employee_id, business_date, (end_minute - start_minute) * 1000000 div 60 AS own,
        lead(start_minute) OVER (day) - end_minute AS break_minutes,
        sum((end_minute - start_minute) * 1000000 div 60) OVER (
            PARTITION BY employee_id, business_date ORDER BY start_date NULLS FIRST, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM cards WINDOW day AS (PARTITION BY employee_id, business_date ORDER BY start_date NULLS FIRST, id)
),
rules AS (
    SELECT id, min_break_minutes, CAST(break_required_after * 1000000 AS BIGINT) AS after,
        CAST((break_required_after + take_break_within) * 1000000 AS BIGINT) AS deadline
    FROM {rules}
)
SELECT employee_id, business_date, CAST(count(rules.id) AS INT) AS violations
FROM profiled LEFT JOIN rules ON prior <= after AND after <= coalesce(prior, 0) + own
    AND (coalesce(prior, 0) + own > deadline OR coalesce(break_minutes, min_break_minutes) < min_break_minutes)
GROUP BY employee_id, business_date
"""


def violations_view(
    spark: SparkSession, tables_dir: str, *, view_name: str = "violated_break_rules"
) -> DataFrame:
    """Register the daily counts as a SQL view and select from it.

    The view is SQL text over the tables' locations.  Spark resolves it anew for each
    query, so it reflects the tables at query time, not at registration.
    """
    cards, rules = (tables.table_path(tables_dir, name).replace("`", "``") for name in ("time_cards", "break_rules"))
    query = LIVE_DAILY_VIOLATIONS.format(cards=f"parquet.`{cards}`", rules=f"parquet.`{rules}`")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {query}")
    return spark.sql(f"SELECT employee_id, business_date, violations FROM {view_name}")


def session_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violated rules per card, 0 when none."""
    return compliance.session_violation_counts(
        profiled_cards(spark, tables_dir), tables.break_rules(spark, tables_dir)
    )


def session_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violating (card, rule) pair, naming which part of the rule failed."""
    return compliance.session_rule_matches(
        profiled_cards(spark, tables_dir), tables.break_rules(spark, tables_dir)
    )


def session_rule_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (card, rule) pair whose threshold the card crosses, with both test outcomes."""
    return compliance.session_rule_checks(
        profiled_cards(spark, tables_dir), tables.break_rules(spark, tables_dir)
    )


def violations_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: how many violations it caused, split by late and short."""
    return compliance.violations_by_rule(
        profiled_cards(spark, tables_dir), tables.break_rules(spark, tables_dir)
    )


def violation_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee-day, violations split into late-only, short-only and both."""
    return compliance.violation_reasons_by_day(
        profiled_cards(spark, tables_dir), tables.break_rules(spark, tables_dir)
    )


def compare_first_session_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days whose count changes when a day's first card may also violate."""
    return compliance.compare_first_session_modes(
        profiled_cards(spark, tables_dir), tables.break_rules(spark, tables_dir)
    )


def employee_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: days worked, days with violations, total violations, first violating day."""
    daily = daily_violations(spark, tables_dir)
    bad = F.col("violations") > 0
    return daily.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(bad, 1)).alias("violating_days"),
        F.sum("violations").cast("long").alias("violations"),
        F.min(F.when(bad, F.col("business_date"))).alias("first_violation_date"),
    )


def monthly_compliance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: employee-days, days with violations, violations and the compliant share."""
    daily = daily_violations(spark, tables_dir).where(F.col("business_date").isNotNull())
    monthly = daily.groupBy(F.trunc("business_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("employee_days"),
        F.count(F.when(F.col("violations") > 0, 1)).alias("violating_days"),
        F.sum("violations").cast("long").alias("violations"),
    )
    return monthly.withColumn(
        "compliant_share",
        (F.col("employee_days") - F.col("violating_days")).cast("double")
        / F.col("employee_days").cast("double"),
    )


def top_violators(spark: SparkSession, tables_dir: str, *, n: int = 10) -> DataFrame:
    """The ``n`` employees with the most violations (ties: more violating days, then id)."""
    daily = daily_violations(spark, tables_dir).where(F.col("employee_id").isNotNull())
    per_employee = (
        daily.groupBy("employee_id")
        .agg(
            F.sum("violations").cast("long").alias("violations"),
            F.count(F.when(F.col("violations") > 0, 1)).alias("violating_days"),
        )
        .where(F.col("violations") > 0)
    )
    # A global top-n: each task keeps its own n best rows before the final
    # single-partition merge, so only n rows per task move.
    ranked = per_employee.orderBy(
        F.col("violations").desc(), F.col("violating_days").desc(), F.col("employee_id").asc()
    ).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(
        F.col("violations").desc(), F.col("violating_days").desc(), F.col("employee_id").asc()
    )
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "employee_id", "violations", "violating_days"
    )


def violations_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations and violating days by day of the week (1 = Monday ... 7 = Sunday)."""
    daily = daily_violations(spark, tables_dir).where(F.col("business_date").isNotNull())
    return daily.groupBy(iso_weekday(F.col("business_date")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("employee_days"),
        F.count(F.when(F.col("violations") > 0, 1)).alias("violating_days"),
        F.sum("violations").cast("long").alias("violations"),
    )


def audit_sample_days(
    spark: SparkSession, tables_dir: str, *, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible ~1% sample of employee-days with their counts, for manual audit.

    Each row is kept on its own from a hash of the seed and its key, so the
    choice does not depend on partitioning or on re-execution.
    """
    from breakwatch.functions.ids import row_random

    daily = daily_violations(spark, tables_dir)
    draw = row_random(
        seed,
        F.coalesce(F.col("employee_id"), F.lit("\u0000")),
        F.coalesce(F.col("business_date").cast("string"), F.lit("\u0000")),
    )
    return daily.where(draw < F.lit(fraction))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names.  The card profile is shared by the compliance queries.
PROFILE_CTE_SQL = """
WITH cards AS (
    SELECT DISTINCT id, business_date, start_date, end_date,
           lower(trim(employee_id)) AS employee_id
    FROM time_cards
),
prof AS (
    SELECT *,
        date_diff('minute', end_date, lead(start_date) OVER w) AS break_minutes,
        (date_diff('minute', start_date, end_date)::BIGINT * 1000000) // 60 AS session_micro,
        sum((date_diff('minute', start_date, end_date)::BIGINT * 1000000) // 60)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_micro
    FROM cards
    WINDOW w AS (PARTITION BY employee_id, business_date ORDER BY start_date NULLS FIRST, id)
),
prof2 AS (
    SELECT *, coalesce(prior_micro, 0) + session_micro AS total_micro FROM prof
),
rules AS (
    SELECT id AS rule_id, min_break_minutes,
           (break_required_after * 1000000)::BIGINT AS after_micro,
           ((break_required_after + take_break_within) * 1000000)::BIGINT AS deadline_micro
    FROM break_rules
)
"""

VIOLATED_SQL = """
    p.prior_micro <= r.after_micro AND r.after_micro <= p.total_micro
    AND (p.total_micro > r.deadline_micro
         OR coalesce(p.break_minutes, r.min_break_minutes) < r.min_break_minutes)
"""

DAILY_VIOLATIONS_SQL = (
    PROFILE_CTE_SQL
    + """
, daily AS (
    SELECT p.employee_id, p.business_date, CAST(count(r.rule_id) AS INTEGER) AS violations
    FROM prof2 p LEFT JOIN rules r ON """
    + VIOLATED_SQL
    + """
    GROUP BY p.employee_id, p.business_date
)
"""
)

DAILY_VIOLATIONS_QUERY_SQL = DAILY_VIOLATIONS_SQL + "SELECT * FROM daily"

VIOLATION_REPORT_SQL = (
    DAILY_VIOLATIONS_SQL
    + "SELECT * FROM daily WHERE violations > 0 ORDER BY employee_id NULLS FIRST, business_date NULLS FIRST"
)

DAILY_VIOLATIONS_FIRST_SESSION_COUNTED_SQL = (
    PROFILE_CTE_SQL
    + """
SELECT p.employee_id, p.business_date, CAST(count(r.rule_id) AS INTEGER) AS violations
FROM prof2 p LEFT JOIN rules r ON
    coalesce(p.prior_micro, 0) <= r.after_micro AND r.after_micro <= p.total_micro
    AND (p.total_micro > r.deadline_micro
         OR coalesce(p.break_minutes, r.min_break_minutes) < r.min_break_minutes)
GROUP BY p.employee_id, p.business_date
"""
)


def micro_to_decimal_sql(expr: str) -> str:
    """DuckDB text turning micro-hours into an exact DECIMAL(18,6) number of hours."""
    return f"CAST(CAST({expr} AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6))"


SESSION_PROFILE_SQL = (
    PROFILE_CTE_SQL
    + f"""
SELECT employee_id, business_date, id AS card_id, start_date AS session_start,
       end_date AS session_end, CAST(break_minutes AS BIGINT) AS break_minutes,
       {micro_to_decimal_sql('session_micro')} AS session_hours,
       {micro_to_decimal_sql('prior_micro')} AS prior_hours
FROM prof2
"""
)

PAIRS_SQL = (
    PROFILE_CTE_SQL
    + """
, pairs AS (
    SELECT p.*, r.rule_id, r.min_break_minutes, r.after_micro, r.deadline_micro,
           p.total_micro > r.deadline_micro AS late,
           coalesce(p.break_minutes, r.min_break_minutes) < r.min_break_minutes AS short
    FROM prof2 p JOIN rules r
      ON p.prior_micro <= r.after_micro AND r.after_micro <= p.total_micro
)
"""
)

SESSION_RULE_MATCHES_SQL = (
    PAIRS_SQL
    + f"""
SELECT employee_id, business_date, id AS card_id, rule_id,
       {micro_to_decimal_sql('total_micro')} AS total_hours,
       coalesce(late, false) AS late, coalesce(short, false) AS short
FROM pairs WHERE late OR short
"""
)

SESSION_RULE_CHECKS_SQL = (
    PAIRS_SQL
    + """
SELECT employee_id, business_date, id AS card_id, rule_id, late, short, late OR short AS violated
FROM pairs
"""
)

SESSION_VIOLATION_COUNTS_SQL = (
    PROFILE_CTE_SQL
    + """
SELECT p.employee_id, p.business_date, p.id AS card_id, CAST(count(r.rule_id) AS INTEGER) AS violations
FROM prof2 p LEFT JOIN rules r ON """
    + VIOLATED_SQL
    + """
GROUP BY p.employee_id, p.business_date, p.id
"""
)

VIOLATIONS_BY_RULE_SQL = (
    PAIRS_SQL
    + """
, m AS (SELECT * FROM pairs WHERE late OR short)
SELECT b.id AS rule_id,
       CAST(count(m.rule_id) AS BIGINT) AS violations,
       CAST(count(*) FILTER (WHERE m.late) AS BIGINT) AS late_count,
       CAST(count(*) FILTER (WHERE m.short) AS BIGINT) AS short_count,
       CAST(count(*) FILTER (WHERE m.late AND m.short) AS BIGINT) AS both_count,
       CAST(count(DISTINCT CASE WHEN m.rule_id IS NOT NULL
             THEN coalesce(m.employee_id, '<null>') || '|' || coalesce(CAST(m.business_date AS VARCHAR), '<null>') END)
            AS BIGINT) AS employee_days
FROM break_rules b LEFT JOIN m ON m.rule_id = b.id
GROUP BY b.id
"""
)

VIOLATION_REASONS_BY_DAY_SQL = (
    PROFILE_CTE_SQL
    + """
, j AS (
    SELECT p.employee_id, p.business_date, r.rule_id,
           coalesce(p.total_micro > r.deadline_micro, false) AS late,
           coalesce(coalesce(p.break_minutes, r.min_break_minutes) < r.min_break_minutes, false) AS short
    FROM prof2 p LEFT JOIN rules r ON """
    + VIOLATED_SQL
    + """
)
SELECT employee_id, business_date,
       CAST(count(*) FILTER (WHERE rule_id IS NOT NULL AND late AND NOT short) AS INTEGER) AS late_only,
       CAST(count(*) FILTER (WHERE rule_id IS NOT NULL AND short AND NOT late) AS INTEGER) AS short_only,
       CAST(count(*) FILTER (WHERE rule_id IS NOT NULL AND late AND short) AS INTEGER) AS both,
       CAST(count(rule_id) AS INTEGER) AS violations
FROM j GROUP BY employee_id, business_date
"""
)

_TWO_MODES_SQL = (
    DAILY_VIOLATIONS_SQL
    + """
, first_counted AS (
    SELECT p.employee_id, p.business_date, CAST(count(r.rule_id) AS INTEGER) AS violations
    FROM prof2 p LEFT JOIN rules r ON
        coalesce(p.prior_micro, 0) <= r.after_micro AND r.after_micro <= p.total_micro
        AND (p.total_micro > r.deadline_micro
             OR coalesce(p.break_minutes, r.min_break_minutes) < r.min_break_minutes)
    GROUP BY p.employee_id, p.business_date
)
"""
)

COMPARE_FIRST_SESSION_MODES_SQL = (
    _TWO_MODES_SQL
    + """
SELECT d.employee_id, d.business_date, d.violations AS default_violations,
       f.violations AS first_session_violations,
       CAST(f.violations - d.violations AS INTEGER) AS difference
FROM daily d JOIN first_counted f
  ON d.employee_id IS NOT DISTINCT FROM f.employee_id
 AND d.business_date IS NOT DISTINCT FROM f.business_date
WHERE d.violations <> f.violations
"""
)

EMPLOYEE_VIOLATION_SUMMARY_SQL = (
    DAILY_VIOLATIONS_SQL
    + """
SELECT employee_id, CAST(count(*) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE violations > 0) AS BIGINT) AS violating_days,
       CAST(sum(violations) AS BIGINT) AS violations,
       min(business_date) FILTER (WHERE violations > 0) AS first_violation_date
FROM daily GROUP BY employee_id
"""
)

MONTHLY_COMPLIANCE_RATE_SQL = (
    DAILY_VIOLATIONS_SQL
    + """
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS employee_days,
       CAST(count(*) FILTER (WHERE violations > 0) AS BIGINT) AS violating_days,
       CAST(sum(violations) AS BIGINT) AS violations,
       CAST(count(*) - count(*) FILTER (WHERE violations > 0) AS DOUBLE) / count(*) AS compliant_share
FROM daily WHERE business_date IS NOT NULL GROUP BY 1
"""
)

TOP_VIOLATORS_SQL = (
    DAILY_VIOLATIONS_SQL
    + """
, per AS (
    SELECT employee_id, CAST(sum(violations) AS BIGINT) AS violations,
           CAST(count(*) FILTER (WHERE violations > 0) AS BIGINT) AS violating_days
    FROM daily WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING sum(violations) > 0
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY violations DESC, violating_days DESC, employee_id) AS INTEGER) AS rank,
           employee_id, violations, violating_days
    FROM per
) WHERE rank <= 10
"""
)

VIOLATIONS_BY_WEEKDAY_SQL = (
    DAILY_VIOLATIONS_SQL
    + """
SELECT CAST(isodow(business_date) AS INTEGER) AS weekday,
       CAST(count(*) AS BIGINT) AS employee_days,
       CAST(count(*) FILTER (WHERE violations > 0) AS BIGINT) AS violating_days,
       CAST(sum(violations) AS BIGINT) AS violations
FROM daily WHERE business_date IS NOT NULL GROUP BY 1
"""
)

PAY_PERIOD_VIOLATION_REPORT_SQL = (
    DAILY_VIOLATIONS_SQL
    + """
SELECT * FROM daily
WHERE violations > 0 AND business_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
ORDER BY employee_id NULLS FIRST, business_date NULLS FIRST
"""
)

AUDIT_SAMPLE_DAYS_SQL = (
    DAILY_VIOLATIONS_SQL
    + """
SELECT * FROM daily
WHERE CAST(('0x' || substr(md5(concat_ws('|', '42', coalesce(employee_id, chr(0)),
            coalesce(CAST(business_date AS VARCHAR), chr(0)))), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01
"""
)


def weekly_violation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and week: violations against the employee's average over the four weeks before.

    Weeks start on Monday.  ``trailing_average`` is the mean weekly count over
    the employee's worked weeks among the four preceding weeks (NULL when
    there are none) and ``change`` is this week's count minus it.  The window
    runs per employee over weekly rows, so it never holds more rows than
    there are weeks in the data.
    """
    from pyspark.sql import Window

    from breakwatch.functions.timecalc import week_start

    daily = daily_violations(spark, tables_dir).where(
        F.col("employee_id").isNotNull() & F.col("business_date").isNotNull()
    )
    weekly = daily.groupBy("employee_id", week_start(F.col("business_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("violations") > 0, 1)).alias("violating_days"),
        F.sum("violations").cast("long").alias("violations"),
    )
    before = (
        Window.partitionBy("employee_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-28, -7)
    )
    trailing = F.avg(F.col("violations").cast("double")).over(before)
    return weekly.select(
        "employee_id",
        "week_start",
        "days",
        "violating_days",
        "violations",
        trailing.alias("trailing_average"),
        (F.col("violations").cast("double") - trailing).alias("change"),
    )


WEEKLY_VIOLATION_TREND_SQL = (
    DAILY_VIOLATIONS_SQL
    + """
, weekly AS (
    SELECT employee_id, CAST(date_trunc('week', business_date) AS DATE) AS week_start,
           CAST(count(*) AS BIGINT) AS days,
           CAST(count(*) FILTER (WHERE violations > 0) AS BIGINT) AS violating_days,
           CAST(sum(violations) AS BIGINT) AS violations
    FROM daily WHERE employee_id IS NOT NULL AND business_date IS NOT NULL GROUP BY 1, 2
), trend AS (
    SELECT *, avg(CAST(violations AS DOUBLE)) OVER (
                  PARTITION BY employee_id ORDER BY date_diff('day', DATE '1970-01-01', week_start)
                  RANGE BETWEEN 28 PRECEDING AND 7 PRECEDING) AS trailing_average
    FROM weekly
)
SELECT employee_id, week_start, days, violating_days, violations, trailing_average,
       CAST(violations AS DOUBLE) - trailing_average AS change
FROM trend
"""
)


def rule_threshold_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the violation totals would move if every rule threshold came 30 or 15 minutes earlier or later.

    One row per shift (-30, -15, 0, +15, +30 minutes): employee-days,
    violating days and violations.  The 0 row equals the daily counts'
    totals; the others show how close the workforce runs to each threshold.
    """
    return compliance.threshold_sensitivity(
        profiled_cards(spark, tables_dir), tables.break_rules(spark, tables_dir)
    )


RULE_THRESHOLD_SENSITIVITY_SQL = (
    PROFILE_CTE_SQL
    + """
, shifts AS (SELECT unnest([-30, -15, 0, 15, 30]) AS shift_minutes),
shifted AS (
    SELECT r.rule_id, r.min_break_minutes, s.shift_minutes,
           r.after_micro + (s.shift_minutes // 3) * 50000 AS after_micro,
           r.deadline_micro + (s.shift_minutes // 3) * 50000 AS deadline_micro
    FROM rules r CROSS JOIN shifts s
),
days AS (SELECT DISTINCT employee_id, business_date FROM prof2),
grid AS (SELECT d.*, s.shift_minutes FROM days d CROSS JOIN shifts s),
counts AS (
    SELECT p.employee_id, p.business_date, r.shift_minutes, count(*) AS n
    FROM prof2 p JOIN shifted r ON """
    + VIOLATED_SQL
    + """
    GROUP BY ALL
)
SELECT g.shift_minutes, CAST(count(*) AS BIGINT) AS employee_days,
       CAST(count(*) FILTER (WHERE coalesce(c.n, 0) > 0) AS BIGINT) AS violating_days,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS violations
FROM grid g LEFT JOIN counts c
  ON g.employee_id IS NOT DISTINCT FROM c.employee_id
 AND g.business_date IS NOT DISTINCT FROM c.business_date
 AND g.shift_minutes = c.shift_minutes
GROUP BY g.shift_minutes
"""
)
