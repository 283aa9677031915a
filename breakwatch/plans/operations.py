"""Scheduled runs, arrival monitoring, approximate dashboards and synthetic load."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakwatch import schemas
from breakwatch.functions.ids import seeded_guid
from breakwatch.operators import compliance
from breakwatch.operators.corrections import delete_date_range
from breakwatch.operators.generate import generate_time_cards as generate_op
from breakwatch.operators.rules import count_per_group
from breakwatch.operators.sessions import KEYS, daily_hours as daily_hours_op, profile_cards
from breakwatch.plans.card_tables import next_card_id
from breakwatch.sources import tables
from breakwatch.sources.layered import LayeredTable, files_state
from breakwatch.sources.sinks import (
    output_path,
    publish,
    read_if_exists,
    read_published,
    read_written,
    write_and_read,
    write_table,
)


def nightly_compliance_run(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Load cards and rules, compute and write the daily counts, then publish the report.

    Each step reads only what the previous step wrote, so a run that stopped
    part-way is simply started again and publishes the same tables.  Until a run's
    counts and report are complete, readers see those of the run before.
    """
    cards_path = output_path(spark, "nightly/time_cards", out_dir, tables_dir)
    rules_path = output_path(spark, "nightly/break_rules", out_dir, tables_dir)
    write_table(tables.load_time_cards(spark, tables_dir), cards_path, partition_by=["business_date"])
    write_table(tables.break_rules(spark, tables_dir), rules_path)
    cards = read_written(spark, cards_path, schemas.TIME_CARDS)
    rules = read_written(spark, rules_path, schemas.BREAK_RULES)
    daily = compliance.daily_violations(profile_cards(cards, distinct_on=None), rules)
    daily_path = output_path(spark, "nightly/daily_violations", out_dir, tables_dir)
    publish(spark, daily, daily_path, partition_by=["business_date"])
    report = compliance.violation_report(read_published(spark, daily_path, schemas.DAILY_VIOLATIONS))
    report_path = output_path(spark, "nightly/violation_report", out_dir, tables_dir)
    publish(spark, report, report_path)
    return compliance.violation_report(read_published(spark, report_path, schemas.DAILY_VIOLATIONS))


def late_arrival_impact(spark: SparkSession, tables_dir: str, *, late_after_days: int = 2) -> DataFrame:
    """Employee-days whose count changed because cards arrived after the day was first reported.

    Only days with a late card can change.  Their cards are counted both ways in one ordered pass: a card on
    time enters twice, and the group key tells the two counts apart.
    """
    cards = tables.time_cards(spark, tables_dir).where(F.col("business_date").isNotNull())
    on_time_cut = F.date_add(F.col("business_date"), late_after_days).cast("timestamp_ntz")
    late_days = (
        tables.one_row_per(cards.where(F.col("loaded_at") >= on_time_cut), "id")
        .groupBy(F.col("employee_id").alias("_employee"), F.col("business_date").alias("_day"))
        .agg(F.count(F.lit(1)).alias("late_cards"))
    )
    same_day = F.col("employee_id").eqNullSafe(F.col("_employee")) & (F.col("business_date") == F.col("_day"))
    counted_in = F.when(F.col("loaded_at") < on_time_cut, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    twice = cards.join(late_days, same_day).withColumn("on_time", F.explode(counted_in))
    keyed = twice.withColumn("employee_id", F.struct("employee_id", "late_cards", "on_time")).select(*cards.columns)
    counts = compliance.daily_violations(profile_cards(keyed), tables.break_rules(spark, tables_dir)).select(
        "employee_id.*", "business_date", "violations"
    )
    return (
        counts.groupBy("employee_id", "business_date", "late_cards")
        .agg(
            F.coalesce(F.max(F.when(F.col("on_time"), F.col("violations"))), F.lit(0)).alias("on_time_violations"),
            F.max(F.when(~F.col("on_time"), F.col("violations"))).alias("final_violations"),
        )
        .where("on_time_violations <> final_violations")
        .select("employee_id", "business_date", "on_time_violations", "final_violations", "late_cards")
    )


def approx_distinct_employees_per_day(spark: SparkSession, tables_dir: str, *, lg_k: int = 14) -> DataFrame:
    """Estimated distinct employees per business date from mergeable HLL sketches.

    A sketch is a few kilobytes whatever the day's size, and small days are
    counted exactly (the sketch keeps a list of hashes until it fills).
    """
    cards = tables.time_cards(spark, tables_dir).where(
        F.col("business_date").isNotNull() & F.col("employee_id").isNotNull()
    )
    return cards.groupBy("business_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", lg_k)).cast("double").alias("employees_estimate")
    )


def approx_daily_hours_quantiles(spark: SparkSession, tables_dir: str, *, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily worked hours per month."""
    daily = daily_hours_op(tables.time_cards(spark, tables_dir)).where(
        F.col("business_date").isNotNull() & F.col("worked_hours").isNotNull()
    )
    q = F.percentile_approx(F.col("worked_hours").cast("double"), [0.5, 0.9, 0.99], accuracy)
    monthly = daily.groupBy(F.trunc("business_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), q.alias("_q")
    )
    return monthly.select(
        "month", "days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


GENERATED_CARDS = T.StructType([schemas.TIME_CARDS[name] for name in ("id", "employee_id", "business_date", "start_date", "end_date")])
GENERATION_RANGE = (date(2024, 1, 1), date(2024, 1, 30))


def generate_time_cards(
    spark: SparkSession,
    tables_dir: str,
    *,
    start: date | None = GENERATION_RANGE[0],
    end: date | None = GENERATION_RANGE[1],
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Synthetic cards for every roster employee over [start, end], appended to a card table.

    Returns the appended cards.  Generation is deterministic, so the same seed and range over the same roster
    are appended once.  Ids follow those of earlier generations.
    """
    store = output_path(spark, "cards", out_dir, tables_dir)
    table = LayeredTable(spark, store, "generated_time_cards", GENERATED_CARDS)
    last_day = end or spark.sql("SELECT current_date()").first()[0]
    employees = files_state(spark, tables.table_path(tables_dir, "roster"))
    change = f"generate {start} to {last_day} with seed {seed} for {employees}"
    changes = table.changes()
    if all(row.change != change for row in changes):
        first_id = next_card_id(table) if changes else 0
        cards = generate_op(tables.roster(spark, tables_dir), start, last_day, seed)
        table.change(change, cards.withColumn("id", F.col("id") + first_id))
    return table.read(change)


FIRST_LOAD_RANGE = (date(2022, 1, 1), date(2023, 12, 31))

# Cards of two sample employees that show the rules at work: (employee, day of February 2023, start, end).
SAMPLE_CARDS = [
    ("a", 27, "06:00", "17:20"),
    ("a", 28, "05:55", "09:24"),
    ("a", 28, "09:55", "16:18"),
    ("b", 28, "05:20", "08:30"),
    ("b", 28, "08:45", "13:03"),
    ("b", 28, "13:33", "17:00"),
    ("b", 28, "17:25", "19:00"),
]


def bootstrap_tables(spark: SparkSession, tables_dir: str, *, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """First load of an installation: default break rules, cards for the whole roster, and two sample days.

    A table that already has rows is left as it is.  Each table appears whole or not at all, so a load that stopped
    is started again and completes.  Returns the card table.
    """
    rules_path = output_path(spark, "installation/break_rules", out_dir, tables_dir)
    rules = read_published(spark, rules_path, schemas.BREAK_RULES)
    if rules is None or rules.isEmpty():
        publish(spark, spark.createDataFrame(schemas.DEFAULT_RULES, schemas.BREAK_RULES), rules_path)

    cards_path = output_path(spark, "installation/time_cards", out_dir, tables_dir)
    card_schema = T.StructType([f for f in schemas.TIME_CARDS if f.name != "loaded_at"])
    cards = read_published(spark, cards_path, card_schema)
    if cards is None or cards.isEmpty():
        start, end = FIRST_LOAD_RANGE
        employees = tables.roster(spark, tables_dir)
        generated = generate_op(employees, start, end, seed)
        # An employee-day has three ids at most, so the sample's follow all generated ones.
        first_free = employees.count() * ((end - start).days + 1) * 3
        sample = spark.createDataFrame(
            [
                (first_free + i, date(2023, 2, day), *(datetime.fromisoformat(f"2023-02-{day} {t}") for t in times), employee)
                for i, (employee, day, *times) in enumerate(SAMPLE_CARDS)
            ],
            card_schema,
        ).withColumn("employee_id", seeded_guid(seed, F.lit("sample"), F.col("employee_id")))
        kept = delete_date_range(generated, date(2023, 2, 27), date(2023, 2, 28))
        publish(spark, kept.unionByName(sample), cards_path, partition_by=["business_date"])
        cards = read_published(spark, cards_path, card_schema)
    return cards


def generated_load_test(
    spark: SparkSession,
    tables_dir: str,
    *,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
    seed: int = 42,
) -> DataFrame:
    """Generate a year of cards for the roster and count daily violations over it."""
    cards = generate_op(tables.roster(spark, tables_dir), start, end, seed)
    # A generated employee-day has three cards at most, so no group is hot.
    profiled = profile_cards(cards, distinct_on=None, hot_rows=None)
    return compliance.daily_violations(profiled, tables.break_rules(spark, tables_dir))


def incremental_daily_violations(
    spark: SparkSession, tables_dir: str, *, out_dir: str | None = None, nightly_days: int = 7
) -> DataFrame:
    """Refresh of the daily counts that recomputes only the days touched by newly loaded cards.

    One run for each calendar day of ``loaded_at`` since the stored high-water mark, in order, each with its
    cutoff at the midnight ending that day.  Every run leaves the table equal to
    the daily counts over the cards loaded by its cutoff.  A first run without stored state loads the
    history up to the last ``nightly_days`` days at once.
    """
    from breakwatch.streaming.incremental import HIGH_WATER, refresh_daily_violations, state_folder

    state = state_folder(spark, "incremental_daily_violations", tables_dir, out_dir)
    cards = tables.time_cards(spark, tables_dir)
    rules = tables.break_rules(spark, tables_dir)
    first, last = cards.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    marks = read_if_exists(spark, f"{state}/high_water", HIGH_WATER)
    done = marks.first()[0] if marks is not None else None
    if first is not None:
        newest_day = datetime(last.year, last.month, last.day)
        start = done or max(first, newest_day - timedelta(days=nightly_days))
        cutoff = datetime(start.year, start.month, start.day) + timedelta(days=1)
        while cutoff <= newest_day + timedelta(days=1):
            refresh_daily_violations(spark, cards, rules, state, cutoff)
            cutoff += timedelta(days=1)
    counts = read_if_exists(spark, f"{state}/daily_violations", schemas.DAILY_VIOLATIONS)
    return counts if counts is not None else spark.createDataFrame([], schemas.DAILY_VIOLATIONS)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names.
def _daily_sql(cards_filter: str) -> str:
    return f"""
    SELECT p.employee_id, p.business_date, CAST(count(r.rule_id) AS INTEGER) AS violations
    FROM (
        SELECT *, coalesce(prior_micro, 0) + session_micro AS total_micro FROM (
            SELECT *,
                date_diff('minute', end_date, lead(start_date) OVER w) AS break_minutes,
                (date_diff('minute', start_date, end_date)::BIGINT * 1000000) // 60 AS session_micro,
                sum((date_diff('minute', start_date, end_date)::BIGINT * 1000000) // 60)
                    OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_micro
            FROM cards WHERE {cards_filter}
            WINDOW w AS (PARTITION BY employee_id, business_date ORDER BY start_date NULLS FIRST, id)
        )
    ) p LEFT JOIN rules r ON
        p.prior_micro <= r.after_micro AND r.after_micro <= p.total_micro
        AND (p.total_micro > r.deadline_micro
             OR coalesce(p.break_minutes, r.min_break_minutes) < r.min_break_minutes)
    GROUP BY p.employee_id, p.business_date
    """


LATE_ARRIVAL_IMPACT_SQL = f"""
WITH cards AS (
    SELECT DISTINCT id, business_date, start_date, end_date, lower(trim(employee_id)) AS employee_id, loaded_at
    FROM time_cards WHERE business_date IS NOT NULL
),
rules AS (
    SELECT id AS rule_id, min_break_minutes,
           (break_required_after * 1000000)::BIGINT AS after_micro,
           ((break_required_after + take_break_within) * 1000000)::BIGINT AS deadline_micro
    FROM break_rules
),
final AS ({_daily_sql("true")}),
on_time AS ({_daily_sql("loaded_at < CAST(business_date + 2 AS TIMESTAMP)")}),
late AS (
    SELECT employee_id, business_date, count(*) AS n FROM cards
    WHERE loaded_at >= CAST(business_date + 2 AS TIMESTAMP) GROUP BY ALL
)
SELECT f.employee_id, f.business_date, CAST(coalesce(o.violations, 0) AS INTEGER) AS on_time_violations,
       f.violations AS final_violations, CAST(coalesce(l.n, 0) AS BIGINT) AS late_cards
FROM final f
LEFT JOIN on_time o ON f.employee_id IS NOT DISTINCT FROM o.employee_id AND f.business_date = o.business_date
LEFT JOIN late l ON f.employee_id IS NOT DISTINCT FROM l.employee_id AND f.business_date = l.business_date
WHERE coalesce(o.violations, 0) <> f.violations
"""


def violation_risk_model(
    spark: SparkSession, tables_dir: str, *, train_share: float = 0.8, out_dir: str | None = None
) -> DataFrame:
    """Predict whether an employee's coming business day will have a break violation.

    Daily counts and hours come from one ordered pass over the cards; the
    model trains on the earliest ``train_share`` of the business-date span
    and scores the later days, one row per held-out employee-day.  Training and scoring read
    the features several times, so these are written once, to a new folder for each run.
    """
    from breakwatch.operators.risk import employee_day_features, train_and_score

    cards = tables.time_cards(spark, tables_dir)
    lo, hi = cards.where("employee_id IS NOT NULL").agg(F.min("business_date"), F.max("business_date")).first()
    if lo is None:
        return spark.createDataFrame(
            [], "employee_id string, business_date date, probability double, predicted int, actual int"
        )
    # A card's own count keeps its hours beside it, so both are summed without another shuffle.
    counted = count_per_group(profile_cards(cards), tables.break_rules(spark, tables_dir), [*KEYS, "id", "_session_micro"])
    daily = counted.groupBy(*KEYS).agg(
        F.sum("violations").cast("int").alias("violations"), (F.sum("_session_micro") / F.lit(1_000_000.0)).alias("worked_hours")
    )
    path = output_path(spark, f"risk_features/{uuid.uuid4().hex}", out_dir, tables_dir)
    features = write_and_read(spark, employee_day_features(daily), path)
    split = lo + timedelta(days=int((hi - lo).days * train_share))
    return train_and_score(features, split)


# Synthetic cards for the roster over 2024-01-01..2024-01-30 with seed 42: the
# same hashed draws written in DuckDB's dialect.
GENERATE_TIME_CARDS_SQL = """
WITH emp AS (
    SELECT employee_id, row_number() OVER (ORDER BY employee_id) - 1 AS e
    FROM (SELECT DISTINCT lower(trim(employee_id)) AS employee_id FROM roster WHERE employee_id IS NOT NULL)
),
days AS (
    SELECT CAST(d AS DATE) AS business_date, row_number() OVER (ORDER BY d) - 1 AS di
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-30', INTERVAL 1 DAY) t(d)
),
grid AS (
    SELECT employee_id, e, business_date, di,
           CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '42', 'n', employee_id,
                     CAST(business_date AS VARCHAR))), 1, 8) AS BIGINT) % 2 = 0 THEN 3 ELSE 4 END AS n
    FROM emp CROSS JOIN days
),
weights AS (
    SELECT g.*, CAST('0x' || substr(md5(concat_ws('|', '42', 'w', employee_id, CAST(business_date AS VARCHAR),
                CAST(r.i AS VARCHAR))), 1, 8) AS BIGINT) + 1 AS w
    FROM grid g CROSS JOIN range(1, 5) r(i) WHERE r.i <= g.n
),
offsets AS (
    SELECT employee_id, e, business_date, di, n,
           CAST((480 * w) // sum(w) OVER (PARTITION BY employee_id, business_date) AS BIGINT) AS o
    FROM weights
),
sorted AS (
    SELECT employee_id, e, business_date, di, n, list_sort(list(o)) AS os,
           CAST(business_date AS TIMESTAMP) + INTERVAL 8 HOUR AS opening,
           CAST(business_date AS TIMESTAMP) + INTERVAL 22 HOUR AS closing
    FROM offsets GROUP BY employee_id, e, business_date, di, n
),
cards AS (
    SELECT employee_id, e, business_date, di, 0 AS k, opening AS st, opening + to_minutes(os[1]) AS en, closing FROM sorted
    UNION ALL
    SELECT employee_id, e, business_date, di, 1, opening + to_minutes(os[2]), opening + to_minutes(os[3]), closing FROM sorted
    UNION ALL
    SELECT employee_id, e, business_date, di, 2, opening + to_minutes(os[4]), closing, closing FROM sorted WHERE n = 4
)
SELECT CAST((e * 30 + di) * 3 + k AS BIGINT) AS id, employee_id, business_date, st AS start_date,
       CASE WHEN en > st THEN en ELSE closing END AS end_date
FROM cards
"""
