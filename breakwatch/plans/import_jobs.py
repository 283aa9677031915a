"""Loading time cards that arrive as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.operators import compliance
from breakwatch.operators import imports as import_ops
from breakwatch.operators.identity import assign_ids, id_chunk
from breakwatch.operators.sessions import profile_cards
from breakwatch.plans import card_tables
from breakwatch.sources import tables
from breakwatch.sources.sinks import output_path, write_table


def import_card_text(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Parse the text lines into typed cards; unreadable lines go to a quarantine table."""
    lines = tables.card_imports(spark, tables_dir)
    write_table(import_ops.card_import_rejects(lines), output_path(spark, "card_import_rejects", out_dir, tables_dir))
    return import_ops.import_card_text(lines)


def card_import_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined text lines with the first field that failed."""
    return import_ops.card_import_rejects(tables.card_imports(spark, tables_dir))


def assign_card_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive card ids 1..n for the accepted text cards, earlier business dates first."""
    accepted = import_ops.import_card_text(tables.card_imports(spark, tables_dir))
    chunk = F.struct(F.col("business_date"), id_chunk("line_id"))
    return assign_ids(accepted, ["business_date", "line_id"], chunk, name="card_id").select(
        "line_id", "business_date", "card_id"
    )


def with_imported_cards(spark: SparkSession, tables_dir: str, existing: DataFrame) -> DataFrame:
    """``existing`` cards and the accepted text cards, whose ids follow the largest existing one."""
    accepted = import_ops.import_card_text(tables.card_imports(spark, tables_dir))
    max_id = tables.largest_card_id(spark, tables_dir)
    new_cards = assign_ids(accepted, ["line_id"], id_chunk("line_id"), start=max_id + 1, name="id")
    columns = ["id", "business_date", "start_date", "end_date", "employee_id"]
    return existing.select(*columns).unionByName(new_cards.select(*columns))


def append_time_cards(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Append the parsed text cards to the card table with ids after the existing ones.

    Only the new cards are written.  A line that has been appended before is left out.
    """
    table = card_tables.loaded_cards(spark, tables_dir, out_dir).branch("time_cards_with_imports", card_tables.IMPORTED_CARDS)
    card_tables.append_lines(table, import_ops.import_card_text(tables.card_imports(spark, tables_dir)))
    return table.read().select(*card_tables.CARD_COLUMNS)


def imported_violation_report(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Daily violation counts over the card table plus the parsed text cards."""
    lines = tables.card_imports(spark, tables_dir)
    write_table(import_ops.card_import_rejects(lines), output_path(spark, "card_import_rejects", out_dir, tables_dir))
    combined = with_imported_cards(spark, tables_dir, tables.load_time_cards(spark, tables_dir))
    return compliance.daily_violations(
        profile_cards(combined, distinct_on=None), tables.break_rules(spark, tables_dir)
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names.
PARSED_LINES_CTE_SQL = r"""
WITH t AS (
    SELECT line_id, lower(trim(employee_id)) AS employee_id,
           regexp_replace(business_date, '^[ \t]+|[ \t]+$', '', 'g') AS d,
           regexp_replace(start_text, '^[ \t]+|[ \t]+$', '', 'g') AS s,
           regexp_replace(end_text, '^[ \t]+|[ \t]+$', '', 'g') AS e,
           start_text, end_text
    FROM card_imports
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE)
             WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
        END AS day,
        CASE WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(s, '%m/%d/%Y %H:%M')
             WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(replace(s, 'T', ' '), '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(s, '%m/%d/%Y')
        END AS st,
        CASE WHEN regexp_full_match(e, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(e, '%m/%d/%Y %H:%M')
             WHEN regexp_full_match(e, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(replace(e, 'T', ' '), '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(e, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(e, '%m/%d/%Y')
        END AS en
    FROM t
),
classified AS (
    SELECT *,
        CASE WHEN day IS NULL THEN 'business_date'
             WHEN coalesce(s, '') = '' OR st IS NULL THEN 'start'
             WHEN coalesce(e, '') <> '' AND en IS NULL THEN 'end'
        END AS reason
    FROM parsed
)
"""

IMPORT_CARD_TEXT_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT line_id, employee_id, day AS business_date, CAST(st AS TIMESTAMP) AS start_date,
       CAST(CASE WHEN coalesce(e, '') <> '' THEN en END AS TIMESTAMP) AS end_date
FROM classified WHERE reason IS NULL
"""
)

CARD_IMPORT_REJECTS_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT line_id, reason, start_text AS raw_start, end_text AS raw_end FROM classified WHERE reason IS NOT NULL
"""
)

APPEND_TIME_CARDS_SQL = (
    "WITH accepted AS ("
    + IMPORT_CARD_TEXT_SQL
    + """),
loaded AS (
    SELECT DISTINCT id, business_date, start_date, end_date, lower(trim(employee_id)) AS employee_id
    FROM time_cards
)
SELECT * FROM loaded
UNION ALL
SELECT (SELECT max(id) FROM loaded) + row_number() OVER (ORDER BY line_id) AS id,
       business_date, start_date, end_date, employee_id
FROM accepted
"""
)


def _imported_daily_sql() -> str:
    from breakwatch.plans.card_jobs import _cards_profile_sql

    return _cards_profile_sql("WITH cards_in AS (" + APPEND_TIME_CARDS_SQL + ")", "id", "id") + "SELECT * FROM daily"


IMPORTED_VIOLATION_REPORT_SQL = _imported_daily_sql()
