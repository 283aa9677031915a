import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import SparkSession

from breakwatch import schemas


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale, under the folder named by TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("breakwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_cards(spark, rows):
    """Cards from (id, business_date, start, end, employee_id) tuples; loaded_at is filled in."""
    full = [
        (i, d, s, e, emp, datetime(2024, 1, 1)) for (i, d, s, e, emp) in rows
    ]
    return spark.createDataFrame(full, schemas.TIME_CARDS)


def make_rules(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else schemas.DEFAULT_RULES, schemas.BREAK_RULES)


def day_sessions(day: date, sessions, employee="e"):
    """Cards of one employee-day from ("HH:MM[:SS]", "HH:MM[:SS]" or None) pairs; '+' marks the next day."""
    out = []
    for i, (a, b) in enumerate(sessions, start=1):
        out.append((i, day, _at(day, a), _at(day, b), employee))
    return out


def _at(day: date, text):
    if text is None:
        return None
    plus = text.startswith("+")
    hh = text.lstrip("+")
    parts = [int(x) for x in hh.split(":")]
    while len(parts) < 3:
        parts.append(0)
    base = datetime(day.year, day.month, day.day, parts[0], parts[1], parts[2])
    if plus:
        from datetime import timedelta

        base += timedelta(days=1)
    return base
