"""The risk model learns a pattern that earlier days reveal, evaluated on held-out later days."""

from datetime import date, datetime, timedelta

from tests.conftest import make_cards, make_rules
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from breakwatch.operators.risk import employee_day_features, train_and_score
from breakwatch.plans.operations import violation_risk_model


def test_history_predicts_held_out_days(spark):
    # Made-up daily counts: "steady" employees never violate, "late" ones
    # violate on most days; the odd rows (NULL employee, NULL date) have no history.
    rows = []
    start = date(2023, 1, 2)
    for e in range(40):
        for k in range(120):
            day = start + timedelta(days=k)
            violating = e % 2 == 1 and (k * 7 + e) % 5 != 0
            rows.append((f"emp{e:02d}", day, 2 if violating else 0, 9.5 if violating else 7.0))
    rows.append((None, start, 3, 8.0))
    rows.append(("emp00", None, 1, 8.0))
    daily = spark.createDataFrame(rows, "employee_id string, business_date date, violations int, worked_hours double")
    features = employee_day_features(daily)
    assert features.where(F.col("employee_id").isNull() | F.col("business_date").isNull()).count() == 0
    scored = train_and_score(features, start + timedelta(days=90))
    assert scored.agg(F.min("business_date")).first()[0] >= start + timedelta(days=90)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="actual").evaluate(
        scored.withColumn("actual", F.col("actual").cast("double"))
    )
    # Ranking employees perfectly gives AUC (600 + 0.5 * 120) / 720 = 0.917 here:
    # a "late" employee's non-violating days cannot be told apart from the rest.
    assert auc > 0.85


def test_features_are_made_once_for_training_and_scoring(spark, scratch):
    # Made-up cards: "a" works twelve hours at a stretch on every second day, "b" always two.
    start, rows = datetime(2024, 1, 1, 8), []
    for k in range(30):
        at = start + timedelta(days=k)
        hours = {"a": [(0, 1), (1, 13 if k % 2 else 2)], "b": [(0, 2)]}
        rows += [(len(rows) + i, at.date(), at + timedelta(hours=s), at + timedelta(hours=e), who) for who, own in hours.items() for i, (s, e) in enumerate(own)]
    rows += [(1000, None, start, None, "a"), (1001, date(2025, 1, 1), start, None, None), rows[0]]
    make_cards(spark, rows).write.parquet(f"{scratch}/time_cards.parquet")
    make_rules(spark).write.parquet(f"{scratch}/break_rules.parquet")
    scored = violation_risk_model(spark, scratch, out_dir=f"{scratch}/out")
    found = {(r.employee_id, r.business_date.day): r.actual for r in scored.collect()}
    assert found == {(who, day): int(who == "a" and day % 2 == 0) for who in "ab" for day in range(24, 31)}
    assert "Window" not in scored._jdf.queryExecution().optimizedPlan().toString()
