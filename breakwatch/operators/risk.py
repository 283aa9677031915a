"""Predicting break violations from an employee's earlier days.

Features of an employee-day use only days strictly before it (plus its
weekday, which is known in advance): the share of violating days and the
mean worked hours over the trailing four weeks, the number of days worked in
that window, the previous worked day's count and the gap since it.  The
windows run per employee over daily rows, so a window never holds more rows
than there are calendar days in the data.  The model is a distributed
logistic regression trained on earlier dates and evaluated on later ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakwatch.functions.timecalc import iso_weekday

FEATURES = [
    "prior_share_28",
    "prior_hours_28",
    "prior_days_28",
    "history_share",
    "history_hours",
    "history_mean_violations",
    "last_violations",
    "gap_days",
]


def employee_day_features(daily: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Per (employee, business date): the label and features from earlier days.

    ``daily`` has employee_id, business_date, violations and worked_hours
    (micro-hours ``_micro`` or hours); rows without employee or date are
    left out, since they have no history.
    """
    d = daily.where(F.col("employee_id").isNotNull() & F.col("business_date").isNotNull())
    d = d.withColumn("_day", F.unix_date("business_date")).withColumn(
        "label", (F.col("violations") > 0).cast("double")
    )
    per_employee = Window.partitionBy("employee_id").orderBy("_day")
    trailing = per_employee.rangeBetween(-trailing_days, -1)
    history = per_employee.rowsBetween(Window.unboundedPreceding, -1)
    return d.select(
        "employee_id",
        "business_date",
        "label",
        F.coalesce(F.avg("label").over(trailing), F.lit(0.0)).alias("prior_share_28"),
        F.coalesce(F.avg(F.col("worked_hours").cast("double")).over(trailing), F.lit(0.0)).alias("prior_hours_28"),
        F.count(F.lit(1)).over(trailing).cast("double").alias("prior_days_28"),
        F.coalesce(F.avg("label").over(history), F.lit(0.0)).alias("history_share"),
        F.coalesce(F.avg(F.col("worked_hours").cast("double")).over(history), F.lit(0.0)).alias("history_hours"),
        F.coalesce(F.avg(F.col("violations").cast("double")).over(history), F.lit(0.0)).alias(
            "history_mean_violations"
        ),
        F.coalesce(F.lag("violations").over(per_employee), F.lit(0)).cast("double").alias("last_violations"),
        F.coalesce(F.col("_day") - F.lag("_day").over(per_employee), F.lit(trailing_days)).cast("double").alias("gap_days"),
        (iso_weekday(F.col("business_date")) - 1).cast("double").alias("weekday"),
    )


def train_and_score(features: DataFrame, split: date) -> DataFrame:
    """Fit on days before ``split``, score days on or after it.

    Returns employee_id, business_date, probability (of a violation),
    predicted (0/1) and actual (0/1) for the held-out days.
    """
    assembler = VectorAssembler(inputCols=[*FEATURES, "weekday_vec"], outputCol="features")
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], handleInvalid="keep"),
            assembler,
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    train = features.where(F.col("business_date") < F.lit(split))
    held_out = features.where(F.col("business_date") >= F.lit(split))
    model = pipeline.fit(train)
    scored = model.transform(held_out)
    return scored.select(
        "employee_id",
        "business_date",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
        F.col("label").cast("int").alias("actual"),
    )
