"""Regression of departure delay minutes on weather and distance.

A companion to the classifiers: instead of "late or not", it estimates how
many minutes late a departure runs, from the day's weather at the origin
and the route distance -- values known before departure, so unlike the
classifiers it does not use the arrival delay.  Fitted by least squares on
the training year (``pyspark.ml`` normal equations, computed on the
executors from one pass of sufficient statistics) and evaluated on the test
year.  It runs as its own job and writes its model and summary to its own
folder.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import TEST_YEAR, TRAIN_YEAR
from tarmac.functions.columns import all_not_null
from tarmac.plans import jobs
from tarmac.sources import sinks

PREDICTORS = ("avg_wind", "precip", "snow", "max_temp", "min_temp", "distance")


def regression_rows(features: DataFrame) -> DataFrame:
    cols = (*PREDICTORS, "dep_delay")
    return features.where(all_not_null(cols)).select(
        F.year("flight_date").alias("year"), *[F.col(c).cast("double").alias(c) for c in cols]
    )


def delay_regression(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Fit, evaluate and store the regression; returns (term, value) rows.

    Terms: the intercept and one coefficient per predictor, then the test
    year's RMSE, MAE and R squared, and the row counts of both years.
    """
    rows = regression_rows(jobs.shared_features(spark, tables_dir))
    train = rows.where(F.col("year") == TRAIN_YEAR)
    test = rows.where(F.col("year") == TEST_YEAR)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PREDICTORS), outputCol="_x"),
            LinearRegression(
                featuresCol="_x", labelCol="dep_delay", predictionCol="_yhat", solver="normal"
            ),
        ]
    )
    model = pipeline.fit(train)
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    linear = model.stages[-1]
    scored = model.transform(test)

    def metric(name: str) -> float:
        ev = RegressionEvaluator(labelCol="dep_delay", predictionCol="_yhat", metricName=name)
        return float(ev.evaluate(scored))

    counts = rows.groupBy("year").count().collect()
    by_year = {r["year"]: float(r["count"]) for r in counts}
    terms = [("intercept", float(linear.intercept))]
    terms += [(f"coef_{c}", float(v)) for c, v in zip(PREDICTORS, linear.coefficients.toArray())]
    terms += [
        ("test_rmse", metric("rmse")),
        ("test_mae", metric("mae")),
        ("test_r2", metric("r2")),
        ("train_rows", by_year.get(TRAIN_YEAR, 0.0)),
        ("test_rows", by_year.get(TEST_YEAR, 0.0)),
    ]
    summary = spark.createDataFrame(terms, "term string, value double")
    sinks.write_parquet(summary, os.path.join(out_dir, "summary"))
    return spark.read.parquet(os.path.join(out_dir, "summary"))
