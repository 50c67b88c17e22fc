"""Chances of a late departure from what is known before it: airport, date, route and weather.

All flights of one airport, day and distance share these values.  They are
counted first, and the models learn from the counts as weights.  That gives the
same maximum of the likelihood as the single flights do, but each pass of the
fit reads a table that grows with days and routes, not with flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import all_not_null, model_label
from tarmac.operators import models

PREDICTORS = models.CHANCE_FEATURES
CATEGORIES = ("airport", "month_name")


def counted_flights(features: DataFrame, years: Sequence[int]) -> DataFrame:
    """Flights ``n`` per month, airport, predictors and label; rows with a gap are left out."""
    return (
        features.where(F.year("flight_date").isin(list(years)) & all_not_null(PREDICTORS))
        .select(
            F.trunc("flight_date", "month").alias("month"),
            F.col("month").alias("month_name"),
            "airport",
            model_label("dep_delay").alias("label"),
            *[F.col(c).cast("double").alias(c) for c in PREDICTORS],
        )
        .groupBy("month", "month_name", "airport", "label", *PREDICTORS)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fit_chance(counted: DataFrame, predictors: Sequence[str] = PREDICTORS) -> PipelineModel:
    """Logistic regression with an intercept and without penalty on counted flights."""
    return models.logistic_pipeline(predictors, intercept=True, weight="n").fit(counted)


def _mean(value: Column) -> Column:
    """Mean over flights, not over counted rows."""
    return F.sum(value * F.col("n")) / F.sum("n")


def chance_errors(model: PipelineModel, counted: DataFrame, base: float) -> DataFrame:
    """One row on how well chances fit what happened, beside the constant chance ``base``."""
    late, chance = F.col("label"), F.col("chance")
    return models.late_chance(model, counted).agg(
        F.sum("n").alias("test_rows"),
        (100 * _mean(late)).alias("late_pct"),
        (100 * _mean(chance)).alias("chance_pct"),
        _mean((chance - late) ** 2).alias("brier"),
        _mean((F.lit(base) - late) ** 2).alias("base_brier"),
    )


def log_loss(model: PipelineModel, counted: DataFrame) -> DataFrame:
    """One row: mean of minus the logarithm of the chance given to what happened."""
    given = F.when(F.col("label") == 1.0, F.col("chance")).otherwise(1 - F.col("chance"))
    return models.late_chance(model, counted).agg(_mean(-F.log(given)).alias("log_loss"))


def with_indicators(
    counted: DataFrame, values: dict[str, Sequence[str]]
) -> tuple[DataFrame, dict[str, list[str]]]:
    """0/1 columns for the listed values of each category, and the columns of every factor.

    The first value of a category is the one the others are compared with.
    """
    columns = {c: [c] for c in PREDICTORS}
    added = {}
    for category, listed in values.items():
        columns[category] = [f"{category}_{i}" for i in range(1, len(listed))]
        added |= {
            name: (F.col(category) == value).cast("double")
            for name, value in zip(columns[category], listed[1:])
        }
    return counted.withColumns(added) if added else counted, columns
