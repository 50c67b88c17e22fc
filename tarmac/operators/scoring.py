"""Scoring tables of rows with several saved models at once.

All models score the input in a single pass: each adds its own prediction
column, and the row is then unpivoted into one row per model.  The input is
read once however many models there are, and every output row carries the
prediction of its own model.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import model_label
from tarmac.operators.models import score

DELAY_LIKELY = "delay likely"
ON_TIME = "on time"


def verdict(prediction: Column) -> Column:
    """Words shown to the traveller; NULL when there is no prediction."""
    return F.when(prediction == 1.0, F.lit(DELAY_LIKELY)).when(prediction == 0.0, F.lit(ON_TIME))


def score_all(
    models: Mapping[str, PipelineModel], rows: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per input row and model: ``keep`` columns, model, prediction."""
    scored = rows
    names = list(models)
    for i, name in enumerate(names):
        scored = score(models[name], scored, out=f"_p{i}")
    per_model = F.array(
        *[
            F.struct(F.lit(name).alias("model"), F.col(f"_p{i}").alias("prediction"))
            for i, name in enumerate(names)
        ]
    )
    return scored.select(*keep, F.inline(per_model))


def score_rows(models: Mapping[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """Scoring rows with each model: row_id, model, label, prediction.

    The label is the model label of the row's departure delay.
    """
    labelled = rows.withColumn("label", model_label("dep_delay"))
    return score_all(models, labelled, keep=("row_id", "label")).select(
        "row_id", "model", "label", "prediction"
    )


def score_rows_wide(models: Mapping[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """Like :func:`score_rows`, keeping every input column beside the prediction."""
    labelled = rows.withColumn("label", model_label("dep_delay"))
    return score_all(models, labelled, keep=tuple(labelled.columns))


def request_verdicts(models: Mapping[str, PipelineModel], scoring_rows: DataFrame) -> DataFrame:
    """request_id, model, prediction and verdict for each request and model."""
    return score_all(models, scoring_rows, keep=("request_id",)).select(
        "request_id", "model", "prediction", verdict(F.col("prediction")).alias("verdict")
    )
