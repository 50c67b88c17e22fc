"""The analysis job: features, reports, four classifiers, saved models.

``analyze_and_train`` is the main batch job.  It takes the stored feature rows,
partitioned by year (so the training and test sets are read by partition
pruning), publishes the delay reports from them, trains the four model
families on the training year, saves three of them for the scoring jobs,
and stores the comparison of all four on the test year.

The training and test rows are persisted while the models train, since
L-BFGS and tree growing pass over the training rows many times; they are
released when the job ends.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tarmac import STUDY_AIRPORTS
from tarmac.operators import models as m
from tarmac.plans import jobs
from tarmac.session import lasting_dir, output_dir
from tarmac.sources import sinks, versions


def analysis_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the analysis job leaves its models, for any later application."""
    return lasting_dir(spark, tables_dir, "analysis")


def model_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "models", name)


def save_models(
    spark: SparkSession, fitted: Mapping[str, PipelineModel], models_dir: str, inputs: str = ""
) -> None:
    """Save models together as the newest version; a save that stops leaves the last one in use."""

    def write(folder: str) -> None:
        for name, model in fitted.items():
            save_model(model, model_path(folder, name))

    versions.create(spark, models_dir, write, inputs)


def load_models(spark: SparkSession, models_dir: str, names=m.SAVED_MODELS) -> dict[str, PipelineModel]:
    """Models of the newest version that was saved whole; none if there is no such version."""
    folder = versions.latest(spark, models_dir)
    return {name: load_model(model_path(folder, name)) for name in names} if folder else {}


def fit_models(
    train: DataFrame, names=m.ALL_MODELS, parallelism: int = 4
) -> dict[str, PipelineModel]:
    """Fit several model families on the same (persisted) training rows.

    Each fit is a chain of small Spark jobs; fitting the families from a few
    driver threads at once lets their jobs share the executors, as
    ``pyspark.ml.tuning`` does for its ``parallelism`` setting.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
        fitted = pool.map(lambda name: m.fit(name, train), names)
        return dict(zip(names, fitted))


def test_predictions(models: dict[str, PipelineModel], test: DataFrame) -> DataFrame:
    """Union of each model's predictions on the test rows, tagged by model."""
    frames = [
        m.score(model, test).select(
            F.lit(name).alias("model"), "flight_date", "airport", "label", "prediction"
        )
        for name, model in models.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def analyze_and_train(spark: SparkSession, tables_dir: str, models_dir: str) -> DataFrame:
    """Run the whole analysis; returns the stored model comparison.

    Models become the newest version in ``models_dir``; reports and the
    comparison go to a folder of this run.
    """
    features = jobs.shared_features(spark, tables_dir)
    return report_and_train(spark, features, output_dir(spark, tables_dir, "analysis"), models_dir)


def report_and_train(
    spark: SparkSession, features: DataFrame, out_dir: str, models_dir: str
) -> DataFrame:
    """Publish the reports of stored feature rows, train on them and compare the models."""
    rows = m.assemble_features(features)
    train = m.in_even_parts(m.train_rows(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    test = m.in_even_parts(m.test_rows(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    metrics_path = os.path.join(out_dir, "metrics")
    # Reports and models read the same stored features and do not depend on
    # each other, so the reports are published while the models train.
    with ThreadPoolExecutor(max_workers=1) as background:
        published = background.submit(
            jobs.publish_delay_reports,
            spark,
            features,
            os.path.join(out_dir, "reports"),
            STUDY_AIRPORTS,
        )
        try:
            fitted = fit_models(train)
            save_models(spark, {name: fitted[name] for name in m.SAVED_MODELS}, models_dir)
            sinks.write_parquet(m.compare(test_predictions(fitted, test)), metrics_path)
        finally:
            train.unpersist()
            test.unpersist()
        published.result()
    return spark.read.parquet(metrics_path)


def saved_models(spark: SparkSession, tables_dir: str, names=m.SAVED_MODELS) -> dict:
    """The models the analysis job saved for these tables, training them if there are none.

    Only the lack of a whole version starts a training; a failure to load is raised.
    """
    out = analysis_dir(spark, tables_dir)
    if versions.latest(spark, out) is None:
        analyze_and_train(spark, tables_dir, out)
    return load_models(spark, out, names)
