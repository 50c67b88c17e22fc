"""The whole study in one job, from raw tables to answered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import features, forecast, models, profile, scoring
from tarmac.plans import jobs, training
from tarmac.sources import sinks, tables


def run_full_study(
    spark: SparkSession, tables_dir: str, out_dir: str, models_dir: str
) -> DataFrame:
    """Profile, clean, join, report, train and answer; returns rows in and out per stage.

    Every stage reads what the one before it has stored.  Files go to
    ``out_dir``; the catalog tables and the models in ``models_dir`` replace
    those of an earlier run.
    """
    records = tables.read_flight_records(spark, tables_dir)
    requests = tables.read_delay_requests(spark, tables_dir)
    jobs.clean_flights_job(spark, tables_dir, f"{out_dir}/clean_flights")
    jobs.clean_weather_job(spark, tables_dir, f"{out_dir}/clean_weather")
    flights = spark.read.parquet(f"{out_dir}/clean_flights/flights")
    weather = spark.read.parquet(f"{out_dir}/clean_weather/weather")
    for name, found in {
        "flight_profile": profile.profile_flights(records),
        "weather_profile": profile.profile_weather(weather),
    }.items():
        sinks.publish_table(found, name, f"{out_dir}/tables/{name}")

    jobs.write_features(features.flight_weather_features(flights, weather), f"{out_dir}/features")
    joined = jobs.read_features(spark, f"{out_dir}/features")
    training.report_and_train(spark, joined, out_dir, models_dir)

    saved = training.load_models(spark, models_dir, (models.LOGISTIC,))
    rows = forecast.scoring_rows_for_requests(
        requests,
        tables.read_forecast_periods(spark, tables_dir),
        tables.read_climate_normals(spark, tables_dir),
    )
    answers = scoring.request_verdicts(saved, rows)
    sinks.publish_table(
        answers.select("request_id", "prediction", "verdict"),
        "request_verdicts",
        f"{out_dir}/tables/request_verdicts",
    )

    n_flights, n_joined = flights.count(), joined.count()
    splits = dict(models.assemble_features(joined).groupBy("split").count().collect())
    return spark.createDataFrame(
        [
            ("clean_flights", records.count(), n_flights),
            ("clean_weather", tables.read_weather_daily(spark, tables_dir).count(), weather.count()),
            ("join", n_flights, n_joined),
            ("train", n_joined, splits.get("train", 0)),
            ("test", n_joined, splits.get("test", 0)),
            ("verdicts", requests.count(), spark.table("request_verdicts").count()),
        ],
        "stage string, rows_in long, rows_out long",
    )
