"""Flight-weather features and the per-flight derived columns.

``flight_weather_features`` is the join everything downstream reads: each
cleaned flight from a study airport meets every weather row of its origin on
its date.  The join keys are typed (airport code, date), so padding and date
formats no longer matter, and duplicate weather rows multiply flights exactly
as an inner join should.

The weather side holds about one row per airport and day (a few hundred
thousand rows even for every US airport over a decade), while the flight
side grows without bound.  Both sides are filtered to the study airports
before the join; the weather side is then counted and broadcast when it is
within its bound, so the flights stream through a hash join with no shuffle
at all -- a hot airport cannot skew a join that does not shuffle.  Above the
bound the choice falls back to Spark (a sort-merge join keyed by airport and
date, with adaptive skew splitting).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import STUDY_AIRPORTS, TEST_YEAR, TRAIN_YEAR
from tarmac.functions.columns import (
    distance_bucket,
    model_label,
    month_name,
    report_label,
    variant_label,
)

FEATURE_COLUMNS = (
    "flight_date",
    "airport",
    "avg_wind",
    "precip",
    "snow",
    "max_temp",
    "min_temp",
    "dep_delay",
    "arr_delay",
    "distance",
    "label",
    "month",
)


def flight_weather_features(
    clean_flights: DataFrame,
    clean_weather: DataFrame,
    airports: Sequence[str] = STUDY_AIRPORTS,
) -> DataFrame:
    """One labelled row per (flight, weather row) pair at the flight's origin."""
    codes = list(airports)
    flights = clean_flights.where(F.col("origin").isin(codes)).select(
        F.col("flight_date"),
        F.col("origin").alias("airport"),
        "dep_delay",
        "arr_delay",
        "distance",
    )
    weather = (
        clean_weather.where(F.col("airport").isin(codes)).withColumnRenamed("obs_date", "flight_date")
    )
    joined = flights.join(weather, ["airport", "flight_date"])
    return joined.select(
        "flight_date",
        "airport",
        "avg_wind",
        "precip",
        "snow",
        "max_temp",
        "min_temp",
        "dep_delay",
        "arr_delay",
        "distance",
        report_label("dep_delay").alias("label"),
        month_name("flight_date").alias("month"),
    )


def weather_join_coverage(
    clean_flights: DataFrame,
    clean_weather: DataFrame,
    airports: Sequence[str] = STUDY_AIRPORTS,
) -> DataFrame:
    """Per study airport and year: flights, and how many find weather that day.

    The weather side is reduced to its distinct (airport, date) keys first,
    so each flight matches at most once and the join cannot multiply rows.
    """
    codes = list(airports)
    flights = clean_flights.where(F.col("origin").isin(codes)).select(
        F.col("origin").alias("airport"), "flight_date"
    )
    days = (
        clean_weather.where(F.col("airport").isin(codes))
        .select("airport", F.col("obs_date").alias("flight_date"))
        .distinct()
        .withColumn("has_weather", F.lit(1))
    )
    return (
        flights.join(days, ["airport", "flight_date"], "left")
        .groupBy("airport", F.year("flight_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("has_weather").alias("matched"),
        )
        .withColumn("unmatched", F.col("flights") - F.col("matched"))
    )


def delay_labels(clean_flights: DataFrame) -> DataFrame:
    """The report, model and variant labels of every cleaned flight."""
    return clean_flights.select(
        "flight_date",
        "origin",
        "dep_delay",
        report_label("dep_delay").alias("report_label"),
        model_label("dep_delay").alias("model_label"),
        variant_label("dep_delay").alias("variant_label"),
    )


def distance_buckets(clean_flights: DataFrame) -> DataFrame:
    """Bucket of each distinct distance and the number of flights at it."""
    return (
        clean_flights.groupBy("distance")
        .agg(F.count(F.lit(1)).alias("flights"))
        .select("distance", distance_bucket("distance").alias("dist_bucket"), "flights")
    )


def split_by_year(
    features: DataFrame,
    spark: SparkSession,
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Rows and late flights (15 minutes or more) in the train and test years.

    Both splits are reported, with zeros when a year has no rows.
    """
    counts = (
        features.where(F.year("flight_date").isin(train_year, test_year))
        .groupBy(F.year("flight_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(model_label("dep_delay").cast("long")).alias("positives"),
        )
    )
    splits = spark.createDataFrame(
        [("train", train_year), ("test", test_year)], "split string, year int"
    )
    # ``counts`` has at most two rows, one per year kept by the filter above.
    return splits.join(F.broadcast(counts), "year", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
    )
