"""Lazy building blocks from a folder of tables to cleaned data and features.

Each function returns an unexecuted DataFrame plan; nothing runs until a job
writes or a caller collects.  Filters and column choices are expressed as
Spark columns, so Catalyst pushes them into the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac import STUDY_AIRPORTS
from tarmac.operators import clean, features
from tarmac.sources import tables


def clean_flights(
    spark: SparkSession, tables_dir: str, airports: Sequence[str] = STUDY_AIRPORTS
) -> DataFrame:
    return clean.clean_flights(tables.read_flight_records(spark, tables_dir), airports)


def clean_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_weather(
        tables.read_weather_daily(spark, tables_dir),
        tables.read_climate_normals(spark, tables_dir),
    )


def flight_weather_features(
    spark: SparkSession, tables_dir: str, airports: Sequence[str] = STUDY_AIRPORTS
) -> DataFrame:
    return features.flight_weather_features(
        clean_flights(spark, tables_dir, airports),
        clean_weather(spark, tables_dir),
        airports,
    )
