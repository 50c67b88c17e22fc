"""Readers for the project's stored tables and raw delimited files.

Every reader declares its schema.  Tables are Parquet, one folder or file
per table; raw inputs are the headerless CSV files the upstream systems
deliver.  CSV is read in PERMISSIVE mode, so a field that cannot be read as
its declared type becomes NULL and later rules decide what to do with the
row -- a damaged line never fails the job.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import airport_code, all_not_null, month_day_year
from tarmac.sources import schemas


TABLE_NAMES = tuple(schemas.TABLES)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the six project tables with its declared schema.

    The stored Parquet schema (footer metadata, no pass over the data) is
    compared with the declared one.  Columns stored with the declared type
    are read as they are; a column stored with another type is converted
    with ``try_cast``, so a value that does not fit becomes NULL instead of
    failing the job; a declared column missing from the files is NULL.
    """
    return conform(spark.read.parquet(table_path(tables_dir, name)), schemas.TABLES[name])


def read_table_with_file(spark: SparkSession, path: str, declared) -> DataFrame:
    """The Parquet table at ``path`` as declared, and the stored ``file`` of each row.

    A filter on ``file`` leaves all other files unread.
    """
    return conform(spark.read.parquet(path), declared, F.col("_metadata.file_path").alias("file"))


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Name, size and time of change of every file at ``path``; their content isn't read."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_modification_time").alias("modified"),
        )
    )


def conform(df: DataFrame, declared, *more: Column) -> DataFrame:
    """``df`` with exactly the declared columns, names and types, in order, then ``more``."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols, *more)


def read_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_records")


def read_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_daily")


def read_climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "climate_normals")


def read_forecast_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_periods")


def read_delay_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delay_requests")


def read_scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_rows")


def flight_fields(records: DataFrame) -> DataFrame:
    """The thirteen named positions of the raw records, plus the file name.

    Values stay as stored: NULLs stay NULL and codes keep case and padding.
    """
    return records.select(*schemas.FLIGHT_COLUMNS, "source_file")


def weather_fields(weather: DataFrame) -> DataFrame:
    """Weather rows with the airport normalized and the date parsed.

    One row per input row; an unreadable date gives a NULL ``obs_date``.
    """
    return weather.select(
        "station_id",
        airport_code("airport").alias("airport"),
        month_day_year("obs_date").alias("obs_date"),
        "avg_wind",
        "precip",
        "snow",
        "max_temp",
        "min_temp",
    )


def scoring_input(rows: DataFrame) -> DataFrame:
    """Caller-written scoring rows, one per ``row_id``, flagged when incomplete.

    Repeated deliveries of a row are whole-row copies, so a hash ``distinct``
    leaves one row per ``row_id``.
    """
    return rows.distinct().select(
        "row_id",
        *schemas.SCORING_VALUES,
        all_not_null(schemas.SCORING_VALUES).alias("complete"),
    )


# ---------------------------------------------------------------- raw files


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan headerless monthly on-time files (a file, folder or glob).

    Positions 0-19 get the names and types of ``flight_records``; a row that
    is cut short or has unreadable fields gets NULLs there.  ``source_file``
    is the name of the file each row came from.
    """
    raw = (
        spark.read.schema(schemas.RAW_FLIGHT_CSV)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.withColumn(
        "source_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    )


def read_weather_csv(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Scan one headerless weather file per airport and tag rows with it.

    ``files`` maps an airport code to its file.  The result has the columns
    of ``weather_daily`` except ``loaded_at``, duplicates kept.
    """
    frames = [
        spark.read.schema(schemas.RAW_WEATHER_CSV)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .withColumn("airport", F.lit(code))
        for code, path in files.items()
    ]
    if not frames:
        raise ValueError("no weather files given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        "station_id", "airport", "obs_date", "avg_wind", "precip", "snow", "max_temp", "min_temp"
    )


def read_scoring_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan caller-written rows of eight doubles in scoring order.

    FAILFAST: a caller's row that is not eight numbers is an error to report,
    not a row to guess at.
    """
    return (
        spark.read.schema(schemas.RAW_SCORING_CSV)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Save a stage as headerless delimited text, replacing earlier output."""
    df.write.mode("overwrite").option("header", "false").csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan headerless CSV with every field as text, columns ``_c0``, ``_c1``, ...

    No types are guessed, so no extra pass over the data is spent on it;
    :func:`apply_schema` then names and converts the positions a job needs.
    """
    return spark.read.option("header", "false").option("inferSchema", "false").csv(path)


def apply_schema(df: DataFrame, positions) -> DataFrame:
    """Name and convert positional columns; positions not listed are dropped.

    ``positions`` is a sequence of ``(position, name, type)``.  A value that
    does not convert becomes NULL.  Whole-number types go through double
    first, so '39.0' reads as 39.
    """
    cols = []
    for pos, name, dtype in positions:
        raw = F.col(f"_c{pos}")
        if dtype in ("int", "bigint", "smallint", "tinyint"):
            value = raw.try_cast("double").try_cast(dtype)
        else:
            value = raw.try_cast(dtype)
        cols.append(value.alias(name))
    return df.select(*cols)
