"""End-to-end jobs that read the tables and store their results.

Each job replaces its earlier output, so a rerun -- or a restart after the
driver or an executor died -- leaves exactly one copy.  Intermediate results
that several later steps read (the feature rows, the report cube) are
written to storage once and read back, which both cuts the lineage a lost
executor would otherwise recompute and lets Parquet partition pruning serve
the later steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import STUDY_AIRPORTS
from tarmac.operators import clean, deliveries, profile, reports, summaries, upsert
from tarmac.operators.features import FEATURE_COLUMNS
from tarmac.plans import stages
from tarmac.session import lasting_dir
from tarmac.sources import schemas, sinks, tables, versions

# Raise this number with any change to how feature rows are made, so that none stored before it is used.
FEATURE_RULES = 1

# Declared, since a folder without any feature row has no file to read the columns from.
STORED_FEATURES = (
    "flight_date date, airport string, avg_wind double, precip double, snow double, max_temp int, "
    "min_temp int, dep_delay double, arr_delay double, distance double, label int, month string, year int"
)

# ---------------------------------------------------------------- ingestion


def ingest_raw_files(spark: SparkSession, tables_dir: str, landing_dir: str) -> DataFrame:
    """Land the raw flight and weather records in storage for the later jobs.

    Flights are stored one folder per monthly source file and weather one
    folder per airport file, the layout the incremental jobs watch.  Returns
    the number of rows landed per dataset and part.
    """
    flights = tables.read_flight_records(spark, tables_dir)
    weather = tables.read_weather_daily(spark, tables_dir)
    sinks.write_parts(flights, f"{landing_dir}/flights", "source_file")
    sinks.write_parts(
        weather.withColumn("file_airport", F.col("airport")), f"{landing_dir}/weather", "file_airport"
    )
    landed_flights = spark.read.parquet(f"{landing_dir}/flights")
    landed_weather = spark.read.parquet(f"{landing_dir}/weather")
    return (
        landed_flights.groupBy(F.col("source_file").alias("part"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("flight_records").alias("dataset"), "part", "rows")
        .unionByName(
            landed_weather.groupBy(F.col("file_airport").alias("part"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("weather_daily").alias("dataset"), "part", "rows")
        )
    )


# ----------------------------------------------------------------- cleaning


def clean_flights_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    airports: Sequence[str] = STUDY_AIRPORTS,
) -> None:
    """Write cleaned flights to ``out_dir/flights`` and rejects to ``out_dir/rejects``.

    Rejected rows keep every raw column and gain their ``reason``; the
    quarantine is partitioned by reason.
    """
    write_clean_flights(spark, tables_dir, f"{out_dir}/flights", airports)
    quarantine_flights(spark, tables_dir, f"{out_dir}/rejects", airports)


def write_clean_flights(
    spark: SparkSession, tables_dir: str, path: str, airports: Sequence[str] = STUDY_AIRPORTS
) -> None:
    """Write the cleaned flights to ``path``, replacing earlier output."""
    records = tables.read_flight_records(spark, tables_dir)
    sinks.write_parquet(clean.clean_flights(records, airports), path)


def quarantine_flights(
    spark: SparkSession, tables_dir: str, path: str, airports: Sequence[str] = STUDY_AIRPORTS
) -> None:
    """Write every rejected raw row with its reason to ``path``, by reason."""
    records = tables.read_flight_records(spark, tables_dir)
    rejected = clean.with_reject_reason(records, airports).where(F.col("reason").isNotNull())
    sinks.write_parts(rejected, path, "reason")


def clean_weather_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write cleaned weather to ``out_dir/weather`` and unreadable dates to ``out_dir/rejects``."""
    write_clean_weather(spark, tables_dir, f"{out_dir}/weather")
    quarantine_weather(spark, tables_dir, f"{out_dir}/rejects")


def write_clean_weather(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the dated, tagged, gap-filled weather to ``path``."""
    weather = tables.read_weather_daily(spark, tables_dir)
    normals = tables.read_climate_normals(spark, tables_dir)
    sinks.write_parquet(clean.clean_weather(weather, normals), path)


def quarantine_weather(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the weather rows whose date cannot be read to ``path``."""
    sinks.write_parquet(clean.weather_rejects(tables.read_weather_daily(spark, tables_dir)), path)


def upsert_flights(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Merge every flight file that arrived since the last call into the one-row-per-flight table."""
    upsert.merge_flights(spark, table_path, tables.read_flight_records(spark, tables_dir))
    return upsert.read_flight_table(spark, table_path)


# ----------------------------------------------------------------- features


def store_features(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    airports: Sequence[str] = STUDY_AIRPORTS,
) -> None:
    """Write the labelled flight-weather rows partitioned by flight year."""
    write_features(stages.flight_weather_features(spark, tables_dir, airports), out_dir)


def shared_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature rows of the tables, stored once for all jobs until a table's files change."""
    inputs = [tables.table_path(tables_dir, t) for t in ("flight_records", "weather_daily", "climate_normals")]
    state = f"{FEATURE_RULES}:{versions.fingerprint(spark, *inputs)}"
    path = lasting_dir(spark, tables_dir, "features")
    folder = versions.latest(spark, path, state) or versions.create(
        spark, path, lambda folder: store_features(spark, tables_dir, folder), state
    )
    return read_features(spark, folder)


def write_features(features: DataFrame, out_dir: str) -> None:
    """Write feature rows partitioned by flight year."""
    sinks.write_parquet(
        features.withColumn("year", F.year("flight_date")), out_dir, partition_by=["year"]
    )


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(STORED_FEATURES).parquet(out_dir).select(*FEATURE_COLUMNS)


def read_features_of_year(spark: SparkSession, out_dir: str, year: int) -> DataFrame:
    """Feature rows of one year; only that year's folder is scanned."""
    stored = spark.read.schema(STORED_FEATURES).parquet(out_dir)
    return stored.where(F.col("year") == year).select(*FEATURE_COLUMNS)


# ------------------------------------------------------------------ reports


def publish_delay_reports(
    spark: SparkSession,
    features: DataFrame,
    out_dir: str,
    airports: Sequence[str] = STUDY_AIRPORTS,
) -> DataFrame:
    """Publish every delay report table and return all reports in long form.

    The features are scanned once, into the report cube, which is stored;
    each published table is a small roll-up of the stored cube.
    """
    return publish_cube(spark, reports.report_cube(features), out_dir, airports)


def publish_cube(
    spark: SparkSession, cube: DataFrame, out_dir: str, airports: Sequence[str] = STUDY_AIRPORTS
) -> DataFrame:
    """Store a report cube, publish every report table from it and return all reports."""
    cube_path = f"{out_dir}/report_cube"
    sinks.write_parquet(cube, cube_path)
    cube = spark.read.parquet(cube_path)
    tables_to_publish = reports.published_reports(cube, airports)
    # The tables are small and independent: write them from a few threads so
    # their jobs run side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=4) as pool:
        done = [
            pool.submit(sinks.publish_table, df, name, f"{out_dir}/{name}")
            for name, df in tables_to_publish.items()
        ]
        for d in done:
            d.result()
    return reports.delay_reports_long(cube)


def update_delay_reports(
    spark: SparkSession,
    tables_dir: str,
    counts_dir: str,
    out_dir: str,
    airports: Sequence[str] = STUDY_AIRPORTS,
) -> DataFrame:
    """Publish the delay reports anew, reading only flight files that changed since the last call.

    Returns what each delivered file added per airport.  ``counts_dir`` keeps the
    counts of every file and belongs to one list of airports.
    """
    counts = _flight_summary(
        spark, tables_dir, lambda records: deliveries.daily_counts(records, airports), counts_dir
    )
    joined = deliveries.joined_counts(counts, stages.clean_weather(spark, tables_dir))
    publish_cube(spark, deliveries.report_cube(joined), out_dir, airports)
    return deliveries.delay_history(counts, joined)


def profile_new_files(spark: SparkSession, tables_dir: str, values_dir: str) -> DataFrame:
    """Profile every delivered flight file; only files that are new since the last call are read."""
    return deliveries.delivery_profile(
        _flight_summary(spark, tables_dir, deliveries.value_counts, values_dir)
    )


def profile_distinct_approx(spark: SparkSession, tables_dir: str, sketches_dir: str) -> DataFrame:
    """Approximate distinct counts; only files that are new since the last call are read."""
    return profile.distinct_approx(
        _flight_summary(spark, tables_dir, profile.value_sketches, sketches_dir)
    )


def _flight_summary(
    spark: SparkSession, tables_dir: str, summarise: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    table = tables.table_path(tables_dir, "flight_records")
    return summaries.update_summary(spark, table, schemas.FLIGHT_RECORDS, summarise, path)


# ------------------------------------------------------------------ scoring


def store_scores(spark: SparkSession, scored: DataFrame, out_dir: str) -> None:
    """Store scored rows once, then the shapes callers read from them.

    ``scored`` has the input columns, ``label``, ``model`` and ``prediction``.
    Written once partitioned by model; (prediction, label) pairs, features
    with prediction as one table per model, and bare predictions of the
    logistic and forest models are then cut from the stored copy.
    """
    all_path = f"{out_dir}/all"
    sinks.write_parquet(scored, all_path, partition_by=["model"])
    stored = spark.read.parquet(all_path)
    sinks.write_parquet(
        stored.select("row_id", "model", "prediction", "label"),
        f"{out_dir}/pairs",
        partition_by=["model"],
    )
    feature_cols = [c for c in stored.columns if c not in ("model", "label", "complete")]
    for name in ("logistic_regression", "linear_svm", "random_forest"):
        one = stored.where(F.col("model") == name)
        sinks.publish_table(
            one.select(*feature_cols), f"scored_{name}", f"{out_dir}/tables/scored_{name}"
        )
        if name != "linear_svm":
            sinks.write_parquet(one.select("row_id", "prediction"), f"{out_dir}/predictions/{name}")
