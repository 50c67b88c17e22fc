"""Keep one row per flight, the latest delivered, as files keep arriving.

A flight is identified by its date, carrier, flight number, route and
scheduled departure.  Monthly files deliver flights; later revision files
deliver some of them again with corrected delays.  The cleaned table keeps
the row with the latest ``loaded_at`` per flight.

The table is stored by flight year and month.  A merge writes new versions of
the months that its files touch, each merge into a folder of its own, and then
adds one row to the table's log: which version of every month is the current
one, and which files have been merged.  That one row switches all months at
once.  A merge that stops before it changes nothing, and the next one takes the
same files again.  No written file is ever replaced, so whoever reads the table
keeps what they opened; versions that the last log row doesn't name can be
deleted once nobody reads them.

"Latest per key" is commutative and idempotent, so the final table is the same
whether files arrive one at a time, all at once, out of order or twice.  One
merge may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import STUDY_AIRPORTS
from tarmac.operators.clean import flight_key_columns, kept_flights

KEY = ("flight_date", "carrier", "flight_number", "origin", "dest", "crs_dep_time")
VALUES = ("dep_delay", "arr_delay", "distance", "loaded_at")
PARTITIONS = ("flight_year", "flight_month")
OUTPUT = KEY + VALUES

STORED = (
    "flight_date date, carrier string, flight_number int, origin string, dest string, crs_dep_time string, "
    "dep_delay double, arr_delay double, distance double, loaded_at timestamp, "
    "merge string, flight_year int, flight_month int"
)
# ``months`` names the merge that wrote the current version of each month.
LOG = (
    "step long, months map<string,string>, "
    "files array<struct<source_file:string,rows:long,loaded:long>>"
)
MONTH = "concat_ws('-', flight_year, flight_month)"


def keyed_flights(records: DataFrame, airports: Sequence[str] = STUDY_AIRPORTS) -> DataFrame:
    """Kept raw rows as (key, values), rows without carrier or number left out."""
    return (
        kept_flights(records, airports)
        .where(F.col("carrier").isNotNull() & F.col("flight_number").isNotNull())
        .select(*flight_key_columns(), *VALUES)
    )


def latest_per_flight(rows: DataFrame) -> DataFrame:
    """One row per flight key: the one with the greatest ``loaded_at``.

    Rows are range-partitioned by (date, carrier, number), which already
    clusters every flight key in one task, so the aggregation adds no second
    shuffle; and because each task holds a contiguous run of dates, it writes
    into one or two month partitions instead of every month -- the table gets
    about one file per task, not one per task and month.  Range bounds come
    from a sample, so a busy day or carrier does not make one task heavier.
    """
    latest = F.max_by(F.struct(*VALUES), F.col("loaded_at")).alias("_v")
    return (
        rows.repartitionByRange("flight_date", "carrier", "flight_number")
        .groupBy(*KEY)
        .agg(latest)
        .select(*KEY, *[F.col(f"_v.{v}").alias(v) for v in VALUES])
        .withColumn("flight_year", F.year("flight_date"))
        .withColumn("flight_month", F.month("flight_date"))
    )


def _log(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per finished merge; none before the first."""
    try:
        return spark.read.schema(LOG).parquet(f"{table_path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def _add_to_log(spark: SparkSession, table_path: str, row: tuple) -> None:
    """One row in one file: it is there as a whole or not at all."""
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{table_path}/log")


def _write_version(rows: DataFrame, table_path: str) -> str:
    merge = uuid.uuid4().hex
    rows.write.partitionBy(*PARTITIONS).parquet(f"{table_path}/months/merge={merge}")
    return merge


def _versions(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{table_path}/months")


def _rows_of(versions: DataFrame, months: dict[str, str]) -> DataFrame:
    """Rows of one version of each month; only those folders are scanned."""
    named = [f"{merge}/{month}" for month, merge in months.items()]
    return versions.where(F.concat_ws("/", "merge", F.expr(MONTH)).isin(named)).select(*OUTPUT)


def merge_flights(
    spark: SparkSession,
    table_path: str,
    records: DataFrame,
    airports: Sequence[str] = STUDY_AIRPORTS,
) -> None:
    """Merge the files among ``records`` that the table doesn't have yet.

    A file is known by its name, its number of rows and its latest ``loaded_at``,
    so one delivered again with other rows is merged again.  Without a new file
    nothing is written.  The new rows are written first, one per flight; the
    months they touch are read off that copy, and only months that the table
    already had are then combined with their current version.
    """
    log = _log(spark, table_path)
    last = log.orderBy(F.desc("step")).first()
    step, months = (last["step"], last["months"]) if last else (0, {})
    files = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("loaded_at")).alias("loaded")
    )
    # One row per new file, as in any listing of the folder they came from.
    new = [tuple(r) for r in files.subtract(log.select(F.inline("files"))).collect()]
    if not new:
        return
    is_new = F.col("source_file").isin([name for name, *_ in new if name is not None])
    if any(name is None for name, *_ in new):
        is_new |= F.col("source_file").isNull()

    arrived = _write_version(latest_per_flight(keyed_flights(records.where(is_new), airports)), table_path)
    versions = _versions(spark, table_path)
    touched = [r[0] for r in versions.where(F.col("merge") == arrived).select(F.expr(MONTH)).distinct().collect()]
    current = {month: months[month] for month in touched if month in months}
    months = months | dict.fromkeys(touched, arrived)
    if current:
        both = _rows_of(versions, current).unionByName(_rows_of(versions, dict.fromkeys(current, arrived)))
        months |= dict.fromkeys(current, _write_version(latest_per_flight(both), table_path))
    _add_to_log(spark, table_path, (step + 1, months, new))


def read_flight_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as the last finished merge left it."""
    last = _log(spark, table_path).orderBy(F.desc("step")).first()
    if last is None:
        return spark.createDataFrame([], STORED).select(*OUTPUT)
    return _rows_of(_versions(spark, table_path), last["months"])
