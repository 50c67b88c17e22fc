"""Column profiles: type, minimum, maximum, distinct count, longest value.

Profiles exist to find gaps and inconsistencies before cleaning, so text is
compared exactly as stored ('ORD' and 'ORD ' are different values) and
numeric statistics use complete rows only -- rows where every profiled
column is present.

Every profile reads its input once.  Minima, maxima, lengths and
approximate distinct counts are one global aggregation (partial on each
partition, so nothing but one row per partition is shuffled).  Exact
distinct counts unpivot each row into (column, value) pairs and count
distinct pairs in two aggregation levels; the first level runs map-side and
collapses repeated values before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import all_not_null
from tarmac.sources.schemas import FLIGHT_COLUMNS

FLIGHT_PROFILE = (
    ("year", "int"),
    ("month", "int"),
    ("day_of_month", "int"),
    ("day_of_week", "int"),
    ("dep_delay", "double"),
    ("arr_delay", "double"),
    ("cancelled", "double"),
    ("distance", "double"),
    ("origin", "string"),
    ("dest", "string"),
    ("crs_dep_time", "string"),
    ("dep_time", "string"),
    ("arr_time", "string"),
)

WEATHER_PROFILE = (
    ("max_temp", "int"),
    ("min_temp", "int"),
    ("avg_wind", "double"),
    ("precip", "double"),
    ("snow", "double"),
    ("obs_date", "string"),
    ("airport", "string"),
)


def _is_text(data_type: str) -> bool:
    return data_type == "string"


def _value_pairs(
    df: DataFrame, spec: Sequence[tuple[str, str]], complete: Column, *keep: str
) -> DataFrame:
    """One (column_name, num, txt) row per profiled column and input row, after columns to ``keep``.

    Numeric values are kept only on complete rows; NULL values are dropped.
    """
    entries = []
    for name, data_type in spec:
        if _is_text(data_type):
            num = F.lit(None).cast("double")
            txt = F.col(name).cast("string")
        else:
            num = F.when(complete, F.col(name).cast("double"))
            txt = F.lit(None).cast("string")
        entries.append(
            F.struct(F.lit(name).alias("column_name"), num.alias("num"), txt.alias("txt"))
        )
    return (
        df.select(*keep, F.inline(F.array(*entries)))
        .where(F.col("num").isNotNull() | F.col("txt").isNotNull())
    )


def _column_list(spark: SparkSession, spec: Sequence[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(
        [(name, data_type, i) for i, (name, data_type) in enumerate(spec)],
        "column_name string, data_type string, _pos int",
    )


def profile_columns(
    df: DataFrame, spec: Sequence[tuple[str, str]], complete_over: Sequence[str]
) -> DataFrame:
    """Full profile of the columns in ``spec``, one row per column, in order.

    ``complete_over`` names the columns that must all be present for a row to
    count towards the numeric statistics.
    """
    spark = df.sparkSession
    complete = all_not_null(complete_over)
    distinct_values = (
        _value_pairs(df, spec, complete).distinct()
    )
    stats = distinct_values.groupBy("column_name").agg(
        F.min("num").alias("min_number"),
        F.max("num").alias("max_number"),
        F.min("txt").alias("min_text"),
        F.max("txt").alias("max_text"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max(F.length("txt")).alias("max_length"),
    )
    # ``stats`` has at most one row per profiled column.
    return (
        _column_list(spark, spec)
        .join(F.broadcast(stats), "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            "data_type",
            "min_number",
            "max_number",
            "min_text",
            "max_text",
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
            F.col("max_length").cast("int").alias("max_length"),
        )
    )


def profile_flights(records: DataFrame) -> DataFrame:
    """Profile of the thirteen checked columns of raw flight records."""
    return profile_columns(records, FLIGHT_PROFILE, FLIGHT_COLUMNS)


def profile_weather(clean_weather: DataFrame) -> DataFrame:
    """Profile of the seven columns of cleaned weather, dates as yyyy-MM-dd."""
    df = clean_weather.withColumn("obs_date", F.date_format("obs_date", "yyyy-MM-dd"))
    return profile_columns(df, WEATHER_PROFILE, [c for c, _ in WEATHER_PROFILE])


# --------------------------------------------- single-statistic profiles


def _unpivot_one_row(agg_row: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<name>__<field>`` into rows."""
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.col(f"{name}__{f}").alias(f) for f in fields],
        )
        for name in names
    ]
    return agg_row.select(F.inline(F.array(*entries)))


_NUMERIC = [c for c, t in FLIGHT_PROFILE if not _is_text(t)]
_TEXT = [c for c, t in FLIGHT_PROFILE if _is_text(t)]


def profile_numeric(records: DataFrame) -> DataFrame:
    """Minimum and maximum of each numeric flight column over complete rows."""
    complete = all_not_null(FLIGHT_COLUMNS)
    aggs = []
    for c in _NUMERIC:
        v = F.when(complete, F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"{c}__min_value"), F.max(v).alias(f"{c}__max_value")]
    return _unpivot_one_row(records.agg(*aggs), _NUMERIC, ["min_value", "max_value"])


def profile_strings(records: DataFrame) -> DataFrame:
    """Smallest and largest stored value of each text column, in code-point order."""
    aggs = []
    for c in _TEXT:
        aggs += [F.min(c).alias(f"{c}__min_value"), F.max(c).alias(f"{c}__max_value")]
    return _unpivot_one_row(records.agg(*aggs), _TEXT, ["min_value", "max_value"])


def profile_max_length(records: DataFrame) -> DataFrame:
    """Most characters in any stored value of each text column."""
    aggs = [F.max(F.length(c)).cast("int").alias(f"{c}__max_length") for c in _TEXT]
    return _unpivot_one_row(records.agg(*aggs), _TEXT, ["max_length"])


def profile_distinct(records: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per profiled column."""
    return profile_flights(records).select("column_name", "n_distinct")


def value_sketches(records: DataFrame) -> DataFrame:
    """One sketch of the values per file and profiled column (HyperLogLog, 16,384 registers).

    Sketches are built on each partition and merged, so no values are shuffled, and
    sketches of different files can be merged later.
    """
    pairs = _value_pairs(records, FLIGHT_PROFILE, all_not_null(FLIGHT_COLUMNS), "file")
    value = F.xxhash64(F.col("num") + 0.0, "txt")  # -0.0 becomes 0.0
    return pairs.groupBy("file", "column_name").agg(F.hll_sketch_agg(value, F.lit(14)).alias("sketch"))


def distinct_approx(sketches: DataFrame) -> DataFrame:
    """Distinct values per profiled column from sketches; standard error 0.8 percent."""
    merged = sketches.groupBy("column_name").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    # ``merged`` has at most one row per profiled column.
    return (
        _column_list(sketches.sparkSession, FLIGHT_PROFILE)
        .join(F.broadcast(merged), "column_name", "left")
        .orderBy("_pos")
        .select("column_name", F.coalesce("n", F.lit(0)).cast("double").alias("n_distinct_approx"))
    )


def profile_schema(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every table: position from 1, name and short type name."""
    rows = [
        (table, i + 1, field.name, field.dataType.simpleString())
        for table, df in frames.items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )
