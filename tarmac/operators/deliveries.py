"""What each delivered flight file adds: to the delay reports and to the known values.

The rows of one ``source_file`` are one delivery.  Deliveries are taken in the
order of their latest ``loaded_at``, and by name where these are equal.

Both summaries below are made for :func:`tarmac.operators.summaries.update_summary`,
so a new file costs a scan of that file alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import STUDY_AIRPORTS
from tarmac.functions.columns import airport_code, distance_bucket, month_name, percent, report_label
from tarmac.operators.clean import flight_date, keep_rule
from tarmac.operators.profile import FLIGHT_PROFILE

# ------------------------------------------------------------------ reports


def daily_counts(records: DataFrame, airports: Sequence[str] = STUDY_AIRPORTS) -> DataFrame:
    """Flights and late departures per file, delivery, study airport, day and distance bucket.

    Days are kept apart so that the weather can be joined to the counts: then a
    change of the weather needs no look at the flights.  Rows that no report
    counts share one row without an airport, for their delivery's ``loaded_at``.
    """
    origin = airport_code("origin")
    counts = keep_rule(airports) & origin.isin(list(airports))
    return (
        records.select(
            "file",
            "source_file",
            "loaded_at",
            F.when(counts, origin).alias("airport"),
            F.when(counts, flight_date()).alias("flight_date"),
            F.when(counts, distance_bucket("distance")).alias("dist_bucket"),
            report_label("dep_delay").cast("long").alias("late"),
        )
        .groupBy("file", "source_file", "airport", "flight_date", "dist_bucket")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("late").alias("delayed"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )


def joined_counts(counts: DataFrame, clean_weather: DataFrame) -> DataFrame:
    """The counts of :func:`daily_counts` as after the join: once per weather row of the day."""
    days = clean_weather.groupBy("airport", F.col("obs_date").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("reports")
    )
    return counts.join(days, ["airport", "flight_date"]).select(
        "source_file",
        "airport",
        month_name("flight_date").alias("month"),
        "dist_bucket",
        (F.col("flights") * F.col("reports")).alias("flights"),
        (F.col("delayed") * F.col("reports")).alias("delayed"),
    )


def report_cube(joined: DataFrame) -> DataFrame:
    """The cube that all report tables are rolled up from, over all deliveries."""
    return joined.groupBy("airport", "month", "dist_bucket").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed")
    )


def delay_history(counts: DataFrame, joined: DataFrame) -> DataFrame:
    """What each delivery added per airport, and the airport's totals after it."""
    order = counts.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    added = joined.groupBy("source_file", "airport").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed")
    )
    # One row per delivery and airport, however many flights they hold.
    so_far = Window.partitionBy("airport").orderBy("loaded_at", "source_file")
    return (
        added.join(order, "source_file")
        .withColumn("total_flights", F.sum("flights").over(so_far))
        .withColumn("total_delayed", F.sum("delayed").over(so_far))
        .select(
            "source_file",
            "airport",
            "flights",
            "delayed",
            "total_flights",
            "total_delayed",
            percent(F.col("total_delayed"), F.col("total_flights")).alias("delay_pct"),
        )
    )


# ------------------------------------------------------------------- values


def value_counts(records: DataFrame) -> DataFrame:
    """How often each value occurs per file, delivery and profiled column; NULL is counted too.

    Values are text here: equal numbers have equal text, once -0.0 is 0.0.
    """
    entries = []
    for name, data_type in FLIGHT_PROFILE:
        value = F.col(name)
        if data_type == "double":
            value = F.when(value == 0.0, F.lit(0.0)).otherwise(value)
        entries.append(F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value")))
    return (
        records.select("file", "source_file", "loaded_at", F.inline(F.array(*entries)))
        .groupBy("file", "source_file", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("loaded_at"))
    )


def delivery_profile(counts: DataFrame) -> DataFrame:
    """Rows, gaps, distinct values and values never seen before, per delivery and column."""
    order = counts.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    values = counts.groupBy("source_file", "column_name", "value").agg(F.sum("rows").alias("rows"))
    # A value has one row per delivery at most, so no group grows with the flights.
    seen = Window.partitionBy("column_name", "value").orderBy("loaded_at", "source_file")
    is_value = F.col("value").isNotNull()
    return (
        values.join(order, "source_file")
        .withColumn("first", F.row_number().over(seen) == 1)
        .groupBy("source_file", "column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum(F.when(~is_value, F.col("rows"))), F.lit(0)).alias("missing"),
            F.count("value").alias("n_distinct"),
            F.count(F.when(is_value & F.col("first"), F.lit(1))).alias("n_new"),
        )
    )
