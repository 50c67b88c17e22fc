"""What the daily weather tells by itself, and beside disrupted days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import STUDY_AIRPORTS
from tarmac.functions.columns import airport_code, percent, report_label
from tarmac.operators.clean import flight_date, parsed_weather

MEASURES = ("max_temp", "min_temp", "avg_wind", "precip", "snow")
MONTHLY_TOTALS = ("precip", "snow")


def _month_length() -> Column:
    """Days of ``month``; February has 28."""
    day = F.make_date(F.lit(2001), F.col("month"), F.lit(1))
    return F.day(F.last_day(day))


def climate_normals(weather: DataFrame) -> DataFrame:
    """Monthly normals per airport from its daily reports, all years pooled.

    A day counts once, by its latest report; where several were loaded at the same
    time, by their mean.  Temperatures and wind are daily means, precipitation and
    snow the normal total of the month.  So days without a report lower no total,
    and repeated deliveries change nothing.  A measure nobody reported is NULL.
    """
    day = Window.partitionBy("airport", "obs_date").orderBy(F.desc("loaded_at"))
    daily = (
        parsed_weather(weather.distinct())
        .where(F.col("obs_date").isNotNull())
        .withColumn("age", F.rank().over(day))
        .where(F.col("age") == 1)
        .groupBy("airport", "obs_date")
        .agg(*[F.avg(c).alias(c) for c in MEASURES])
    )
    monthly = daily.groupBy("airport", F.month("obs_date").alias("month")).agg(
        *[F.avg(c).alias(c) for c in MEASURES]
    )
    return monthly.select(
        "airport",
        "month",
        *[(F.col(c) * _month_length()).alias(c) if c in MONTHLY_TOTALS else F.col(c) for c in MEASURES],
    )


def disruption_days(
    records: DataFrame,
    clean_weather: DataFrame,
    airports: Sequence[str] = STUDY_AIRPORTS,
    usual_days: int = 28,
) -> DataFrame:
    """Share of cancelled or late departures per airport and day, against the days before.

    Cancelled flights count here, which cleaning drops.  ``usual_pct`` is the share
    over all flights of the ``usual_days`` calendar days before, NULL without any.
    The weather is the mean of the day's reports; days without one stay.  Days that
    exceed their usual share most come first.
    """
    cancelled = F.coalesce(F.col("cancelled") == 1.0, F.lit(False))
    late = ~cancelled & (report_label("dep_delay") == 1)
    daily = (
        records.select(
            airport_code("origin").alias("airport"),
            flight_date().alias("flight_date"),
            cancelled.cast("long").alias("cancelled"),
            late.cast("long").alias("delayed"),
        )
        .where(F.col("airport").isin(list(airports)) & F.col("flight_date").isNotNull())
        .groupBy("airport", "flight_date")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("cancelled").alias("cancelled"),
            F.sum("delayed").alias("delayed"),
        )
    )
    disrupted = F.col("cancelled") + F.col("delayed")
    # One row per airport and day, so an airport's window grows with the calendar only.
    before = (
        Window.partitionBy("airport").orderBy(F.unix_date("flight_date")).rangeBetween(-usual_days, -1)
    )
    reports = clean_weather.groupBy("airport", F.col("obs_date").alias("flight_date")).agg(
        *[F.avg(c).alias(c) for c in MEASURES]
    )
    return (
        daily.withColumn("disrupted_pct", percent(disrupted, F.col("flights")))
        .withColumn("usual_pct", percent(F.sum(disrupted).over(before), F.sum("flights").over(before)))
        .join(reports, ["airport", "flight_date"], "left")
        .select(
            "airport",
            "flight_date",
            "flights",
            "cancelled",
            "delayed",
            "disrupted_pct",
            "usual_pct",
            "avg_wind",
            "precip",
            "snow",
            "max_temp",
            "min_temp",
        )
        .orderBy(F.desc_nulls_last(F.col("disrupted_pct") - F.col("usual_pct")), "airport", "flight_date")
    )
