"""Delay reports over the flight-weather feature rows.

Each report is a grouped count of rows and of late departures (label 1,
more than 15 minutes late).  Spark aggregates partially on every partition
before the shuffle, so only one small row per group and partition crosses
the network, however many flights there are.

``report_cube`` serves all published reports from one scan: it aggregates to
the finest grain (airport, month, distance bucket) -- at most a few thousand
groups -- and every report is then rolled up from that small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import airport_code, distance_bucket, percent


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.col("label").cast("long")).alias("delayed"),
    ]


def _sum_counts() -> list[Column]:
    return [
        F.sum("flights").cast("long").alias("flights"),
        F.sum("delayed").cast("long").alias("delayed"),
    ]


def _pct() -> Column:
    return percent(F.col("delayed"), F.col("flights")).alias("delay_pct")


def with_bucket(features: DataFrame) -> DataFrame:
    return features.withColumn("dist_bucket", distance_bucket("distance"))


# ----------------------------------------------------------------- airports


def airport_counts(features: DataFrame) -> DataFrame:
    """airport, flights, delayed, delay_pct."""
    return features.groupBy("airport").agg(*_counts()).withColumn("delay_pct", _pct())


def airport_delayed(features: DataFrame) -> DataFrame:
    return airport_counts(features).select("airport", "delayed")


def airport_flights(features: DataFrame) -> DataFrame:
    return airport_counts(features).select("airport", "flights")


def airport_delay_pct(features: DataFrame) -> DataFrame:
    """Percent delayed per airport, highest first, ties by airport."""
    return (
        airport_counts(features)
        .select("airport", "delay_pct")
        .orderBy(F.desc("delay_pct"), F.asc("airport"))
    )


# ------------------------------------------------------------------- months


def month_counts(features: DataFrame) -> DataFrame:
    """airport, month name, flights, delayed, delay_pct; years pooled."""
    return features.groupBy("airport", "month").agg(*_counts()).withColumn("delay_pct", _pct())


def month_delayed(features: DataFrame) -> DataFrame:
    """Delayed flights per airport and month, highest first."""
    return (
        month_counts(features)
        .select("airport", "month", "delayed")
        .orderBy(F.desc("delayed"), F.asc("airport"), F.asc("month"))
    )


def month_delayed_for_airport(features: DataFrame, airport: str = "ORD") -> DataFrame:
    """:func:`month_delayed` for one airport, highest first, ties by month."""
    code = airport.strip().upper()
    return (
        month_counts(features.where(F.col("airport") == code))
        .select("airport", "month", "delayed")
        .orderBy(F.desc("delayed"), F.asc("month"))
    )


def month_delay_pct(features: DataFrame) -> DataFrame:
    return (
        month_counts(features)
        .select("airport", "month", "delay_pct")
        .orderBy(F.desc("delay_pct"), F.asc("airport"), F.asc("month"))
    )


# ---------------------------------------------------------------- distances


def distance_counts(features: DataFrame) -> DataFrame:
    """dist_bucket, flights, delayed, delay_pct; rows without a bucket left out."""
    return (
        with_bucket(features)
        .where(F.col("dist_bucket").isNotNull())
        .groupBy("dist_bucket")
        .agg(*_counts())
        .withColumn("delay_pct", _pct())
    )


def distance_delayed(features: DataFrame) -> DataFrame:
    """Delayed flights per bucket; a bucket with no delay is absent."""
    return (
        with_bucket(features)
        .where(F.col("dist_bucket").isNotNull() & (F.col("label") == 1))
        .groupBy("dist_bucket")
        .agg(F.count(F.lit(1)).alias("delayed"))
        .orderBy(F.asc("delayed"), F.asc("dist_bucket"))
    )


def distance_flights(features: DataFrame) -> DataFrame:
    return distance_counts(features).select("dist_bucket", "flights").orderBy("dist_bucket")


def distance_delay_pct(features: DataFrame) -> DataFrame:
    return (
        distance_counts(features)
        .select("dist_bucket", "delay_pct")
        .orderBy(F.desc("delay_pct"), F.asc("dist_bucket"))
    )


# ------------------------------------------------------------ all at once


def report_cube(features: DataFrame) -> DataFrame:
    """Counts at the finest report grain: airport, month, distance bucket.

    Bounded by airports x 12 x 22 groups, whatever the number of flights.
    """
    return with_bucket(features).groupBy("airport", "month", "dist_bucket").agg(*_counts())


def delay_reports_long(cube: DataFrame) -> DataFrame:
    """All three report families in long form, rolled up from ``report_cube``.

    Columns: report, airport, month, dist_bucket, flights, delayed, delay_pct;
    key columns a report does not use are NULL.
    """
    by_airport = cube.groupBy("airport").agg(*_sum_counts()).select(
        F.lit("airport").alias("report"),
        "airport",
        F.lit(None).cast("string").alias("month"),
        F.lit(None).cast("int").alias("dist_bucket"),
        "flights",
        "delayed",
    )
    by_month = cube.groupBy("airport", "month").agg(*_sum_counts()).select(
        F.lit("airport_month").alias("report"),
        "airport",
        "month",
        F.lit(None).cast("int").alias("dist_bucket"),
        "flights",
        "delayed",
    )
    by_distance = (
        cube.where(F.col("dist_bucket").isNotNull())
        .groupBy("dist_bucket")
        .agg(*_sum_counts())
        .select(
            F.lit("distance").alias("report"),
            F.lit(None).cast("string").alias("airport"),
            F.lit(None).cast("string").alias("month"),
            "dist_bucket",
            "flights",
            "delayed",
        )
    )
    return by_airport.unionByName(by_month).unionByName(by_distance).withColumn(
        "delay_pct", _pct()
    )


def published_reports(cube: DataFrame, airports) -> dict[str, DataFrame]:
    """The report tables the analysis job publishes, by table name.

    ``cube`` is the output of :func:`report_cube`, ideally already stored or
    cached: every table below is a small roll-up of it.
    """
    per_airport = cube.groupBy("airport").agg(*_sum_counts()).withColumn("delay_pct", _pct())
    per_month = (
        cube.groupBy("airport", "month").agg(*_sum_counts()).withColumn("delay_pct", _pct())
    )
    per_bucket = (
        cube.where(F.col("dist_bucket").isNotNull())
        .groupBy("dist_bucket")
        .agg(*_sum_counts())
        .withColumn("delay_pct", _pct())
    )
    tables = {
        "airport_total_records": per_airport.select("airport", "flights").orderBy("airport"),
        "airport_delay_pct": per_airport.select("airport", "delay_pct").orderBy(
            F.desc("delay_pct"), "airport"
        ),
        "month_delays": per_month.select("airport", "month", "delayed").orderBy(
            F.desc("delayed"), "airport", "month"
        ),
        "month_delay_pct": per_month.select("airport", "month", "delay_pct").orderBy(
            F.desc("delay_pct"), "airport", "month"
        ),
        "distance_delay_pct": per_bucket.select("dist_bucket", "delay_pct").orderBy(
            F.desc("delay_pct"), "dist_bucket"
        ),
    }
    for code in airports:
        c = code.strip().upper()
        tables[f"month_delays_{c.lower()}"] = (
            per_month.where(airport_code(F.col("airport")) == c)
            .select("airport", "month", "delayed")
            .orderBy(F.desc("delayed"), "month")
        )
    return tables


# -------------------------------------------------------- weather condition


def weather_condition() -> Column:
    """'snow' on days with snowfall, else 'rain' with precipitation, else 'dry'."""
    return (
        F.when(F.col("snow") > 0, F.lit("snow"))
        .when(F.col("precip") > 0, F.lit("rain"))
        .otherwise(F.lit("dry"))
    )


def weather_condition_delay_pct(features: DataFrame) -> DataFrame:
    """Flights, delayed and percent delayed per airport and day's condition.

    Both years pooled; ordered by airport, then percent delayed, highest first.
    """
    return (
        features.groupBy("airport", weather_condition().alias("condition"))
        .agg(*_counts())
        .withColumn("delay_pct", _pct())
        .orderBy("airport", F.desc("delay_pct"), "condition")
    )


# Band widths of the weather factors: wind in mph, precipitation and snow in
# inches, temperatures in degrees F.
WEATHER_BANDS = (
    ("avg_wind", 5.0),
    ("precip", 0.25),
    ("snow", 1.0),
    ("max_temp", 10.0),
    ("min_temp", 10.0),
)


def weather_factor_delay_pct(features: DataFrame, bands=WEATHER_BANDS) -> DataFrame:
    """Percent delayed per weather factor and band, all airports and years.

    Each feature row is unpivoted into one (factor, band) row per factor, so
    every factor is reported from a single scan; rows whose value is NULL
    are left out of that factor.  Ordered by factor, then band.
    """
    entries = [
        F.struct(
            F.lit(name).alias("factor"),
            (F.floor(F.col(name) / width) * width).cast("double").alias("band_start"),
            F.lit(width).alias("width"),
            F.col("label").alias("label"),
        )
        for name, width in bands
    ]
    return (
        features.select(F.inline(F.array(*entries)))
        .where(F.col("band_start").isNotNull())
        .groupBy("factor", "band_start", "width")
        .agg(*_counts())
        .select(
            "factor",
            "band_start",
            (F.col("band_start") + F.col("width")).alias("band_end"),
            "flights",
            "delayed",
            _pct(),
        )
        .orderBy("factor", "band_start")
    )
