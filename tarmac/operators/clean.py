"""Cleaning of raw flight records and daily weather.

Flights: a raw row is kept when its thirteen checked fields are present, its
date exists, it was not cancelled, and it departs from or arrives at a
study airport.  Every dropped row gets the first reason that applies, so
the rejects and the kept rows always add up to the input.

Weather: dates are parsed strictly, rows with an unreadable date are set
aside, and gaps are filled -- wind and temperatures from the airport's
monthly climate normals, precipitation and snow with zero.

All rules are row-local expressions, so cleaning is a single narrow stage
with no shuffle.  The only join is to the normals table, which holds one
row per airport and month and is broadcast after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import STUDY_AIRPORTS
from tarmac.functions.columns import (
    airport_code,
    any_null,
    calendar_date,
    month_day_year,
)
from tarmac.sources.schemas import FLIGHT_COLUMNS

INCOMPLETE = "incomplete"
CANCELLED = "cancelled"
OTHER_AIRPORT = "other_airport"

def flight_date() -> Column:
    return calendar_date("year", "month", "day_of_month")


def _serves(airports: Sequence[str]) -> Column:
    codes = list(airports)
    return airport_code("origin").isin(codes) | airport_code("dest").isin(codes)


def reject_reason(airports: Sequence[str] = STUDY_AIRPORTS) -> Column:
    """First cleaning rule a raw flight row breaks, or NULL when it is kept."""
    return (
        F.when(any_null(FLIGHT_COLUMNS) | flight_date().isNull(), F.lit(INCOMPLETE))
        .when(F.col("cancelled") == 1.0, F.lit(CANCELLED))
        .when(~F.coalesce(_serves(airports), F.lit(False)), F.lit(OTHER_AIRPORT))
    )


def with_reject_reason(records: DataFrame, airports: Sequence[str] = STUDY_AIRPORTS) -> DataFrame:
    """Raw records plus the ``reason`` column of :func:`reject_reason`."""
    return records.withColumn("reason", reject_reason(airports))


def keep_rule(airports: Sequence[str] = STUDY_AIRPORTS) -> Column:
    """True exactly when :func:`reject_reason` is NULL.

    Written as a plain conjunction so the NULL tests and the cancelled test
    reach the Parquet reader as pushed filters.
    """
    cond = F.lit(True)
    for c in FLIGHT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond & flight_date().isNotNull() & (F.col("cancelled") != 1.0) & _serves(airports)


def kept_flights(records: DataFrame, airports: Sequence[str] = STUDY_AIRPORTS) -> DataFrame:
    """Raw rows that pass every cleaning rule, unchanged."""
    return records.where(keep_rule(airports))


def clean_flights(records: DataFrame, airports: Sequence[str] = STUDY_AIRPORTS) -> DataFrame:
    """Dated flights from or to ``airports``: date, origin, delays, distance.

    Repeats and revised rows are all kept.  The origin is normalized and may
    lie outside the list when the destination qualifies.
    """
    return kept_flights(records, airports).select(
        flight_date().alias("flight_date"),
        airport_code("origin").alias("origin"),
        "dep_delay",
        "arr_delay",
        "distance",
    )


def clean_flights_wide(records: DataFrame, airports: Sequence[str]) -> DataFrame:
    """Same keep rules, all thirteen checked columns, codes normalized."""
    return kept_flights(records, airports).select(
        *[
            airport_code(c).alias(c) if c in ("origin", "dest") else F.col(c)
            for c in FLIGHT_COLUMNS
        ]
    )


def filter_airports(records: DataFrame, airports: Sequence[str] = STUDY_AIRPORTS) -> DataFrame:
    """Raw rows departing from or arriving at any airport in the list.

    No other rule is applied and values stay as stored.
    """
    return records.where(_serves(airports)).select(*FLIGHT_COLUMNS)


def flight_rejects(records: DataFrame, airports: Sequence[str] = STUDY_AIRPORTS) -> DataFrame:
    """Rows dropped by cleaning, counted per source file and reason."""
    return (
        with_reject_reason(records, airports)
        .where(F.col("reason").isNotNull())
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def flight_key_columns() -> list[Column]:
    """Identity of a flight: date, carrier, number, route and scheduled time."""
    return [
        flight_date().alias("flight_date"),
        F.col("carrier"),
        F.col("flight_number"),
        airport_code("origin").alias("origin"),
        airport_code("dest").alias("dest"),
        F.col("crs_dep_time"),
    ]


# ------------------------------------------------------------------ weather


def parsed_weather(weather: DataFrame) -> DataFrame:
    """Weather with the airport normalized and ``obs_date`` parsed (or NULL)."""
    return weather.select(
        "station_id",
        airport_code("airport").alias("airport"),
        month_day_year("obs_date").alias("obs_date"),
        F.col("obs_date").alias("obs_date_text"),
        "avg_wind",
        "precip",
        "snow",
        "max_temp",
        "min_temp",
        "loaded_at",
    )


def weather_rejects(weather: DataFrame) -> DataFrame:
    """Rows whose observation date cannot be read, with their stored values."""
    return weather.where(month_day_year("obs_date").isNull()).select(
        "station_id", "airport", "obs_date", "loaded_at"
    )


def normals_lookup(normals: DataFrame) -> DataFrame:
    """Normals keyed by normalized airport and month, ready to broadcast."""
    return F.broadcast(
        normals.select(
            airport_code("airport").alias("n_airport"),
            F.col("month").alias("n_month"),
            F.col("avg_wind").alias("n_avg_wind"),
            F.col("max_temp").alias("n_max_temp"),
            F.col("min_temp").alias("n_min_temp"),
            F.col("precip").alias("n_precip"),
            F.col("snow").alias("n_snow"),
        )
    )


def _with_normals(weather: DataFrame, normals: DataFrame) -> DataFrame:
    dated = parsed_weather(weather).where(F.col("obs_date").isNotNull())
    lookup = normals_lookup(normals)
    return dated.join(
        lookup,
        (dated.airport == lookup.n_airport) & (F.month(dated.obs_date) == lookup.n_month),
        "left",
    )


def clean_weather(weather: DataFrame, normals: DataFrame) -> DataFrame:
    """Dated, tagged, gap-filled weather; repeats and re-reports kept."""
    return _with_normals(weather, normals).select(
        "obs_date",
        F.coalesce("avg_wind", "n_avg_wind").alias("avg_wind"),
        F.coalesce("precip", F.lit(0.0)).alias("precip"),
        F.coalesce("snow", F.lit(0.0)).alias("snow"),
        F.coalesce("max_temp", "n_max_temp").alias("max_temp"),
        F.coalesce("min_temp", "n_min_temp").alias("min_temp"),
        "airport",
    )


def weather_gap_counts(weather: DataFrame, normals: DataFrame) -> DataFrame:
    """Per airport and month: gaps filled from normals or zero, and left open."""

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    w = _with_normals(weather, normals)
    wind = F.coalesce("avg_wind", "n_avg_wind")
    tmax = F.coalesce("max_temp", "n_max_temp")
    tmin = F.coalesce("min_temp", "n_min_temp")
    return (
        w.groupBy("airport", F.month("obs_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_if(F.col("avg_wind").isNull() & F.col("n_avg_wind").isNotNull()).alias(
                "wind_filled"
            ),
            count_if(F.col("max_temp").isNull() & F.col("n_max_temp").isNotNull()).alias(
                "max_filled"
            ),
            count_if(F.col("min_temp").isNull() & F.col("n_min_temp").isNotNull()).alias(
                "min_filled"
            ),
            count_if(F.col("precip").isNull()).alias("precip_zeroed"),
            count_if(F.col("snow").isNull()).alias("snow_zeroed"),
            count_if(wind.isNull() | tmax.isNull() | tmin.isNull()).alias("left_null"),
        )
    )
