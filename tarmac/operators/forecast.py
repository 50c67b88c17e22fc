"""From delay-check requests and stored forecasts to scoring rows.

A request names a departure airport, the traveller's ZIP code, a flight
date and a distance.  Its weather comes from the forecast periods stored for
that ZIP code: the first period on the flight's date, or -- when the date is
beyond the forecast -- the last period, flagged as unmatched.  Precipitation
and snow are not forecast as amounts, so a summary that mentions rain or
snow takes the airport's monthly normal instead.

Forecasts hold a dozen periods per ZIP code, so the per-ZIP and per-day
lookups built here are bounded by the number of ZIP codes, not by the
number of requests.  They are counted and broadcast within that bound, so
the requests -- the side that grows -- pass through hash joins without
being shuffled, and a ZIP code or airport that holds a third of all
requests makes no task heavier than any other.  Only the removal of
repeated deliveries shuffles requests, by their unique id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import airport_code, first_word_number

OK = "ok"
MISSING_FIELD = "missing_field"
UNKNOWN_AIRPORT = "unknown_airport"

# Placeholders for the delays of a flight that has not happened yet.
PLACEHOLDER_DEP_DELAY = 20.0
PLACEHOLDER_ARR_DELAY = 10.0


def distinct_requests(requests: DataFrame, cols) -> DataFrame:
    """One row per request_id with columns ``cols``.

    Repeated deliveries are whole-row copies.  In a batch the columns are
    chosen first and a ``distinct`` over them is a hash aggregation with no
    sort.  On a stream, de-duplication is keyed by ``request_id`` alone, so
    the state store keeps one id per request rather than whole rows.
    """
    if requests.isStreaming:
        return requests.dropDuplicates(["request_id"]).select(*cols)
    return requests.select(*cols).distinct()


def _normal_airports(normals: DataFrame) -> DataFrame:
    return F.broadcast(
        normals.select(airport_code("airport").alias("known_airport")).distinct()
    )


def validate_requests(requests: DataFrame, normals: DataFrame) -> DataFrame:
    """Requests with the airport normalized and a status.

    ``missing_field`` when the date or distance is missing, else
    ``unknown_airport`` when the airport has no climate normals, else ``ok``.
    """
    reqs = distinct_requests(
        requests, ["request_id", "airport", "zip", "flight_date", "distance", "submitted_at"]
    ).withColumn("airport", airport_code("airport"))
    known = _normal_airports(normals)
    status = (
        F.when(F.col("flight_date").isNull() | F.col("distance").isNull(), F.lit(MISSING_FIELD))
        .when(F.col("known_airport").isNull(), F.lit(UNKNOWN_AIRPORT))
        .otherwise(F.lit(OK))
    )
    return reqs.join(known, reqs.airport == known.known_airport, "left").select(
        "request_id", "airport", "zip", "flight_date", "distance", "submitted_at",
        status.alias("status"),
    )


def parse_forecast(periods: DataFrame) -> DataFrame:
    """One dated row per ZIP code and period with a numeric wind speed.

    The date is the local date written before 'T'; the offset is ignored, so
    an evening period never slides into the next day.  Wind is the first
    word of the wind text ('5 to 15 mph' -> 5.0; 'Calm' -> NULL).  Repeated
    deliveries of a period are whole-row copies and collapse in a hash
    ``distinct`` over the few columns kept.
    """
    return periods.select(
        "zip",
        "period_no",
        F.try_to_date(F.substring_index("start_time", "T", 1), "yyyy-MM-dd").alias(
            "forecast_date"
        ),
        first_word_number("wind_speed").alias("wind"),
        "temperature",
        "short_forecast",
    ).distinct()


def _period() -> Column:
    return F.struct("period_no", "wind", "temperature", "short_forecast")


def chosen_periods(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first period of each ZIP code and day, and the last period of each ZIP code."""
    first_of_day = (
        parsed.groupBy("zip", "forecast_date")
        .agg(F.min_by(_period(), F.col("period_no")).alias("day_period"))
        .withColumnRenamed("zip", "d_zip")
    )
    last_of_zip = (
        parsed.groupBy("zip")
        .agg(F.max_by(_period(), F.col("period_no")).alias("last_period"))
        .withColumnRenamed("zip", "l_zip")
    )
    return first_of_day, last_of_zip


def match_forecast(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each request with its forecast period and whether the date matched.

    First period on the flight date for the ZIP code, else the ZIP code's
    last period (``forecast_matched`` false), else nothing.
    """
    return match_periods(requests, *chosen_periods(parsed))


def match_periods(requests: DataFrame, first_of_day: DataFrame, last_of_zip: DataFrame) -> DataFrame:
    """:func:`match_forecast` with the periods of :func:`chosen_periods`."""
    reqs = distinct_requests(
        requests, ["request_id", "airport", "zip", "flight_date", "distance"]
    ).withColumn("airport", airport_code("airport"))
    joined = reqs.join(
        first_of_day,
        (reqs.zip == F.col("d_zip")) & (reqs.flight_date == F.col("forecast_date")),
        "left",
    ).join(last_of_zip, F.col("zip") == F.col("l_zip"), "left")
    matched = F.col("day_period").isNotNull()
    chosen = F.when(matched, F.col("day_period")).otherwise(F.col("last_period"))
    return joined.select(
        "request_id",
        "airport",
        "zip",
        "flight_date",
        "distance",
        chosen.period_no.alias("period_no"),
        matched.alias("forecast_matched"),
        chosen.wind.alias("wind"),
        chosen.temperature.alias("temperature"),
        chosen.short_forecast.alias("short_forecast"),
    )


def forecast_precipitation(matched: DataFrame, normals: DataFrame) -> DataFrame:
    """Precipitation and snow estimated from the summary and monthly normals.

    A summary containing 'rain' (any case) takes the month's precipitation
    normal, one containing 'snow' the snow normal; otherwise 0.0.  When a
    normal is needed: an airport without normals gives 0.0, a NULL normal or
    a NULL flight date gives NULL.  A NULL summary gives NULL for both.
    """
    lookup = F.broadcast(
        normals.select(
            airport_code("airport").alias("n_airport"),
            F.col("month").alias("n_month"),
            F.col("precip").alias("n_precip"),
            F.col("snow").alias("n_snow"),
        )
    )
    known = _normal_airports(normals)
    rows = matched.join(
        lookup,
        (matched.airport == lookup.n_airport) & (F.month(matched.flight_date) == lookup.n_month),
        "left",
    ).join(known, F.col("airport") == F.col("known_airport"), "left")
    summary = F.lower(F.col("short_forecast"))

    def estimate(word: str, normal: str) -> Column:
        return (
            F.when(F.col("short_forecast").isNull(), F.lit(None).cast("double"))
            .when(~summary.contains(word), F.lit(0.0))
            .when(F.col("known_airport").isNull(), F.lit(0.0))
            .when(F.col("flight_date").isNull(), F.lit(None).cast("double"))
            .otherwise(F.col(normal).cast("double"))
        )

    return rows.select(
        "request_id",
        "airport",
        "flight_date",
        "short_forecast",
        estimate("rain", "n_precip").alias("precip"),
        estimate("snow", "n_snow").alias("snow"),
        "wind",
        "temperature",
        "distance",
    )


def forecast_features(precip: DataFrame) -> DataFrame:
    """One scoring row per request in the order the models were trained on.

    Delays are the fixed placeholders; the one forecast temperature is used
    as both the maximum and the minimum.
    """
    temp = F.col("temperature").cast("double")
    return precip.select(
        "request_id",
        F.lit(PLACEHOLDER_DEP_DELAY).alias("dep_delay"),
        F.lit(PLACEHOLDER_ARR_DELAY).alias("arr_delay"),
        F.col("wind").cast("double").alias("avg_wind"),
        F.col("precip").cast("double").alias("precip"),
        F.col("snow").cast("double").alias("snow"),
        temp.alias("max_temp"),
        temp.alias("min_temp"),
        F.col("distance").cast("double").alias("distance"),
    )


def scoring_rows_for_requests(
    requests: DataFrame, periods: DataFrame, normals: DataFrame
) -> DataFrame:
    """Requests -> matched forecast -> precipitation -> scoring rows."""
    return scoring_rows(requests, *chosen_periods(parse_forecast(periods)), normals)


def scoring_rows(
    requests: DataFrame, first_of_day: DataFrame, last_of_zip: DataFrame, normals: DataFrame
) -> DataFrame:
    """:func:`scoring_rows_for_requests` with the periods of :func:`chosen_periods`."""
    matched = match_periods(requests, first_of_day, last_of_zip)
    return forecast_features(forecast_precipitation(matched, normals))
