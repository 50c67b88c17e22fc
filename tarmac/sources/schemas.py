"""Declared schemas of the six input tables and the raw delimited files.

Nothing is inferred: every reader passes one of these schemas, so a scan
never takes an extra pass over the data to guess types, and a value that
does not fit its type becomes NULL instead of changing the schema.
"""

from pyspark.sql import types as T

FLIGHT_RECORDS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("tail_number", T.StringType()),
        T.StructField("flight_number", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("origin_city", T.StringType()),
        T.StructField("origin_state", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("crs_dep_time", T.StringType()),
        T.StructField("dep_time", T.StringType()),
        T.StructField("dep_delay", T.DoubleType()),
        T.StructField("arr_time", T.StringType()),
        T.StructField("arr_delay", T.DoubleType()),
        T.StructField("cancelled", T.DoubleType()),
        T.StructField("cancellation_code", T.StringType()),
        T.StructField("diverted", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The thirteen positions of a raw on-time row that cleaning checks and
# profiling reports, in file order.
FLIGHT_COLUMNS = (
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "arr_time",
    "arr_delay",
    "cancelled",
    "distance",
)

WEATHER_DAILY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("airport", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("avg_wind", T.DoubleType()),
        T.StructField("precip", T.DoubleType()),
        T.StructField("snow", T.DoubleType()),
        T.StructField("max_temp", T.IntegerType()),
        T.StructField("min_temp", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CLIMATE_NORMALS = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("max_temp", T.IntegerType()),
        T.StructField("min_temp", T.IntegerType()),
        T.StructField("avg_wind", T.DoubleType()),
        T.StructField("precip", T.DoubleType()),
        T.StructField("snow", T.DoubleType()),
    ]
)

FORECAST_PERIODS = T.StructType(
    [
        T.StructField("zip", T.StringType()),
        T.StructField("period_no", T.IntegerType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("is_daytime", T.BooleanType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("temperature_unit", T.StringType()),
        T.StructField("wind_speed", T.StringType()),
        T.StructField("wind_direction", T.StringType()),
        T.StructField("short_forecast", T.StringType()),
        T.StructField("detailed_forecast", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

DELAY_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("airport", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("distance", T.IntegerType()),
    ]
)

VERDICT_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("shown_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

# Scoring rows carry the eight values in the order the saved models expect.
SCORING_VALUES = (
    "dep_delay",
    "arr_delay",
    "avg_wind",
    "precip",
    "snow",
    "max_temp",
    "min_temp",
    "distance",
)

SCORING_ROWS = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in SCORING_VALUES]
)

TABLES = {
    "flight_records": FLIGHT_RECORDS,
    "weather_daily": WEATHER_DAILY,
    "climate_normals": CLIMATE_NORMALS,
    "forecast_periods": FORECAST_PERIODS,
    "delay_requests": DELAY_REQUESTS,
    "scoring_rows": SCORING_ROWS,
}

# Raw monthly on-time files are headerless; the first twenty positions are
# the leading twenty fields of FLIGHT_RECORDS.  Any trailing field is ignored.
RAW_FLIGHT_CSV = T.StructType(FLIGHT_RECORDS.fields[:20])

# Raw weather files are headerless, one per airport station; the airport
# comes from the file, not from a column.
RAW_WEATHER_CSV = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("avg_wind", T.DoubleType()),
        T.StructField("precip", T.DoubleType()),
        T.StructField("snow", T.DoubleType()),
        T.StructField("max_temp", T.IntegerType()),
        T.StructField("min_temp", T.IntegerType()),
    ]
)

RAW_SCORING_CSV = T.StructType([T.StructField(c, T.DoubleType()) for c in SCORING_VALUES])
