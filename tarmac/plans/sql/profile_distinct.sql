WITH complete_rows AS (
  SELECT * FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND crs_dep_time IS NOT NULL AND dep_time IS NOT NULL AND dep_delay IS NOT NULL AND arr_time IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL AND distance IS NOT NULL
)
SELECT 'year' AS column_name, CAST(count(DISTINCT year) AS BIGINT) AS n_distinct FROM complete_rows
UNION ALL
SELECT 'month' AS column_name, CAST(count(DISTINCT month) AS BIGINT) AS n_distinct FROM complete_rows
UNION ALL
SELECT 'day_of_month' AS column_name, CAST(count(DISTINCT day_of_month) AS BIGINT) AS n_distinct FROM complete_rows
UNION ALL
SELECT 'day_of_week' AS column_name, CAST(count(DISTINCT day_of_week) AS BIGINT) AS n_distinct FROM complete_rows
UNION ALL
SELECT 'dep_delay' AS column_name, CAST(count(DISTINCT dep_delay) AS BIGINT) AS n_distinct FROM complete_rows
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(count(DISTINCT arr_delay) AS BIGINT) AS n_distinct FROM complete_rows
UNION ALL
SELECT 'cancelled' AS column_name, CAST(count(DISTINCT cancelled) AS BIGINT) AS n_distinct FROM complete_rows
UNION ALL
SELECT 'distance' AS column_name, CAST(count(DISTINCT distance) AS BIGINT) AS n_distinct FROM complete_rows
UNION ALL
SELECT 'origin', CAST(count(DISTINCT origin) AS BIGINT) FROM flight_records
UNION ALL
SELECT 'dest', CAST(count(DISTINCT dest) AS BIGINT) FROM flight_records
UNION ALL
SELECT 'crs_dep_time', CAST(count(DISTINCT crs_dep_time) AS BIGINT) FROM flight_records
UNION ALL
SELECT 'dep_time', CAST(count(DISTINCT dep_time) AS BIGINT) FROM flight_records
UNION ALL
SELECT 'arr_time', CAST(count(DISTINCT arr_time) AS BIGINT) FROM flight_records
