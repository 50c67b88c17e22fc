WITH complete_rows AS (
  SELECT * FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND crs_dep_time IS NOT NULL AND dep_time IS NOT NULL AND dep_delay IS NOT NULL AND arr_time IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL AND distance IS NOT NULL
)
SELECT 'year' AS column_name, CAST(min(year) AS DOUBLE) AS min_value, CAST(max(year) AS DOUBLE) AS max_value FROM complete_rows
UNION ALL
SELECT 'month' AS column_name, CAST(min(month) AS DOUBLE) AS min_value, CAST(max(month) AS DOUBLE) AS max_value FROM complete_rows
UNION ALL
SELECT 'day_of_month' AS column_name, CAST(min(day_of_month) AS DOUBLE) AS min_value, CAST(max(day_of_month) AS DOUBLE) AS max_value FROM complete_rows
UNION ALL
SELECT 'day_of_week' AS column_name, CAST(min(day_of_week) AS DOUBLE) AS min_value, CAST(max(day_of_week) AS DOUBLE) AS max_value FROM complete_rows
UNION ALL
SELECT 'dep_delay' AS column_name, CAST(min(dep_delay) AS DOUBLE) AS min_value, CAST(max(dep_delay) AS DOUBLE) AS max_value FROM complete_rows
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(min(arr_delay) AS DOUBLE) AS min_value, CAST(max(arr_delay) AS DOUBLE) AS max_value FROM complete_rows
UNION ALL
SELECT 'cancelled' AS column_name, CAST(min(cancelled) AS DOUBLE) AS min_value, CAST(max(cancelled) AS DOUBLE) AS max_value FROM complete_rows
UNION ALL
SELECT 'distance' AS column_name, CAST(min(distance) AS DOUBLE) AS min_value, CAST(max(distance) AS DOUBLE) AS max_value FROM complete_rows
