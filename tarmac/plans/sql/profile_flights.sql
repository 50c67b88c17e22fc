WITH complete_rows AS (
  SELECT * FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND crs_dep_time IS NOT NULL AND dep_time IS NOT NULL AND dep_delay IS NOT NULL AND arr_time IS NOT NULL AND arr_delay IS NOT NULL AND cancelled IS NOT NULL AND distance IS NOT NULL
)
SELECT 'year' AS column_name, 'int' AS data_type, CAST(min(year) AS DOUBLE) AS min_number, CAST(max(year) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(count(DISTINCT year) AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM complete_rows
UNION ALL
SELECT 'month' AS column_name, 'int' AS data_type, CAST(min(month) AS DOUBLE) AS min_number, CAST(max(month) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(count(DISTINCT month) AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM complete_rows
UNION ALL
SELECT 'day_of_month' AS column_name, 'int' AS data_type, CAST(min(day_of_month) AS DOUBLE) AS min_number, CAST(max(day_of_month) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(count(DISTINCT day_of_month) AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM complete_rows
UNION ALL
SELECT 'day_of_week' AS column_name, 'int' AS data_type, CAST(min(day_of_week) AS DOUBLE) AS min_number, CAST(max(day_of_week) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(count(DISTINCT day_of_week) AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM complete_rows
UNION ALL
SELECT 'dep_delay' AS column_name, 'double' AS data_type, CAST(min(dep_delay) AS DOUBLE) AS min_number, CAST(max(dep_delay) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(count(DISTINCT dep_delay) AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM complete_rows
UNION ALL
SELECT 'arr_delay' AS column_name, 'double' AS data_type, CAST(min(arr_delay) AS DOUBLE) AS min_number, CAST(max(arr_delay) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(count(DISTINCT arr_delay) AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM complete_rows
UNION ALL
SELECT 'cancelled' AS column_name, 'double' AS data_type, CAST(min(cancelled) AS DOUBLE) AS min_number, CAST(max(cancelled) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(count(DISTINCT cancelled) AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM complete_rows
UNION ALL
SELECT 'distance' AS column_name, 'double' AS data_type, CAST(min(distance) AS DOUBLE) AS min_number, CAST(max(distance) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(count(DISTINCT distance) AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM complete_rows
UNION ALL
SELECT 'origin', 'string', NULL, NULL, min(origin), max(origin), CAST(count(DISTINCT origin) AS BIGINT), CAST(max(length(origin)) AS INTEGER) FROM flight_records
UNION ALL
SELECT 'dest', 'string', NULL, NULL, min(dest), max(dest), CAST(count(DISTINCT dest) AS BIGINT), CAST(max(length(dest)) AS INTEGER) FROM flight_records
UNION ALL
SELECT 'crs_dep_time', 'string', NULL, NULL, min(crs_dep_time), max(crs_dep_time), CAST(count(DISTINCT crs_dep_time) AS BIGINT), CAST(max(length(crs_dep_time)) AS INTEGER) FROM flight_records
UNION ALL
SELECT 'dep_time', 'string', NULL, NULL, min(dep_time), max(dep_time), CAST(count(DISTINCT dep_time) AS BIGINT), CAST(max(length(dep_time)) AS INTEGER) FROM flight_records
UNION ALL
SELECT 'arr_time', 'string', NULL, NULL, min(arr_time), max(arr_time), CAST(count(DISTINCT arr_time) AS BIGINT), CAST(max(length(arr_time)) AS INTEGER) FROM flight_records
