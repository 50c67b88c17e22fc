SELECT 'origin' AS column_name, CAST(max(length(origin)) AS INTEGER) AS max_length FROM flight_records
UNION ALL
SELECT 'dest' AS column_name, CAST(max(length(dest)) AS INTEGER) AS max_length FROM flight_records
UNION ALL
SELECT 'crs_dep_time' AS column_name, CAST(max(length(crs_dep_time)) AS INTEGER) AS max_length FROM flight_records
UNION ALL
SELECT 'dep_time' AS column_name, CAST(max(length(dep_time)) AS INTEGER) AS max_length FROM flight_records
UNION ALL
SELECT 'arr_time' AS column_name, CAST(max(length(arr_time)) AS INTEGER) AS max_length FROM flight_records
