SELECT 'origin' AS column_name, min(origin) AS min_value, max(origin) AS max_value FROM flight_records
UNION ALL
SELECT 'dest' AS column_name, min(dest) AS min_value, max(dest) AS max_value FROM flight_records
UNION ALL
SELECT 'crs_dep_time' AS column_name, min(crs_dep_time) AS min_value, max(crs_dep_time) AS max_value FROM flight_records
UNION ALL
SELECT 'dep_time' AS column_name, min(dep_time) AS min_value, max(dep_time) AS max_value FROM flight_records
UNION ALL
SELECT 'arr_time' AS column_name, min(arr_time) AS min_value, max(arr_time) AS max_value FROM flight_records
