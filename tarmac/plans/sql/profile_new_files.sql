WITH cells AS (
  SELECT source_file, 'year' AS column_name, CAST(year AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'month' AS column_name, CAST(month AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'day_of_month' AS column_name, CAST(day_of_month AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'day_of_week' AS column_name, CAST(day_of_week AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'dep_delay' AS column_name, CAST(dep_delay AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'arr_delay' AS column_name, CAST(arr_delay AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'cancelled' AS column_name, CAST(cancelled AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'distance' AS column_name, CAST(distance AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'origin' AS column_name, CAST(origin AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'dest' AS column_name, CAST(dest AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'crs_dep_time' AS column_name, CAST(crs_dep_time AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'dep_time' AS column_name, CAST(dep_time AS VARCHAR) AS value FROM flight_records
  UNION ALL
  SELECT source_file, 'arr_time' AS column_name, CAST(arr_time AS VARCHAR) AS value FROM flight_records
),
deliveries AS (
  SELECT source_file, row_number() OVER (ORDER BY max(loaded_at), source_file) AS place
  FROM flight_records GROUP BY source_file
),
first_seen AS (
  SELECT column_name, value, min(place) AS place
  FROM cells JOIN deliveries USING (source_file) WHERE value IS NOT NULL GROUP BY column_name, value
),
news AS (
  SELECT source_file, column_name, count(*) AS n_new
  FROM first_seen JOIN deliveries USING (place) GROUP BY source_file, column_name
)
SELECT source_file, column_name, count(*) AS rows, count(*) FILTER (value IS NULL) AS missing,
       count(DISTINCT value) AS n_distinct, coalesce(any_value(n_new), 0) AS n_new
FROM cells LEFT JOIN news USING (source_file, column_name)
GROUP BY source_file, column_name
