WITH flights AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS flight_date,
         upper(trim(origin, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS origin_n, upper(trim(dest, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS dest_n
  FROM flight_records
)
SELECT year, month, day_of_month, day_of_week, origin_n AS origin, dest_n AS dest, crs_dep_time,
       dep_time, dep_delay, arr_time, arr_delay, cancelled, distance
FROM flights
WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL AND crs_dep_time IS NOT NULL AND dep_time IS NOT NULL
  AND dep_delay IS NOT NULL AND arr_time IS NOT NULL AND arr_delay IS NOT NULL
  AND cancelled IS NOT NULL AND distance IS NOT NULL AND flight_date IS NOT NULL
  AND cancelled <> 1.0
  AND (origin_n IN ('JFK', 'EWR', 'LAX', 'ORD', 'DFW', 'MCO') OR dest_n IN ('JFK', 'EWR', 'LAX', 'ORD', 'DFW', 'MCO'))
