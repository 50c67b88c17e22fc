WITH flights AS (
  SELECT *,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS flight_date,
         upper(trim(origin, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS origin_n,
         upper(trim(dest, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS dest_n
  FROM flight_records
),
judged AS (
  SELECT *,
         CASE
           WHEN year IS NULL OR month IS NULL OR day_of_month IS NULL OR day_of_week IS NULL
             OR origin IS NULL OR dest IS NULL OR crs_dep_time IS NULL OR dep_time IS NULL
             OR dep_delay IS NULL OR arr_time IS NULL OR arr_delay IS NULL OR cancelled IS NULL
             OR distance IS NULL OR flight_date IS NULL THEN 'incomplete'
           WHEN cancelled = 1.0 THEN 'cancelled'
           WHEN NOT (origin_n IN ('JFK', 'SFO', 'LAX', 'ORD', 'DFW')
                     OR dest_n IN ('JFK', 'SFO', 'LAX', 'ORD', 'DFW')) THEN 'other_airport'
         END AS reason
  FROM flights
),
clean_flights AS (
  SELECT flight_date, origin_n AS origin, dep_delay, arr_delay, distance
  FROM judged WHERE reason IS NULL
)
SELECT * FROM clean_flights
