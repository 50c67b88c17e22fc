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
),
parsed_weather AS (
  SELECT *,
         upper(trim(airport, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS airport_n,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
           TRY_CAST(printf('20%s-%02d-%02d', split_part(obs_date, '/', 3),
                           CAST(split_part(obs_date, '/', 1) AS INTEGER),
                           CAST(split_part(obs_date, '/', 2) AS INTEGER)) AS DATE)
         END AS obs_day
  FROM weather_daily
),
normals AS (
  SELECT upper(trim(airport, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS n_airport, month AS n_month, avg_wind AS n_avg_wind,
         max_temp AS n_max_temp, min_temp AS n_min_temp, precip AS n_precip, snow AS n_snow
  FROM climate_normals
),
filled AS (
  SELECT w.*, n.*
  FROM parsed_weather w
  LEFT JOIN normals n ON w.airport_n = n.n_airport AND month(w.obs_day) = n.n_month
  WHERE w.obs_day IS NOT NULL
),
clean_weather AS (
  SELECT obs_day AS obs_date,
         coalesce(avg_wind, n_avg_wind) AS avg_wind,
         coalesce(precip, 0.0) AS precip,
         coalesce(snow, 0.0) AS snow,
         coalesce(max_temp, n_max_temp) AS max_temp,
         coalesce(min_temp, n_min_temp) AS min_temp,
         airport_n AS airport
  FROM filled
),
features AS (
  SELECT f.flight_date, f.origin AS airport, w.avg_wind, w.precip, w.snow, w.max_temp, w.min_temp,
         f.dep_delay, f.arr_delay, f.distance,
         CASE WHEN f.dep_delay > 15 THEN 1 ELSE 0 END AS label,
         monthname(f.flight_date) AS month
  FROM clean_flights f
  JOIN clean_weather w ON w.airport = f.origin AND w.obs_date = f.flight_date
  WHERE f.origin IN ('JFK', 'SFO', 'LAX', 'ORD', 'DFW')
),
bucketed AS (
  SELECT *, CASE WHEN distance >= 0 AND distance <= 5250
                 THEN CAST(least(floor(distance / 250), 20) AS INTEGER) END AS dist_bucket
  FROM features
)
SELECT airport, 100.0 * sum(label) / count(*) AS delay_pct
FROM features GROUP BY airport ORDER BY delay_pct DESC, airport
