WITH flights AS (
  SELECT *,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS flight_date,
         upper(trim(origin, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS origin_n,
         upper(trim(dest, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS dest_n
  FROM flight_records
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
marked AS (
  SELECT origin_n AS airport, flight_date,
         CASE WHEN cancelled = 1.0 THEN 1 ELSE 0 END AS is_cancelled,
         CASE WHEN cancelled IS DISTINCT FROM 1.0 AND dep_delay > 15 THEN 1 ELSE 0 END AS is_late
  FROM flights
  WHERE flight_date IS NOT NULL AND origin_n IN ('JFK', 'SFO', 'LAX', 'ORD', 'DFW')
),
daily AS (
  SELECT airport, flight_date, count(*) AS flights, sum(is_cancelled) AS cancelled, sum(is_late) AS delayed
  FROM marked GROUP BY airport, flight_date
),
usual AS (
  SELECT d.airport, d.flight_date, 100.0 * sum(b.cancelled + b.delayed) / sum(b.flights) AS usual_pct
  FROM daily d
  JOIN daily b ON b.airport = d.airport AND b.flight_date < d.flight_date AND b.flight_date >= d.flight_date - 28
  GROUP BY d.airport, d.flight_date
),
weather AS (
  SELECT airport, obs_date AS flight_date, avg(avg_wind) AS avg_wind, avg(precip) AS precip,
         avg(snow) AS snow, avg(max_temp) AS max_temp, avg(min_temp) AS min_temp
  FROM clean_weather GROUP BY airport, obs_date
)
SELECT airport, flight_date, flights, cancelled, delayed,
       100.0 * (cancelled + delayed) / flights AS disrupted_pct, usual_pct,
       avg_wind, precip, snow, max_temp, min_temp
FROM daily LEFT JOIN usual USING (airport, flight_date) LEFT JOIN weather USING (airport, flight_date)
ORDER BY disrupted_pct - usual_pct DESC NULLS LAST, airport, flight_date
