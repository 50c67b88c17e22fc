WITH parsed_weather AS (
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
)
SELECT * FROM clean_weather
