WITH reports AS (
  SELECT DISTINCT * FROM weather_daily
),
parsed_weather AS (
  SELECT *,
         upper(trim(airport, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS airport_n,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
           TRY_CAST(printf('20%s-%02d-%02d', split_part(obs_date, '/', 3),
                           CAST(split_part(obs_date, '/', 1) AS INTEGER),
                           CAST(split_part(obs_date, '/', 2) AS INTEGER)) AS DATE)
         END AS obs_day
  FROM reports
),
latest AS (
  SELECT *, rank() OVER (PARTITION BY airport_n, obs_day ORDER BY loaded_at DESC) AS age
  FROM parsed_weather WHERE obs_day IS NOT NULL
),
daily AS (
  SELECT airport_n AS airport, obs_day, avg(max_temp) AS max_temp, avg(min_temp) AS min_temp,
         avg(avg_wind) AS avg_wind, avg(precip) AS precip, avg(snow) AS snow
  FROM latest WHERE age = 1 GROUP BY airport_n, obs_day
)
SELECT airport, CAST(month(obs_day) AS INTEGER) AS month, avg(max_temp) AS max_temp, avg(min_temp) AS min_temp,
       avg(avg_wind) AS avg_wind,
       avg(precip) * day(last_day(make_date(2001, month(obs_day), 1))) AS precip,
       avg(snow) * day(last_day(make_date(2001, month(obs_day), 1))) AS snow
FROM daily GROUP BY airport, month(obs_day)
