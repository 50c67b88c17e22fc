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
),
complete_rows AS (SELECT * FROM clean_weather WHERE max_temp IS NOT NULL AND min_temp IS NOT NULL AND avg_wind IS NOT NULL AND precip IS NOT NULL AND snow IS NOT NULL AND obs_date IS NOT NULL AND airport IS NOT NULL)
SELECT 'max_temp' AS column_name, 'int' AS data_type, CAST(min(max_temp) AS DOUBLE) AS min_number, CAST(max(max_temp) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(count(DISTINCT max_temp) AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_length FROM complete_rows
UNION ALL
SELECT 'min_temp', 'int', CAST(min(min_temp) AS DOUBLE), CAST(max(min_temp) AS DOUBLE), NULL, NULL, CAST(count(DISTINCT min_temp) AS BIGINT), NULL FROM complete_rows
UNION ALL
SELECT 'avg_wind', 'double', CAST(min(avg_wind) AS DOUBLE), CAST(max(avg_wind) AS DOUBLE), NULL, NULL, CAST(count(DISTINCT avg_wind) AS BIGINT), NULL FROM complete_rows
UNION ALL
SELECT 'precip', 'double', CAST(min(precip) AS DOUBLE), CAST(max(precip) AS DOUBLE), NULL, NULL, CAST(count(DISTINCT precip) AS BIGINT), NULL FROM complete_rows
UNION ALL
SELECT 'snow', 'double', CAST(min(snow) AS DOUBLE), CAST(max(snow) AS DOUBLE), NULL, NULL, CAST(count(DISTINCT snow) AS BIGINT), NULL FROM complete_rows
UNION ALL
SELECT 'obs_date' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(strftime(obs_date, '%Y-%m-%d')) AS min_text, max(strftime(obs_date, '%Y-%m-%d')) AS max_text, CAST(count(DISTINCT strftime(obs_date, '%Y-%m-%d')) AS BIGINT) AS n_distinct, CAST(max(length(strftime(obs_date, '%Y-%m-%d'))) AS INTEGER) AS max_length FROM clean_weather
UNION ALL
SELECT 'airport' AS column_name, 'string' AS data_type, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(airport) AS min_text, max(airport) AS max_text, CAST(count(DISTINCT airport) AS BIGINT) AS n_distinct, CAST(max(length(airport)) AS INTEGER) AS max_length FROM clean_weather
