WITH parsed AS (
  SELECT DISTINCT zip, period_no,
         TRY_CAST(split_part(start_time, 'T', 1) AS DATE) AS forecast_date,
         TRY_CAST(split_part(wind_speed, ' ', 1) AS DOUBLE) AS wind,
         temperature, short_forecast
  FROM forecast_periods
)
SELECT * FROM parsed
