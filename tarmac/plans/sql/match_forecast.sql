WITH parsed AS (
  SELECT DISTINCT zip, period_no,
         TRY_CAST(split_part(start_time, 'T', 1) AS DATE) AS forecast_date,
         TRY_CAST(split_part(wind_speed, ' ', 1) AS DOUBLE) AS wind,
         temperature, short_forecast
  FROM forecast_periods
),
requests AS (
  SELECT DISTINCT request_id, upper(trim(airport, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS airport, zip, flight_date, distance
  FROM delay_requests
),
first_of_day AS (SELECT zip, forecast_date, min(period_no) AS pn FROM parsed GROUP BY 1, 2),
last_of_zip AS (SELECT zip, max(period_no) AS pn FROM parsed GROUP BY 1),
matched AS (
  SELECT r.request_id, r.airport, r.zip, r.flight_date, r.distance,
         coalesce(d.pn, l.pn) AS period_no,
         d.pn IS NOT NULL AS forecast_matched,
         p.wind, p.temperature, p.short_forecast
  FROM requests r
  LEFT JOIN first_of_day d ON d.zip = r.zip AND d.forecast_date = r.flight_date
  LEFT JOIN last_of_zip l ON l.zip = r.zip
  LEFT JOIN parsed p ON p.zip = r.zip AND p.period_no = coalesce(d.pn, l.pn)
)
SELECT * FROM matched
