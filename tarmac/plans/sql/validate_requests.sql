WITH requests AS (
  SELECT DISTINCT request_id, upper(trim(airport, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS airport, zip, flight_date, distance, submitted_at
  FROM delay_requests
),
known AS (SELECT DISTINCT upper(trim(airport, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS k_airport FROM climate_normals)
SELECT r.*,
       CASE WHEN r.flight_date IS NULL OR r.distance IS NULL THEN 'missing_field'
            WHEN k.k_airport IS NULL THEN 'unknown_airport'
            ELSE 'ok' END AS status
FROM requests r LEFT JOIN known k ON k.k_airport = r.airport
