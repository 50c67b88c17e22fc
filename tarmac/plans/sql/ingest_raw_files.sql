SELECT 'flight_records' AS dataset, source_file AS part, CAST(count(*) AS BIGINT) AS rows
FROM flight_records GROUP BY source_file
UNION ALL
SELECT 'weather_daily', airport, CAST(count(*) AS BIGINT)
FROM weather_daily GROUP BY airport
