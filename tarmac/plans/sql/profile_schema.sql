SELECT table_name,
       CAST(ordinal_position AS INTEGER) AS position,
       column_name,
       CASE data_type
         WHEN 'INTEGER' THEN 'int'
         WHEN 'BIGINT' THEN 'bigint'
         WHEN 'DOUBLE' THEN 'double'
         WHEN 'VARCHAR' THEN 'string'
         WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'DATE' THEN 'date'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
         WHEN 'TIMESTAMP' THEN 'timestamp'
         ELSE lower(data_type)
       END AS data_type
FROM information_schema.columns
WHERE table_name IN ('flight_records', 'weather_daily', 'climate_normals', 'forecast_periods',
                     'delay_requests', 'scoring_rows')
