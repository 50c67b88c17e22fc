SELECT year, month, day_of_month, day_of_week, origin, dest, crs_dep_time, dep_time,
       dep_delay, arr_time, arr_delay, cancelled, distance
FROM flight_records
WHERE upper(trim(origin, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('JFK', 'SFO', 'LAX', 'ORD', 'DFW')
   OR upper(trim(dest, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('JFK', 'SFO', 'LAX', 'ORD', 'DFW')
