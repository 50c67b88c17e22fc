SELECT year, month, day_of_month, day_of_week, origin, dest, crs_dep_time, dep_time,
       dep_delay, arr_time, arr_delay, cancelled, distance, source_file
FROM flight_records
