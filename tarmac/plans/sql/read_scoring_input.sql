SELECT DISTINCT row_id, dep_delay, arr_delay, avg_wind, precip, snow, max_temp, min_temp, distance,
       (dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND avg_wind IS NOT NULL AND precip IS NOT NULL
        AND snow IS NOT NULL AND max_temp IS NOT NULL AND min_temp IS NOT NULL AND distance IS NOT NULL)
         AS complete
FROM scoring_rows
