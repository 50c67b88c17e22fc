WITH flights AS (
  SELECT *,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS flight_date,
         upper(trim(origin, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS origin_n,
         upper(trim(dest, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS dest_n
  FROM flight_records
),
judged AS (
  SELECT *,
         CASE
           WHEN year IS NULL OR month IS NULL OR day_of_month IS NULL OR day_of_week IS NULL
             OR origin IS NULL OR dest IS NULL OR crs_dep_time IS NULL OR dep_time IS NULL
             OR dep_delay IS NULL OR arr_time IS NULL OR arr_delay IS NULL OR cancelled IS NULL
             OR distance IS NULL OR flight_date IS NULL THEN 'incomplete'
           WHEN cancelled = 1.0 THEN 'cancelled'
           WHEN NOT (origin_n IN ('JFK', 'SFO', 'LAX', 'ORD', 'DFW')
                     OR dest_n IN ('JFK', 'SFO', 'LAX', 'ORD', 'DFW')) THEN 'other_airport'
         END AS reason
  FROM flights
),
kept AS (
  SELECT row_number() OVER () AS id, *,
         upper(trim(tail_number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS tail
  FROM judged WHERE reason IS NULL
),
paired AS (
  SELECT d.id, d.origin_n AS airport, d.dep_delay, a.arr_delay
  FROM kept d
  LEFT JOIN kept a ON a.flight_date = d.flight_date AND a.tail = d.tail AND d.tail <> ''
    AND a.dest_n = d.origin_n AND a.crs_dep_time < d.crs_dep_time
  WHERE d.origin_n IN ('JFK', 'SFO', 'LAX', 'ORD', 'DFW')
  QUALIFY row_number() OVER (
    PARTITION BY d.id
    ORDER BY a.crs_dep_time DESC NULLS LAST, a.loaded_at DESC NULLS LAST, a.arr_delay DESC NULLS LAST
  ) = 1
)
SELECT airport,
       CASE WHEN arr_delay > 15 THEN 'late' WHEN arr_delay IS NOT NULL THEN 'on_time' ELSE 'none' END AS inbound,
       CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (dep_delay > 15) AS BIGINT) AS delayed,
       100.0 * count(*) FILTER (dep_delay > 15) / count(*) AS delay_pct
FROM paired
GROUP BY ALL
