SELECT pickup_location_id, window_start,
       count(*) FILTER (WHERE NOT late) AS ride_cnt, count(*) FILTER (WHERE late) AS late_cnt
FROM (
  SELECT CAST(pulocationid AS INTEGER) AS pickup_location_id,
         time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS window_start,
         coalesce(file_landed_at >= window_start + INTERVAL 15 MINUTE + INTERVAL 48 HOUR, false) AS late
  FROM trip_records
)
GROUP BY ALL
