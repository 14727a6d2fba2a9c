SELECT CAST(floor(trip_distance) AS BIGINT) AS bucket_start, count(*) AS ride_cnt
FROM rides_fact
GROUP BY bucket_start
