SELECT count(DISTINCT pulocationid) AS pickup_zone_cnt, count(DISTINCT dolocationid) AS dropoff_zone_cnt
FROM trip_records
