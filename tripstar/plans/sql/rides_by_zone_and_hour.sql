SELECT pickup_location_id, CAST(pickup_datetime_id % 100 AS INTEGER) AS hour, count(*) AS ride_cnt
FROM rides_fact
GROUP BY pickup_location_id, hour
