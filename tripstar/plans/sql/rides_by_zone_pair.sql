SELECT pickup_location_id, dropoff_location_id, count(*) AS ride_cnt
FROM rides_fact
GROUP BY pickup_location_id, dropoff_location_id
