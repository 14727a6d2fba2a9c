SELECT fare_amount, trip_distance
FROM rides_fact
WHERE trip_distance <> 0
ORDER BY fare_amount, trip_distance
