SELECT min(trip_distance) AS min_distance, max(trip_distance) AS max_distance,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM rides_fact
