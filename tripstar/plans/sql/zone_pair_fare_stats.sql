-- Exact lower medians; sketches return the same while a pair has few trips.
SELECT pickup_location_id, dropoff_location_id, count(*) AS ride_cnt,
       CAST(quantile_disc(fare_amount, 0.5) AS DOUBLE) AS median_fare,
       CAST(quantile_disc(trip_distance, 0.5) AS DOUBLE) AS median_distance
FROM rides_fact
GROUP BY ALL
