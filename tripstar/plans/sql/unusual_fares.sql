SELECT f.*, u.usual / 100 AS usual_fare
FROM rides_fact AS f
JOIN (SELECT pickup_location_id AS p, dropoff_location_id AS d, median(CAST(round(CAST(fare_amount AS DOUBLE) * 100) AS BIGINT)) AS usual
      FROM rides_fact WHERE fare_amount > 0 GROUP BY ALL) AS u
  ON f.pickup_location_id = u.p AND f.dropoff_location_id = u.d
WHERE f.fare_amount > 0 AND round(CAST(f.fare_amount AS DOUBLE) * 100) > 3 * u.usual
