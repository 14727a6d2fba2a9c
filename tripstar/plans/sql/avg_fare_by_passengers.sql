SELECT passenger_count,
       CAST(round(CAST(CAST(avg(CAST(fare_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_fare_passenger_cnt
FROM rides_fact
WHERE fare_amount > 0
GROUP BY passenger_count
ORDER BY avg_fare_passenger_cnt DESC, passenger_count
