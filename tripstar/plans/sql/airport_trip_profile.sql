SELECT CAST(pickup_datetime_id % 100 AS INTEGER) AS hour,
       count(*) AS ride_cnt,
       avg(CAST(fare_amount AS DOUBLE)) AS avg_fare,
       avg(CAST(total_amount AS DOUBLE)) AS avg_total,
       count(*) FILTER (WHERE airport_fee > 0) AS fee_ride_cnt,
       100.0 * count(*) FILTER (WHERE airport_fee > 0) / count(*) AS fee_pct
FROM rides_fact
WHERE pickup_location_id IN (SELECT location_id FROM zone_lookup WHERE service_zone = 'Airports')
   OR dropoff_location_id IN (SELECT location_id FROM zone_lookup WHERE service_zone = 'Airports')
GROUP BY ALL
