SELECT *, CAST(tpep_pickup_datetime AS DATE) AS ride_date
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-03-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-03-31 00:00:00'
