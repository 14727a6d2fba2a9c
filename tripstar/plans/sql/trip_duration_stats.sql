SELECT hour(tpep_pickup_datetime) AS hour,
       count(*) AS ride_cnt,
       avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000 AS avg_duration_min,
       count(*) FILTER (WHERE epoch_us(tpep_dropoff_datetime) < epoch_us(tpep_pickup_datetime)) AS negative_cnt,
       count(*) FILTER (WHERE epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) >= 86400000000) AS multi_day_cnt
FROM classified_trips
WHERE reject_reason IS NULL
GROUP BY hour
ORDER BY hour
