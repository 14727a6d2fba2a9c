SELECT CAST(tpep_pickup_datetime AS DATE) AS ride_date,
       count(*) AS fact_cnt,
       count(*) FILTER (WHERE file_landed_at < CAST(CAST(tpep_pickup_datetime AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS on_time_cnt,
       count(*) FILTER (WHERE file_landed_at >= CAST(CAST(tpep_pickup_datetime AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS late_cnt
FROM classified_trips
WHERE reject_reason IS NULL
GROUP BY ride_date
