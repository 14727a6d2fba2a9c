SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       count(*) AS row_cnt,
       count(*) FILTER (WHERE file_landed_at >= CAST(CAST(tpep_pickup_datetime AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS late_cnt
FROM trip_records
GROUP BY pickup_date
