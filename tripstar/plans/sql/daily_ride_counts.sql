SELECT make_date(CAST(pickup_datetime_id // 1000000 AS BIGINT), CAST(pickup_datetime_id // 10000 % 100 AS BIGINT),
                 CAST(pickup_datetime_id // 100 % 100 AS BIGINT)) AS ride_date,
       count(*) AS ride_cnt,
       sum(CAST(total_amount AS DOUBLE)) AS total_amount_sum
FROM rides_fact
GROUP BY ride_date
ORDER BY ride_date
