SELECT pickup_location_id,
       make_date(CAST(pickup_datetime_id // 1000000 AS BIGINT), CAST(pickup_datetime_id // 10000 % 100 AS BIGINT),
                 CAST(pickup_datetime_id // 100 % 100 AS BIGINT)) AS ride_date,
       count(*) AS ride_cnt,
       sum(CAST(total_amount AS DOUBLE)) AS total_amount_sum,
       count(*) FILTER (WHERE total_amount < 0) AS refund_cnt,
       sum(CASE WHEN total_amount < 0 THEN CAST(total_amount AS DOUBLE) ELSE 0.0 END) AS refund_sum
FROM rides_fact
GROUP BY pickup_location_id, ride_date
