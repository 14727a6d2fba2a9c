SELECT ride_date, payment_type_id, rate_code_id, count(*) AS ride_cnt,
       sum(CAST(fare_amount AS DOUBLE)) AS fare_sum, sum(CAST(tip_amount AS DOUBLE)) AS tip_sum, sum(CAST(total_amount AS DOUBLE)) AS total_sum
FROM (SELECT *, make_date(CAST(pickup_datetime_id // 1000000 AS BIGINT), CAST(pickup_datetime_id // 10000 % 100 AS BIGINT),
                          CAST(pickup_datetime_id // 100 % 100 AS BIGINT)) AS ride_date
      FROM rides_fact) AS dated
GROUP BY CUBE (ride_date, payment_type_id, rate_code_id)
