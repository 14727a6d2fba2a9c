SELECT *,
       make_date(CAST(pickup_datetime_id // 1000000 AS BIGINT), CAST(pickup_datetime_id // 10000 % 100 AS BIGINT),
                 CAST(pickup_datetime_id // 100 % 100 AS BIGINT)) AS pickup_date
FROM rides_fact
