SELECT p.payment_type_id, p.payment_type_name, count(*) AS ride_cnt,
       CAST(round(CAST(CAST(100 * sum(CAST(f.tip_amount AS DOUBLE)) / sum(CAST(f.fare_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tip_rate_pct
FROM rides_fact f JOIN payment_type_dim p ON f.payment_type_id = p.payment_type_id
WHERE f.fare_amount > 0
GROUP BY p.payment_type_id, p.payment_type_name
