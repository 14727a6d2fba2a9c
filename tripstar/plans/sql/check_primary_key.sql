SELECT 'location_dim' AS table_name, CAST(location_id AS BIGINT) AS key_value, count(*) AS row_cnt
FROM zone_lookup GROUP BY location_id HAVING count(*) > 1 OR location_id IS NULL
UNION ALL
SELECT 'datetime_dim', CAST(datetime_id AS BIGINT), count(*)
FROM datetime_dim GROUP BY datetime_id HAVING count(*) > 1 OR datetime_id IS NULL
UNION ALL
SELECT 'rate_code_dim', CAST(rate_code_id AS BIGINT), count(*)
FROM rate_code_dim GROUP BY rate_code_id HAVING count(*) > 1 OR rate_code_id IS NULL
UNION ALL
SELECT 'payment_type_dim', CAST(payment_type_id AS BIGINT), count(*)
FROM payment_type_dim GROUP BY payment_type_id HAVING count(*) > 1 OR payment_type_id IS NULL
