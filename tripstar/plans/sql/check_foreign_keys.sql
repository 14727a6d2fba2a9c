SELECT 'pickup_datetime_id' AS fk_column,
       count(*) FILTER (WHERE pickup_datetime_id IS NOT NULL AND pickup_datetime_id NOT IN (SELECT datetime_id FROM datetime_dim)) AS orphan_cnt
FROM rides_fact
UNION ALL
SELECT 'dropoff_datetime_id',
       count(*) FILTER (WHERE dropoff_datetime_id IS NOT NULL AND dropoff_datetime_id NOT IN (SELECT datetime_id FROM datetime_dim))
FROM rides_fact
UNION ALL
SELECT 'pickup_location_id',
       count(*) FILTER (WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM zone_lookup WHERE location_id IS NOT NULL))
FROM rides_fact
UNION ALL
SELECT 'dropoff_location_id',
       count(*) FILTER (WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM zone_lookup WHERE location_id IS NOT NULL))
FROM rides_fact
UNION ALL
SELECT 'rate_code_id',
       count(*) FILTER (WHERE rate_code_id IS NOT NULL AND rate_code_id NOT IN (SELECT rate_code_id FROM rate_code_dim))
FROM rides_fact
UNION ALL
SELECT 'payment_type_id',
       count(*) FILTER (WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT payment_type_id FROM payment_type_dim))
FROM rides_fact
