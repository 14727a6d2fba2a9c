SELECT 'location_dim' AS table_name, 'location_id' AS column_name, 'not_null' AS rule,
       count(*) FILTER (WHERE location_id IS NULL) AS violation_cnt FROM zone_lookup
UNION ALL SELECT 'location_dim', 'borough', 'max_len', count(*) FILTER (WHERE octet_length(encode(borough)) > 20) FROM zone_lookup
UNION ALL SELECT 'location_dim', 'zone', 'max_len', count(*) FILTER (WHERE octet_length(encode(zone)) > 50) FROM zone_lookup
UNION ALL SELECT 'location_dim', 'service_zone', 'max_len', count(*) FILTER (WHERE octet_length(encode(service_zone)) > 15) FROM zone_lookup
UNION ALL SELECT 'rides_fact', 'pickup_datetime_id', 'not_null', count(*) FILTER (WHERE pickup_datetime_id IS NULL) FROM rides_fact
UNION ALL SELECT 'rides_fact', 'dropoff_datetime_id', 'not_null', count(*) FILTER (WHERE dropoff_datetime_id IS NULL) FROM rides_fact
UNION ALL SELECT 'rides_fact', 'pickup_location_id', 'not_null', count(*) FILTER (WHERE pickup_location_id IS NULL) FROM rides_fact
UNION ALL SELECT 'rides_fact', 'dropoff_location_id', 'not_null', count(*) FILTER (WHERE dropoff_location_id IS NULL) FROM rides_fact
UNION ALL SELECT 'rides_fact', 'rate_code_id', 'not_null', count(*) FILTER (WHERE rate_code_id IS NULL) FROM rides_fact
UNION ALL SELECT 'rides_fact', 'payment_type_id', 'not_null', count(*) FILTER (WHERE payment_type_id IS NULL) FROM rides_fact
