SELECT 'trip_records' AS table_name, count(*) AS row_cnt FROM trip_records
UNION ALL SELECT 'landed_lines', count(*) FROM landed_lines
UNION ALL SELECT 'zone_lookup', count(*) FROM zone_lookup
