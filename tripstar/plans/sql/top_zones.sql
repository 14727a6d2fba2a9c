SELECT role, CAST(zone_rank AS INTEGER) AS zone_rank, location_id, ride_cnt
FROM (
    SELECT role, location_id, ride_cnt,
           row_number() OVER (PARTITION BY role ORDER BY ride_cnt DESC, location_id) AS zone_rank
    FROM (
        SELECT 'pickup' AS role, pickup_location_id AS location_id, count(*) AS ride_cnt FROM rides_fact GROUP BY 2
        UNION ALL
        SELECT 'dropoff' AS role, dropoff_location_id AS location_id, count(*) AS ride_cnt FROM rides_fact GROUP BY 2
    ) AS counts
) AS ranked
WHERE zone_rank <= 10
