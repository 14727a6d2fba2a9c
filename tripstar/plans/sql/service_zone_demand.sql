SELECT z.service_zone, CAST(f.pickup_datetime_id % 100 AS INTEGER) AS hour, count(*) AS ride_cnt
FROM rides_fact f JOIN zone_lookup z ON z.location_id = f.pickup_location_id
GROUP BY z.service_zone, hour
