SELECT z.borough, count(*) AS ride_cnt_by_borough
FROM rides_fact f JOIN zone_lookup z ON z.location_id = f.pickup_location_id
GROUP BY z.borough
