SELECT d.hour, avg(CAST(f.extra AS DOUBLE)) AS avg_surcharge_by_hour, count(f.vendor_id) AS ride_cnt_by_hour
FROM rides_fact f JOIN datetime_dim d ON f.pickup_datetime_id = d.datetime_id
WHERE f.extra >= 0
GROUP BY d.hour
ORDER BY ride_cnt_by_hour DESC, d.hour
