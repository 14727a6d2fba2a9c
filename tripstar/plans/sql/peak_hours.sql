SELECT d.hour, count(*) AS ride_cnt
FROM rides_fact f JOIN datetime_dim d ON f.pickup_datetime_id = d.datetime_id
GROUP BY d.hour
ORDER BY ride_cnt DESC, d.hour
