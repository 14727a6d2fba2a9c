SELECT d.weekday, count(*) AS ride_cnt
FROM rides_fact f JOIN datetime_dim d ON f.pickup_datetime_id = d.datetime_id
GROUP BY d.weekday
ORDER BY d.weekday
