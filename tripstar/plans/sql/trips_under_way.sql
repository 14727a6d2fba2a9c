SELECT c.datetime_id, count(f.pickup_datetime_id) AS under_way_cnt
FROM datetime_dim AS c
LEFT JOIN rides_fact AS f ON f.pickup_datetime_id <= c.datetime_id AND c.datetime_id <= f.dropoff_datetime_id
GROUP BY c.datetime_id
