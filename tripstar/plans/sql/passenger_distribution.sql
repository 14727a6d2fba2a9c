SELECT passenger_count, count(*) AS rides_by_passenger_cnt
FROM rides_fact
GROUP BY passenger_count
