SELECT location_id, datetime_id, departure_cnt, arrival_cnt,
       CAST(sum(arrival_cnt - departure_cnt) OVER (PARTITION BY location_id ORDER BY datetime_id) AS BIGINT) AS balance
FROM (SELECT location_id, datetime_id, CAST(sum(departures) AS BIGINT) AS departure_cnt, CAST(sum(arrivals) AS BIGINT) AS arrival_cnt
      FROM (SELECT pickup_location_id AS location_id, pickup_datetime_id AS datetime_id, 1 AS departures, 0 AS arrivals FROM rides_fact
            UNION ALL
            SELECT dropoff_location_id, dropoff_datetime_id, 0, 1 FROM rides_fact) AS ends
      GROUP BY ALL) AS hourly
