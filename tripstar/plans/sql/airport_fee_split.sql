SELECT CAST(sum(CASE WHEN airport_fee > 0 THEN 1 ELSE 0 END) AS BIGINT) AS airport_fee_rides,
       CAST(sum(CASE WHEN airport_fee = 0 THEN 1 ELSE 0 END) AS BIGINT) AS no_airport_fee_rides
FROM rides_fact
