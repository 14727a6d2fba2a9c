SELECT count(*) AS ride_cnt,
       count(*) FILTER (WHERE airport_fee > 0) AS airport_fee_rides,
       CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(100.0 * count(*) FILTER (WHERE airport_fee > 0) / count(*) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS airport_fee_pct
FROM rides_fact
