SELECT CASE WHEN congestion_surcharge > 0 THEN 'charged' WHEN congestion_surcharge = 0 THEN 'none'
            WHEN congestion_surcharge < 0 THEN 'reversed' END AS surcharge_class,
       count(*) AS ride_cnt,
       avg(CAST(fare_amount AS DOUBLE)) AS avg_fare,
       avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM rides_fact
GROUP BY surcharge_class
