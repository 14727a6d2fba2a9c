SELECT correction AS source_file,
       CAST(sum(resent) AS BIGINT) AS resent_cnt,
       CAST(sum(CASE WHEN first > 0 THEN resent ELSE 0 END) AS BIGINT) AS repeated_cnt,
       CAST(sum(CASE WHEN first = 0 THEN resent ELSE 0 END) AS BIGINT) AS new_cnt,
       CAST(sum(first) AS BIGINT) AS first_cnt,
       CAST(sum(CASE WHEN resent = 0 THEN first ELSE 0 END) AS BIGINT) AS not_resent_cnt
FROM (SELECT c.correction, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
             fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
             count(*) FILTER (WHERE t.source_file = c.correction) AS resent,
             count(*) FILTER (WHERE t.source_file <> c.correction) AS first
      FROM trip_records AS t
      JOIN (SELECT DISTINCT source_file AS correction FROM trip_records WHERE source_file LIKE '%\_resent.csv' ESCAPE '\') AS c
        ON t.source_file IN (c.correction, replace(c.correction, '_resent.csv', '.csv'))
      GROUP BY ALL) AS trips
GROUP BY correction
