SELECT payment_type, count(*) AS ride_cnt, count(*) FILTER (WHERE abs(off_by) >= 0.005) AS off_cnt,
       coalesce(sum(off_by) FILTER (WHERE off_by >= 0.005), 0.0) AS over_sum,
       coalesce(-sum(off_by) FILTER (WHERE off_by <= -0.005), 0.0) AS under_sum
FROM (SELECT payment_type, total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
                                           + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)) AS off_by
      FROM trip_records) AS rows_off
GROUP BY payment_type
