SELECT *
FROM rides_fact
ORDER BY vendor_id NULLS FIRST, pickup_datetime_id NULLS FIRST, dropoff_datetime_id NULLS FIRST,
         pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST, rate_code_id NULLS FIRST,
         payment_type_id NULLS FIRST, airport_fee NULLS FIRST, congestion_surcharge NULLS FIRST,
         total_amount NULLS FIRST, improvement_surcharge NULLS FIRST, tolls_amount NULLS FIRST,
         tip_amount NULLS FIRST, mta_tax NULLS FIRST, extra NULLS FIRST, fare_amount NULLS FIRST,
         trip_distance NULLS FIRST, passenger_count NULLS FIRST
LIMIT 5
