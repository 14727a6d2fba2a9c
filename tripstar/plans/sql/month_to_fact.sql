SELECT vendor_id, pickup_datetime_id, dropoff_datetime_id, pickup_location_id, dropoff_location_id, rate_code_id,
       payment_type_id, airport_fee, congestion_surcharge, total_amount, improvement_surcharge, tolls_amount,
       tip_amount, mta_tax, extra, fare_amount, trip_distance, passenger_count
FROM rides_fact
WHERE pickup_datetime_id < 2024033100
