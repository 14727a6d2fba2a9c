SELECT column_name, CAST(null_cnt AS BIGINT) AS null_cnt
FROM (
    SELECT
        count(*) FILTER (WHERE vendorid IS NULL) AS vendorid,
        count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS tpep_pickup_datetime,
        count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS tpep_dropoff_datetime,
        count(*) FILTER (WHERE passenger_count IS NULL OR isnan(passenger_count)) AS passenger_count,
        count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance)) AS trip_distance,
        count(*) FILTER (WHERE ratecodeid IS NULL OR isnan(ratecodeid)) AS ratecodeid,
        count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS store_and_fwd_flag,
        count(*) FILTER (WHERE pulocationid IS NULL) AS pulocationid,
        count(*) FILTER (WHERE dolocationid IS NULL) AS dolocationid,
        count(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
        count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS fare_amount,
        count(*) FILTER (WHERE extra IS NULL OR isnan(extra)) AS extra,
        count(*) FILTER (WHERE mta_tax IS NULL OR isnan(mta_tax)) AS mta_tax,
        count(*) FILTER (WHERE tip_amount IS NULL OR isnan(tip_amount)) AS tip_amount,
        count(*) FILTER (WHERE tolls_amount IS NULL OR isnan(tolls_amount)) AS tolls_amount,
        count(*) FILTER (WHERE improvement_surcharge IS NULL OR isnan(improvement_surcharge)) AS improvement_surcharge,
        count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) AS total_amount,
        count(*) FILTER (WHERE congestion_surcharge IS NULL OR isnan(congestion_surcharge)) AS congestion_surcharge,
        count(*) FILTER (WHERE airport_fee IS NULL OR isnan(airport_fee)) AS airport_fee,
        count(*) FILTER (WHERE source_file IS NULL) AS source_file,
        count(*) FILTER (WHERE file_landed_at IS NULL) AS file_landed_at
    FROM trip_records
) UNPIVOT (null_cnt FOR column_name IN (
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
    store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file, file_landed_at))
