-- Star schema of the delivered month in DuckDB, as CTEs shared by the
-- reference queries: the hourly calendar (2024-03-01 00:00 through
-- 2024-03-31 00:00, both included), keyed raw trips, the fact rows and the
-- two code dimensions built from the raw codes.
datetime_dim AS (
    SELECT CAST(year(h) * 1000000 + month(h) * 10000 + day(h) * 100 + hour(h) AS INTEGER) AS datetime_id,
           h AS datetime,
           CAST(year(h) AS SMALLINT) AS year,
           CAST(month(h) AS SMALLINT) AS month,
           CAST(day(h) AS SMALLINT) AS day,
           CAST(hour(h) AS SMALLINT) AS hour,
           CAST(isodow(h) - 1 AS SMALLINT) AS weekday
    FROM generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-31 00:00:00', INTERVAL 1 HOUR) AS t(h)
),
keyed_trips AS (
    SELECT *,
           CAST(year(tpep_pickup_datetime) * 1000000 + month(tpep_pickup_datetime) * 10000
                + day(tpep_pickup_datetime) * 100 + hour(tpep_pickup_datetime) AS INTEGER) AS pk,
           CAST(year(tpep_dropoff_datetime) * 1000000 + month(tpep_dropoff_datetime) * 10000
                + day(tpep_dropoff_datetime) * 100 + hour(tpep_dropoff_datetime) AS INTEGER) AS dk,
           CAST(trunc(CASE WHEN ratecodeid IS NULL OR isnan(ratecodeid) THEN 1 ELSE ratecodeid END) AS INTEGER) AS rc
    FROM trip_records
),
classified_trips AS (
    SELECT *,
           CASE WHEN pk NOT IN (SELECT datetime_id FROM datetime_dim) OR pk IS NULL
                  OR dk NOT IN (SELECT datetime_id FROM datetime_dim) OR dk IS NULL THEN 'outside_calendar'
                WHEN rc = 99 THEN 'rate_code_99' END AS reject_reason
    FROM keyed_trips
),
rides_fact AS (
    SELECT CAST(vendorid AS INTEGER) AS vendor_id,
           pk AS pickup_datetime_id,
           dk AS dropoff_datetime_id,
           CAST(pulocationid AS INTEGER) AS pickup_location_id,
           CAST(dolocationid AS INTEGER) AS dropoff_location_id,
           rc AS rate_code_id,
           CAST(payment_type AS INTEGER) AS payment_type_id,
           CAST(CASE WHEN airport_fee IS NULL OR isnan(airport_fee) THEN 0 ELSE airport_fee END AS FLOAT) AS airport_fee,
           CAST(CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0 ELSE congestion_surcharge END AS FLOAT) AS congestion_surcharge,
           CAST(total_amount AS FLOAT) AS total_amount,
           CAST(improvement_surcharge AS FLOAT) AS improvement_surcharge,
           CAST(tolls_amount AS FLOAT) AS tolls_amount,
           CAST(tip_amount AS FLOAT) AS tip_amount,
           CAST(mta_tax AS FLOAT) AS mta_tax,
           CAST(extra AS FLOAT) AS extra,
           CAST(fare_amount AS FLOAT) AS fare_amount,
           CAST(trip_distance AS FLOAT) AS trip_distance,
           CAST(trunc(CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0 ELSE passenger_count END) AS INTEGER) AS passenger_count
    FROM classified_trips
    WHERE reject_reason IS NULL
),
rate_code_dim AS (
    SELECT CAST(c AS INTEGER) AS rate_code_id,
           CASE c WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
                  WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END AS rate_code_name
    FROM (SELECT DISTINCT ratecodeid AS c FROM trip_records) AS codes
    WHERE c IN (1, 2, 3, 4, 5, 6)
),
payment_type_dim AS (
    SELECT CAST(c AS INTEGER) AS payment_type_id,
           CASE c WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                  WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip' END AS payment_type_name
    FROM (SELECT DISTINCT payment_type AS c FROM trip_records) AS codes
    WHERE c IN (0, 1, 2, 3, 4, 6)
)
