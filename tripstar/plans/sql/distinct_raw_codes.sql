SELECT DISTINCT 'ratecodeid' AS code_column, CAST(ratecodeid AS DOUBLE) AS code_value FROM trip_records
UNION
SELECT DISTINCT 'payment_type', CAST(payment_type AS DOUBLE) FROM trip_records
UNION
SELECT DISTINCT 'vendorid', CAST(vendorid AS DOUBLE) FROM trip_records
