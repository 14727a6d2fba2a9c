SELECT
    CAST(round(CAST(CAST(100 * sum(CAST(airport_fee AS DOUBLE)) / sum(CAST(total_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS airport_fee_dist,
    CAST(round(CAST(CAST(100 * sum(CAST(congestion_surcharge AS DOUBLE)) / sum(CAST(total_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS congestion_surcharge_dist,
    CAST(round(CAST(CAST(100 * sum(CAST(tolls_amount AS DOUBLE)) / sum(CAST(total_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tolls_amount_dist,
    CAST(round(CAST(CAST(100 * sum(CAST(improvement_surcharge AS DOUBLE)) / sum(CAST(total_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS improvement_surcharge_dist,
    CAST(round(CAST(CAST(100 * sum(CAST(mta_tax AS DOUBLE)) / sum(CAST(total_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS mta_tax_dist,
    CAST(round(CAST(CAST(100 * sum(CAST(extra AS DOUBLE)) / sum(CAST(total_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS extra_dist,
    CAST(round(CAST(CAST(100 * sum(CAST(fare_amount AS DOUBLE)) / sum(CAST(total_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS fare_amount_dist,
    CAST(round(CAST(CAST(100 * sum(CAST(tip_amount AS DOUBLE)) / sum(CAST(total_amount AS DOUBLE)) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS tip_amount_dist
FROM rides_fact
WHERE fare_amount > 0 AND total_amount > 0
