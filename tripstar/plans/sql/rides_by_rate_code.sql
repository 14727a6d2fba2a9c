SELECT r.rate_code_id, r.rate_code_name, count(*) AS ride_cnt
FROM rides_fact f JOIN rate_code_dim r ON f.rate_code_id = r.rate_code_id
GROUP BY r.rate_code_id, r.rate_code_name
