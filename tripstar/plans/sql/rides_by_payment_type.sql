SELECT p.payment_type_id, p.payment_type_name, count(*) AS ride_cnt
FROM rides_fact f JOIN payment_type_dim p ON f.payment_type_id = p.payment_type_id
GROUP BY p.payment_type_id, p.payment_type_name
