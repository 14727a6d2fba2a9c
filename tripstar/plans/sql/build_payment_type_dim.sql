SELECT * FROM payment_type_dim
