SELECT * FROM rate_code_dim
