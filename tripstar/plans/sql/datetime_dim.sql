SELECT * FROM datetime_dim
