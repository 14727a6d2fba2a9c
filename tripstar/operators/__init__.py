"""DataFrame -> DataFrame operators: dimensions, the fact transform, joins,
profiling, quality checks and table layout."""
