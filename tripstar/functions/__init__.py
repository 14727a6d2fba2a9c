"""Column expressions: hour keys, calendar parts, code labels and CSV field parsing."""
