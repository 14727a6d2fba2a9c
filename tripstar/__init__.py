"""tripstar: a taxi-trip star-schema warehouse built on Spark.

Raw trip records are split into daily landing folders, turned into fact rows
keyed by pickup and drop-off hour, loaded into a star schema with calendar,
rate-code, payment-type and location dimensions, checked for quality and
layout, and summarised by reports on demand, fares, distances and surcharges.
Everything runs as DataFrame, SQL or Structured Streaming jobs.
"""

__version__ = "0.1.0"
