"""Schemas, column lists, code labels and fill defaults of the trip warehouse.

The raw trip layout is what a landing file delivers; the fact and dimension
layouts are the star schema the warehouse stores.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip fields in delivery order (names lower-cased once, on read).
RAW_TRIP_FIELDS = [
    ("vendorid", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.LongType()),
    ("dolocationid", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]
RAW_TRIP_COLUMNS = [name for name, _ in RAW_TRIP_FIELDS]
RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])

# A landed trip row also names the file that delivered it and when it landed.
LANDED_TRIP_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("file_landed_at", T.TimestampNTZType(), True),
    ]
)
LANDED_TRIP_COLUMNS = [f.name for f in LANDED_TRIP_SCHEMA.fields]

# A delivered CSV file as line records: one row per text line.
LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The fact table, one row per kept trip, in stored column order.
FACT_FIELDS = [
    ("vendor_id", T.IntegerType(), True),
    ("pickup_datetime_id", T.IntegerType(), False),
    ("dropoff_datetime_id", T.IntegerType(), False),
    ("pickup_location_id", T.IntegerType(), False),
    ("dropoff_location_id", T.IntegerType(), False),
    ("rate_code_id", T.IntegerType(), False),
    ("payment_type_id", T.IntegerType(), False),
    ("airport_fee", T.FloatType(), True),
    ("congestion_surcharge", T.FloatType(), True),
    ("total_amount", T.FloatType(), True),
    ("improvement_surcharge", T.FloatType(), True),
    ("tolls_amount", T.FloatType(), True),
    ("tip_amount", T.FloatType(), True),
    ("mta_tax", T.FloatType(), True),
    ("extra", T.FloatType(), True),
    ("fare_amount", T.FloatType(), True),
    ("trip_distance", T.FloatType(), True),
    ("passenger_count", T.IntegerType(), True),
]
FACT_COLUMNS = [name for name, _, _ in FACT_FIELDS]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in FACT_FIELDS])
# Ids the star schema declares NOT NULL (every id but the vendor).
FACT_REQUIRED_COLUMNS = [name for name, _, nullable in FACT_FIELDS if not nullable]

# Raw column -> fact column, for the columns that are copied and renamed.
FACT_ID_RENAMES = {
    "vendorid": "vendor_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "payment_type": "payment_type_id",
}
# The nine amounts and the distance, narrowed from double to float.
FACT_FLOAT_COLUMNS = [
    "airport_fee",
    "congestion_surcharge",
    "total_amount",
    "improvement_surcharge",
    "tolls_amount",
    "tip_amount",
    "mta_tax",
    "extra",
    "fare_amount",
    "trip_distance",
]

# Fill values applied before narrowing: a missing rate code is standard rate,
# missing passengers and the two fees are zero.
FILL_DEFAULTS = {
    "ratecodeid": 1.0,
    "passenger_count": 0.0,
    "airport_fee": 0.0,
    "congestion_surcharge": 0.0,
}
# Rate code meaning "unknown"; such trips never reach the fact.
SENTINEL_RATE_CODES = (99,)

# Rate-code labels, code -> label.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
# Payment-type labels, code -> label (5 has no label).
PAYMENT_TYPE_LABELS = {
    0: "Unknown",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    6: "Voided trip",
}

DATETIME_DIM_SCHEMA = T.StructType(
    [
        T.StructField("datetime_id", T.IntegerType(), False),
        T.StructField("datetime", T.TimestampNTZType(), True),
        T.StructField("year", T.ShortType(), True),
        T.StructField("month", T.ShortType(), True),
        T.StructField("day", T.ShortType(), True),
        T.StructField("hour", T.ShortType(), True),
        T.StructField("weekday", T.ShortType(), True),
    ]
)
RATE_CODE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("rate_code_id", T.IntegerType(), False),
        T.StructField("rate_code_name", T.StringType(), True),
    ]
)
PAYMENT_TYPE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_id", T.IntegerType(), False),
        T.StructField("payment_type_name", T.StringType(), True),
    ]
)
LOCATION_DIM_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType(), False),
        T.StructField("borough", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)
# The supplied zone list as delivered (every column may hold nulls).
ZONE_LIST_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True) for f in LOCATION_DIM_SCHEMA.fields])
# Declared label widths of the location dimension, in UTF-8 bytes.
LOCATION_WIDTHS = {"borough": 20, "zone": 50, "service_zone": 15}


def ddl(schema: T.StructType, not_null: tuple[str, ...] = (), widths: dict | None = None) -> str:
    """Column list for CREATE TABLE, with NOT NULL and VARCHAR(n) where declared."""
    widths = widths or {}
    parts = []
    for f in schema.fields:
        sql_type = f"VARCHAR({widths[f.name]})" if f.name in widths else f.dataType.simpleString()
        null = " NOT NULL" if f.name in not_null else ""
        parts.append(f"`{f.name}` {sql_type}{null}")
    return ", ".join(parts)
