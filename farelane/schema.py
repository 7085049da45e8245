"""Trip schemas and column names shared by all jobs."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Field metadata key for the maximum length of a string column, in characters.
MAX_LENGTH_KEY = "max_length"

# Trip table schema. Timestamps are wall-clock, amounts are in dollars and distance is in miles.
TRIP_SCHEMA = StructType(
    [
        StructField("vendor_id", ShortType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("rate_code_id", ShortType()),
        StructField("store_and_fwd_flag", StringType(), metadata={MAX_LENGTH_KEY: 1}),
        StructField("pickup_location_id", IntegerType()),
        StructField("dropoff_location_id", IntegerType()),
        StructField("payment_type", ShortType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# Trip schema with a unique ID assigned in load order, required for deduplication, corrections and chunking.
KEYED_TRIP_SCHEMA = StructType([StructField("trip_id", LongType()), *TRIP_SCHEMA])

# Trip schema with the ID of each row's source file.
TRIP_WITH_FILE_ID_SCHEMA = StructType(
    [StructField("file_id", LongType()), *TRIP_SCHEMA]
)

# Maps lowercased raw column names to trip schema names where they differ.
STANDARD_COLUMN_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

# Raw file schema. Streaming reads need an explicit schema because no files may have landed yet.
RAW_TRIP_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("vendorid", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("ratecodeid", DoubleType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
        StructField("payment_type", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        *(field for field in TRIP_SCHEMA if field.dataType == DoubleType()),
    ]
)

# Message envelope for the live meter feed. The payload is a trip encoded as a JSON object.
MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

# Change log schema for corrections: the target trip and operation, followed by the trip's new values.
CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("trip_id", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampNTZType()),
        *TRIP_SCHEMA,
    ]
)

# Feature columns added during cleaning.
FEATURE_SCHEMA = StructType(
    [
        StructField("trip_duration", DoubleType()),
        StructField("speed", DoubleType()),
        StructField("time_of_day", StringType(), metadata={MAX_LENGTH_KEY: 20}),
        StructField("is_weekend", BooleanType()),
    ]
)
FEATURE_COLUMNS = tuple(FEATURE_SCHEMA.names)

# Columns retained during cleaning. A trip is complete if it has a value in all of them.
CLEANING_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "payment_type",
    "total_amount",
)

# Columns checked for outliers, in the order they are filtered.
OUTLIER_COLUMNS = ("trip_distance", "fare_amount")

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
