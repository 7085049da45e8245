"""DuckDB SQL fragments shared by the ``sql`` modules."""

from pyspark.sql.types import DoubleType, IntegralType, TimestampNTZType

from farelane.schema import (
    CLEANING_COLUMNS,
    STANDARD_COLUMN_NAMES,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)

TRIP_SELECT_LIST = ", ".join(TRIP_COLUMNS)
CLEANING_SELECT_LIST = ", ".join(CLEANING_COLUMNS)
RAW_COLUMN_NAMES = {name: name for name in TRIP_COLUMNS} | {
    name: raw for raw, name in STANDARD_COLUMN_NAMES.items()
}

PICKUP_DATE = "CAST(pickup_datetime AS DATE)"
PICKUP_MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"
DURATION = "(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 / 60)"

FEATURES = f"""
    {DURATION} AS trip_duration,
    CASE WHEN isnan(trip_distance) THEN NULL
         WHEN {DURATION} <> 0 THEN trip_distance / {DURATION} * 60
         WHEN {DURATION} = 0 AND trip_distance <> 0 THEN trip_distance * 'inf'::DOUBLE END AS speed,
    CASE WHEN hour(pickup_datetime) BETWEEN 6 AND 11 THEN 'morning'
         WHEN hour(pickup_datetime) BETWEEN 12 AND 16 THEN 'afternoon'
         WHEN hour(pickup_datetime) BETWEEN 17 AND 21 THEN 'evening'
         WHEN pickup_datetime IS NOT NULL THEN 'night' END AS time_of_day,
    isodow(pickup_datetime) >= 6 AS is_weekend"""


def nan_to_null_sql(column: str) -> str:
    """Build an expression that replaces NaN with null in a double column."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def trip_column_sql(name: str, raw_name: str | None = None) -> str:
    """Build an expression that selects a trip column, by ``raw_name`` if given, replacing NaN with null."""
    return (
        nan_to_null_sql(raw_name or name)
        if TRIP_SCHEMA[name].dataType == DoubleType()
        else raw_name or name
    )


def cast_raw_column_sql(name: str) -> str:
    """Build an expression that casts a numeric or already typed raw column to its schema type; null on overflow."""
    data_type = TRIP_SCHEMA[name].dataType
    if isinstance(data_type, IntegralType):
        return (
            f"TRY_CAST(round({RAW_COLUMN_NAMES[name]}) AS {data_type.simpleString()})"
        )
    return trip_column_sql(name, RAW_COLUMN_NAMES[name])


def exact_sum_sql(column: str = "total_amount", where: str = "true") -> str:
    """Build an expression for the exact decimal sum of an amount column."""
    return f"sum(CASE WHEN {where} AND NOT isnan({column}) THEN CAST({column} AS DECIMAL(28, 6)) ELSE 0 END)"


def lower_fence(quartiles: str, k: str = "1.5") -> str:
    """Build an expression for the lower IQR fence from a ``[Q1, Q3]`` list."""
    return f"({quartiles}[1] - {k} * ({quartiles}[2] - {quartiles}[1]))"


def upper_fence(quartiles: str, k: str = "1.5") -> str:
    """Build an expression for the upper IQR fence from a ``[Q1, Q3]`` list."""
    return f"({quartiles}[2] + {k} * ({quartiles}[2] - {quartiles}[1]))"


def side(value: str, quartiles: str, k: str = "1.5") -> str:
    """Build an expression that is -1 below the lower IQR fence, 1 above the upper fence and 0 otherwise."""
    return (
        f"CASE WHEN {value} < {lower_fence(quartiles, k)} - 1e-9 THEN -1 "
        f"WHEN {value} > {upper_fence(quartiles, k)} + 1e-9 THEN 1 ELSE 0 END"
    )


def flag_dropped_rows_sql(source: str = "trips", by: str = "", k: str = "1.5") -> str:
    """Build a subquery that adds ``dropped_by`` and the quartiles of both outlier passes to ``source``."""
    over_clause = f"OVER (PARTITION BY {by})" if by else "OVER ()"
    is_complete = " AND ".join(
        f"{trip_column_sql(name)} IS NOT NULL" for name in CLEANING_COLUMNS
    )
    distance_side = side("trip_distance", "distance_quartiles", k)
    return f"""(
        SELECT *, CASE WHEN NOT complete THEN 'missing'
                       WHEN {distance_side} <> 0 THEN 'trip_distance'
                       WHEN {side("fare_amount", "fare_quartiles", k)} <> 0 THEN 'fare_amount' END AS dropped_by
        FROM (
            SELECT *, quantile_cont(CASE WHEN complete AND {distance_side} = 0 THEN fare_amount END, [0.25, 0.75])
                      {over_clause} AS fare_quartiles
            FROM (
                SELECT *, quantile_cont(CASE WHEN complete THEN trip_distance END, [0.25, 0.75])
                          {over_clause} AS distance_quartiles
                FROM (SELECT *, {is_complete} AS complete FROM {source}))))"""


def cleaned(source: str = "trips", by: str = "") -> str:
    """Build a subquery for the rows of ``source`` that pass cleaning, with the four feature columns."""
    return f"(SELECT *, {FEATURES} FROM {flag_dropped_rows_sql(source, by)} WHERE dropped_by IS NULL)"


def chunked_trips_sql(batch_size: int) -> str:
    """Build a subquery that assigns each trip a row position and batch ID in load order."""
    return f"""(
        SELECT *, row_position // {batch_size} AS batch_id
        FROM (SELECT *, row_number() OVER (ORDER BY trip_id) - 1 AS row_position FROM trips))"""


def keyed_raw_trips_sql(id_table: str = "trips") -> str:
    """Build a subquery of typed raw trips with IDs in storage order, starting after the maximum in ``id_table``."""
    select_list = ", ".join(
        f"{cast_raw_column_sql(name)} AS {name}" for name in TRIP_COLUMNS
    )
    return f"""(
        SELECT (SELECT coalesce(max(trip_id), 0) FROM {id_table}) + place AS trip_id, {select_list}
        FROM (SELECT *, row_number() OVER () AS place FROM raw_trips))"""


def daily(source: str = "trips", by: str = "") -> str:
    """Build a subquery for the trip count and exact ``revenue`` per group and pickup date."""
    return f"""(
        SELECT {by + "," if by else ""} {PICKUP_DATE} AS pickup_date, count(*) AS trip_count, {exact_sum_sql()} AS revenue
        FROM {source} WHERE pickup_datetime IS NOT NULL GROUP BY ALL)"""


def trend(series: str, by: str = "", order: str = "pickup_date", rows: int = 7) -> str:
    """Build a subquery that adds lag and lead values, a moving average and extremum flags to a ``revenue`` series."""
    return f"""(
        SELECT *, revenue::DOUBLE AS total_amount,
               lag(revenue) OVER series AS previous, lead(revenue) OVER series AS following,
               (sum(revenue) OVER recent)::DOUBLE / count(*) OVER recent AS moving_avg,
               coalesce(revenue > lag(revenue) OVER series AND revenue > lead(revenue) OVER series, false) AS is_peak,
               coalesce(revenue < lag(revenue) OVER series AND revenue < lead(revenue) OVER series, false) AS is_trough
        FROM {series}
        WINDOW series AS ({"PARTITION BY " + by if by else ""} ORDER BY {order}),
               recent AS (series ROWS {rows - 1} PRECEDING))"""


def message_field_sql(name: str) -> str:
    """Build an expression that extracts a field from the JSON ``document``; null if its type or format is invalid."""
    data_type = TRIP_SCHEMA[name].dataType
    json_type = f"json_type(document, '$.{name}')"
    text = f"(document ->> '$.{name}')"
    if isinstance(data_type, IntegralType):
        return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS {data_type.simpleString()}) END"
    if isinstance(data_type, DoubleType):
        return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END"
    if isinstance(data_type, TimestampNTZType):
        pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
        is_timestamp = (
            f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
        )
        return f"CASE WHEN {is_timestamp} THEN TRY_CAST({text} AS TIMESTAMP) END"
    return f"CASE WHEN {json_type} = 'VARCHAR' AND length({text}) <= 1 THEN {text} END"


CLEANED_SELECT_LIST = (
    f"{CLEANING_SELECT_LIST}, trip_duration, speed, time_of_day, is_weekend"
)
TREND_SELECT_LIST = "pickup_date, total_amount, moving_avg, is_peak, is_trough"
NORMALIZED_SELECT_LIST = ", ".join(trip_column_sql(name) for name in TRIP_COLUMNS)

TYPED_RAW_TRIPS = f"""(
    SELECT file_id, {", ".join(f"{cast_raw_column_sql(name)} AS {name}" for name in TRIP_COLUMNS)} FROM raw_trips)"""

LATEST_CHANGES = """(
    SELECT * FROM trip_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

CORRECTED_TRIPS = f"""(
    SELECT trip_id, NULL::BIGINT AS change_id, {TRIP_SELECT_LIST} FROM trips ANTI JOIN {LATEST_CHANGES} USING (trip_id)
    UNION ALL
    SELECT trip_id, change_id, {TRIP_SELECT_LIST} FROM {LATEST_CHANGES} WHERE op = 'upsert')"""

# Explicitly reject trailing commas, NaN and Infinity: DuckDB accepts them, but they are not valid JSON.
MESSAGE_DOCUMENTS = r"""(
    SELECT message_id, received_at,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
                THEN payload END AS document
    FROM (SELECT DISTINCT * FROM trip_messages))"""

BILLED_MESSAGES = f"""(
    FROM (SELECT received_at, {message_field_sql("pickup_datetime")} AS pickup_datetime,
                 {message_field_sql("total_amount")} AS total_amount
          FROM {MESSAGE_DOCUMENTS})
    WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL)"""

LOAD_CLEAN_TREND_SQL = f"""
SELECT {TREND_SELECT_LIST}, trip_count AS loaded_rows, coalesce(cleaned_rows, 0) AS cleaned_rows
FROM {trend(daily(TYPED_RAW_TRIPS))}
LEFT JOIN (SELECT {PICKUP_DATE} AS pickup_date, count(*) AS cleaned_rows FROM {cleaned(TYPED_RAW_TRIPS)} GROUP BY 1)
USING (pickup_date)"""

STORED_AND_CLEANED_TREND_SQL = f"""
SELECT pickup_date, trip_count AS stored_rows, coalesce(cleaned_rows, 0) AS cleaned_rows,
       total_amount, moving_avg, is_peak, is_trough
FROM {trend(daily())}
LEFT JOIN (SELECT {PICKUP_DATE} AS pickup_date, count(*) AS cleaned_rows FROM {cleaned()} GROUP BY 1)
USING (pickup_date)"""
