"""DuckDB reference SQL for the data quality checks."""

from pyspark.sql.types import NumericType

from farelane.plans.quality.rules import BILL_ITEMS
from farelane.plans.sql import (
    BILLED_MESSAGES,
    DURATION,
    MESSAGE_DOCUMENTS,
    PICKUP_DATE,
    PICKUP_MONTH,
    RAW_COLUMN_NAMES,
    lower_fence,
    message_field_sql,
    exact_sum_sql,
    nan_to_null_sql,
    side,
    trip_column_sql,
    upper_fence,
)
from farelane.schema import STANDARD_COLUMN_NAMES, TRIP_SCHEMA

SCHEMA_DRIFT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, column_name, source_name,
           CASE WHEN source_type IS NULL THEN 'absent' WHEN column_type IS NULL THEN 'unknown'
                WHEN source_type = column_type THEN 'same' ELSE 'cast' END AS status,
           coalesce(missing, (SELECT count(*) FROM {source})) AS missing_rows
    FROM (
        SELECT CASE source_name {" ".join(f"WHEN '{raw}' THEN '{name}'" for raw, name in STANDARD_COLUMN_NAMES.items())}
                    ELSE source_name END AS column_name, *
        FROM (SELECT column_name AS source_name, column_type AS source_type FROM (DESCRIBE {source}))
        JOIN (UNPIVOT (SELECT count(CASE WHEN COLUMNS(*) IS NULL
                                           OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
                                         THEN 1 END) AS '\\0' FROM {source})
              ON COLUMNS(*) INTO NAME source_name VALUE missing) USING (source_name)
        WHERE source_name <> '{key}')
    FULL JOIN (SELECT column_name, column_type FROM (DESCRIBE trips) WHERE column_name <> 'trip_id')
    USING (column_name)"""
    for source, key in (("raw_trips", "file_id"), ("legacy_trips", "record_no"))
)

_RAW_VALUES = ", ".join(
    nan_to_null_sql(raw) if raw == "ratecodeid" else trip_column_sql(name, raw)
    for name, raw in RAW_COLUMN_NAMES.items()
)

FILE_CHECKS_SQL = f"""
WITH files AS (
    SELECT file_id, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated_rows,
           count(*) FILTER (date_trunc('month', tpep_pickup_datetime) <> date_trunc('month', file_month)) AS outside,
           list(whole_row ORDER BY whole_row) AS content
    FROM (SELECT *, row({_RAW_VALUES}) AS whole_row FROM raw_trips) LEFT JOIN deliveries USING (file_id)
    GROUP BY file_id),
resends AS (
    SELECT files.file_id, min(other.file_id) AS same_as
    FROM files JOIN files other ON files.content = other.content AND files.file_id <> other.file_id GROUP BY 1)
SELECT file_id, file_month IS NOT NULL AS is_logged, coalesce(row_count, 0) AS row_count,
       coalesce(repeated_rows, 0) AS repeated_rows,
       CASE WHEN file_month IS NOT NULL THEN coalesce(outside, 0) END AS outside_month_rows, same_as
FROM files LEFT JOIN resends USING (file_id) FULL JOIN deliveries USING (file_id)"""


def _numeric(name: str) -> str:
    return f"({trip_column_sql(name) if isinstance(TRIP_SCHEMA[name].dataType, NumericType) else 'NULL'})::DOUBLE"


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT {PICKUP_MONTH} AS pickup_month, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({trip_column_sql(name)}) AS missing_rows, count(DISTINCT {trip_column_sql(name)}) AS distinct_values,
           min({_numeric(name)}) AS min_value, max({_numeric(name)}) AS max_value
    FROM trips GROUP BY 1""" for name in TRIP_SCHEMA.names)

_RULES = {
    "nonpositive_duration": "dropoff_datetime <= pickup_datetime",
    "over_24_hours": "dropoff_datetime > pickup_datetime + INTERVAL 24 HOUR",
    "nonpositive_distance": "trip_distance <= 0",
    "over_100_mph": f"""dropoff_datetime > pickup_datetime
        AND {nan_to_null_sql("trip_distance")} * 36e6 > date_diff('microsecond', pickup_datetime, dropoff_datetime)""",
    "negative_fare": "fare_amount < 0",
    "total_mismatch": f"""abs({nan_to_null_sql("total_amount")}
        - ({" + ".join(f"coalesce({nan_to_null_sql(name)}, 0)" for name in BILL_ITEMS)})) > 0.005""",
    "unknown_zone": """(pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM zones))
        OR (dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM zones))""",
}

RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT vendor_id, '{name}' AS rule_name, count(*) AS trip_count, count(*) FILTER (broken) AS violations
    FROM (SELECT vendor_id, {is_violation} AS broken FROM trips) GROUP BY vendor_id"""
    for name, is_violation in _RULES.items()
)

TRAILING_FENCES_SQL = f"""
WITH fares AS (
    SELECT {PICKUP_DATE} AS pickup_date, fare_amount FROM trips
    WHERE pickup_datetime IS NOT NULL AND NOT isnan(fare_amount)),
history AS (
    SELECT dates.pickup_date, count(*) AS history_rows, quantile_cont(fare_amount, [0.25, 0.75]) AS quartiles
    FROM (SELECT DISTINCT pickup_date FROM fares) dates
    JOIN fares ON fares.pickup_date BETWEEN dates.pickup_date - 7 AND dates.pickup_date - 1 GROUP BY 1)
SELECT pickup_date, count(*) AS trip_count, coalesce(max(history_rows), 0) AS history_rows,
       max({lower_fence("quartiles")}) AS lower_fence, max({upper_fence("quartiles")}) AS upper_fence,
       CASE WHEN max(history_rows) > 0 THEN count(*) FILTER ({side("fare_amount", "quartiles")} <> 0) END AS outliers
FROM fares LEFT JOIN history USING (pickup_date) GROUP BY pickup_date"""

ROUTE_OUTLIERS_SQL = f"""
SELECT trip_id, pickup_location_id, dropoff_location_id, trip_duration, route_trips,
       CASE WHEN trip_duration < quartiles[1] THEN 'short' ELSE 'long' END AS side
FROM (
    SELECT *, count(*) OVER route AS route_trips, quantile_cont(trip_duration, [0.25, 0.75]) OVER route AS quartiles
    FROM (SELECT trip_id, pickup_location_id, dropoff_location_id, {DURATION} AS trip_duration FROM trips)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id))
WHERE {side("trip_duration", "quartiles")} <> 0"""

FEED_DELAYS_SQL = f"""
WITH timed AS (
    SELECT {message_field_sql("vendor_id")} AS vendor_id, received_at::DATE AS received_date,
           date_diff('microsecond', {message_field_sql("dropoff_datetime")}, received_at) / 1e6 / 60 AS delay,
           coalesce(json_type(document, '$.vendor_id'), 'NULL') = 'NULL' AS lacks_vendor
    FROM {MESSAGE_DOCUMENTS})
SELECT vendor_id, received_date, count(*) AS message_count, quantile_cont(delay, 0.5) AS median_minutes,
       quantile_cont(delay, 0.9) AS p90_minutes, quantile_cont(delay, 0.99) AS p99_minutes
FROM timed WHERE delay IS NOT NULL AND (vendor_id IS NOT NULL OR lacks_vendor) GROUP BY 1, 2"""

CUTOFF_HOURS_SQL = f"""
SELECT closing_hour::INT AS closing_hour, count(*) FILTER (is_late) AS late_trips, avg(is_late::INT) AS late_share,
       {exact_sum_sql(where="is_late")}::DOUBLE AS late_amount
FROM (SELECT *, received_at >= {PICKUP_DATE} + to_hours(24 + closing_hour) AS is_late
      FROM (SELECT *, unnest(range(169)) AS closing_hour FROM {BILLED_MESSAGES}))
GROUP BY 1"""
