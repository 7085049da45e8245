"""DuckDB SQL equivalents of the streaming queries' final output tables."""

from farelane.plans.sql import (
    BILLED_MESSAGES,
    CLEANING_SELECT_LIST,
    CORRECTED_TRIPS,
    FEATURES,
    MESSAGE_DOCUMENTS,
    PICKUP_DATE,
    TREND_SELECT_LIST,
    TRIP_SELECT_LIST,
    TYPED_RAW_TRIPS,
    daily,
    flag_dropped_rows_sql,
    message_field_sql,
    exact_sum_sql,
    side,
    trend,
)
from farelane.schema import CLEANING_COLUMNS, TRIP_COLUMNS

TRIPS_WITH_FILE_ID_SQL = f"SELECT file_id, {TRIP_SELECT_LIST} FROM {TYPED_RAW_TRIPS}"

DISTINCT_TRIPS_SQL = f"SELECT DISTINCT {TRIP_SELECT_LIST} FROM {TYPED_RAW_TRIPS}"

CLEANED_ARRIVALS_SQL = f"""
WITH history AS (SELECT DISTINCT distance_quartiles, fare_quartiles FROM {flag_dropped_rows_sql()})
SELECT file_id, {CLEANING_SELECT_LIST}, {FEATURES}
FROM (SELECT *, (SELECT distance_quartiles FROM history) AS distances, (SELECT fare_quartiles FROM history) AS fares
      FROM {TYPED_RAW_TRIPS})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in CLEANING_COLUMNS)} AND fares IS NOT NULL
  AND {side("trip_distance", "distances")} = 0 AND {side("fare_amount", "fares")} = 0"""

ARRIVAL_AUDIT_SQL = f"""
WITH history AS (SELECT DISTINCT distance_quartiles, fare_quartiles FROM {flag_dropped_rows_sql()})
SELECT file_id, count(*) AS rows_in, count(*) FILTER (step = 1) AS removed_missing,
       count(*) FILTER (step = 2) AS removed_distance, count(*) FILTER (step = 3) AS removed_fare,
       count(*) FILTER (step IS NULL) AS rows_out
FROM (SELECT file_id, CASE WHEN {" OR ".join(f"{name} IS NULL" for name in CLEANING_COLUMNS)} THEN 1
                           WHEN {side("trip_distance", "(SELECT distance_quartiles FROM history)")} <> 0 THEN 2
                           WHEN {side("fare_amount", "(SELECT fare_quartiles FROM history)")} <> 0 THEN 3 END AS step
      FROM {TYPED_RAW_TRIPS})
GROUP BY file_id"""

TREND_WITH_COUNTS_SQL = f"SELECT {TREND_SELECT_LIST}, trip_count FROM {trend(daily())}"

DISTRICT_WINDOWS_SQL = f"""
SELECT district, window_start, count(*) AS trip_count, {exact_sum_sql()}::DOUBLE AS total_amount
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime)
                - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM raw_trips WHERE tpep_pickup_datetime IS NOT NULL)
LEFT JOIN zones ON pulocationid = location_id GROUP BY 1, 2"""

CORRECTED_TRIPS_SQL = (
    f"SELECT trip_id, change_id, {TRIP_SELECT_LIST} FROM {CORRECTED_TRIPS}"
)

_TYPE_MISMATCH = " OR ".join(
    f"(json_type(document, '$.{name}') <> 'NULL' AND {message_field_sql(name)} IS NULL)"
    for name in TRIP_COLUMNS
)

MESSAGE_OUTCOMES_SQL = f"""
SELECT message_id, status,
       {", ".join(f"CASE WHEN status = 'loaded' THEN {message_field_sql(name)} END AS {name}" for name in TRIP_COLUMNS)}
FROM (SELECT *, CASE WHEN document IS NULL THEN 'malformed' WHEN {_TYPE_MISMATCH} THEN 'invalid' ELSE 'loaded' END AS status
      FROM {MESSAGE_DOCUMENTS})"""

DAILY_CLOSE_SQL = f"""
WITH usable AS (
    SELECT {PICKUP_DATE} AS pickup_date, total_amount, received_at >= {PICKUP_DATE} + INTERVAL 30 HOUR AS is_late
    FROM {BILLED_MESSAGES})
SELECT pickup_date,
       count(*) FILTER (NOT is_late) AS on_time_trips, {exact_sum_sql(where="NOT is_late")}::DOUBLE AS on_time_amount,
       count(*) FILTER (is_late) AS late_trips, {exact_sum_sql(where="is_late")}::DOUBLE AS late_amount
FROM usable GROUP BY pickup_date"""
