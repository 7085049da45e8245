"""DuckDB reference SQL for the maintenance queries."""

from farelane.plans.sql import (
    NORMALIZED_SELECT_LIST,
    CORRECTED_TRIPS,
    FEATURES,
    PICKUP_MONTH,
    TRIP_SELECT_LIST,
    LATEST_CHANGES,
    cleaned,
    keyed_raw_trips_sql,
    flag_dropped_rows_sql,
    exact_sum_sql,
)
from farelane.schema import CHANGE_SCHEMA, FEATURE_SCHEMA, TRIP_SCHEMA

EXTENDED_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{field.name}' AS column_name, {position} AS position, '{field.dataType.simpleString()}' AS data_type,
           count(*) AS row_count, count(*) - count({"NULL" if field in FEATURE_SCHEMA else field.name}) AS null_count
    FROM trips"""
    for position, field in enumerate(
        [CHANGE_SCHEMA["trip_id"], *TRIP_SCHEMA, *FEATURE_SCHEMA], start=1
    )
)

TRIP_FEATURES_SQL = f"SELECT trip_id, {FEATURES} FROM trips"

MONTHLY_TOTALS_SQL = f"""
SELECT {PICKUP_MONTH} AS pickup_month, count(*) AS row_count, {exact_sum_sql()}::DOUBLE AS total_amount FROM trips GROUP BY 1"""

MERGED_TRIPS_SQL = f"SELECT trip_id, {TRIP_SELECT_LIST} FROM {CORRECTED_TRIPS}"

REFRESHED_MONTHS_SQL = f"""
WITH touched AS (
    SELECT {PICKUP_MONTH} AS touched_month FROM trips SEMI JOIN {LATEST_CHANGES} USING (trip_id)
    UNION SELECT {PICKUP_MONTH} FROM {LATEST_CHANGES} WHERE op = 'upsert')
SELECT pickup_month, row_count, total_amount, touched_month IS NOT NULL AS refreshed
FROM (SELECT {PICKUP_MONTH} AS pickup_month, count(*) AS row_count, {exact_sum_sql()}::DOUBLE AS total_amount
      FROM {cleaned(CORRECTED_TRIPS, PICKUP_MONTH)} GROUP BY 1)
LEFT JOIN touched ON pickup_month = touched_month"""

DUPLICATE_GROUPS_SQL = f"""
SELECT min(trip_id) AS trip_id, max(trip_id) AS last_trip_id, count(*) AS copies
FROM trips GROUP BY {NORMALIZED_SELECT_LIST}"""

_RIDE_KEY_LIST = "vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id"

REFUND_PAIRS_SQL = f"""
WITH numbered AS (
    SELECT trip_id, {_RIDE_KEY_LIST}, total_amount, abs(total_amount) AS magnitude,
           row_number() OVER (PARTITION BY {_RIDE_KEY_LIST}, total_amount ORDER BY trip_id) AS nth
    FROM trips WHERE NOT isnan(total_amount))
SELECT refund.trip_id AS refund_trip_id, refund.total_amount, charge.trip_id AS charge_trip_id
FROM (FROM numbered WHERE total_amount < 0) refund
LEFT JOIN (FROM numbered WHERE total_amount > 0) charge USING ({_RIDE_KEY_LIST}, magnitude, nth)"""

TRIP_VERSIONS_SQL = f"""
WITH events AS (
    SELECT trip_id, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at, 'upsert' AS op, {TRIP_SELECT_LIST} FROM trips
    UNION SELECT trip_id, change_id, changed_at, op, {TRIP_SELECT_LIST} FROM trip_changes WHERE op IN ('upsert', 'delete'))
SELECT trip_id, count(*) FILTER (op = 'upsert') OVER trip AS version_no, change_id,
       changed_at AS valid_from, lead(changed_at) OVER trip AS valid_to, {TRIP_SELECT_LIST}
FROM events WINDOW trip AS (PARTITION BY trip_id ORDER BY changed_at NULLS FIRST, change_id) QUALIFY op = 'upsert'"""

MAINTENANCE_REPORT_SQL = f"""
WITH ids AS (SELECT trip_id FROM trips UNION ALL SELECT trip_id FROM trip_changes),
loaded AS (SELECT trip_id, {TRIP_SELECT_LIST} FROM trips UNION ALL FROM {keyed_raw_trips_sql("ids")}),
firsts AS (FROM loaded QUALIFY trip_id = min(trip_id) OVER (PARTITION BY {NORMALIZED_SELECT_LIST})),
corrected AS (
    FROM firsts ANTI JOIN {LATEST_CHANGES} USING (trip_id)
    UNION ALL SELECT trip_id, {TRIP_SELECT_LIST} FROM {LATEST_CHANGES} WHERE op = 'upsert'),
chunks AS (SELECT *, (row_number() OVER (ORDER BY trip_id) - 1) // 100000 AS batch_id FROM corrected)
SELECT batch_id, count(*) AS rows_in,
       count(*) FILTER (dropped_by = 'missing') AS removed_missing,
       count(*) FILTER (dropped_by = 'trip_distance') AS removed_distance,
       count(*) FILTER (dropped_by = 'fare_amount') AS removed_fare,
       count(*) FILTER (dropped_by IS NULL) AS rows_out, {exact_sum_sql(where="dropped_by IS NULL")}::DOUBLE AS kept_amount
FROM {flag_dropped_rows_sql("chunks", "batch_id")} GROUP BY batch_id"""
