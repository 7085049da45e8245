"""DuckDB reference SQL for the ingestion queries."""

from farelane.plans.sql import (
    NORMALIZED_SELECT_LIST,
    PICKUP_MONTH,
    RAW_COLUMN_NAMES,
    TRIP_SELECT_LIST,
    TYPED_RAW_TRIPS,
    keyed_raw_trips_sql,
    exact_sum_sql,
    nan_to_null_sql,
    cast_raw_column_sql,
)
from farelane.schema import TRIP_COLUMNS

TYPED_TRIPS_SQL = f"SELECT {TRIP_SELECT_LIST} FROM {TYPED_RAW_TRIPS}"

KEYED_TRIPS_SQL = f"FROM {keyed_raw_trips_sql()}"

APPEND_TWICE_SQL = f"""
SELECT {PICKUP_MONTH} AS pickup_month, count(*) FILTER (loads = 0) AS rows_before, count(*) AS rows_after_first,
       count(*) + count(*) FILTER (loads = 2) AS rows_after_second,
       ({exact_sum_sql()} + {exact_sum_sql(where="loads = 2")})::DOUBLE AS total_amount
FROM (SELECT pickup_datetime, total_amount, 0 AS loads FROM trips
      UNION ALL SELECT pickup_datetime, total_amount, 2 FROM {TYPED_RAW_TRIPS})
GROUP BY 1"""

NEW_TRIPS_SQL = f"{TYPED_TRIPS_SQL} EXCEPT SELECT {NORMALIZED_SELECT_LIST} FROM trips"

LOADED_DELIVERIES_SQL = f"""
SELECT file_id, (row_number() OVER (ORDER BY delivered_at, file_id))::INT AS load_order,
       coalesce(row_count, 0) AS row_count, coalesce(revenue, 0)::DOUBLE AS total_amount
FROM deliveries
LEFT JOIN (SELECT file_id, count(*) AS row_count, {exact_sum_sql()} AS revenue FROM raw_trips GROUP BY 1) USING (file_id)
WHERE delivered_at IS NOT NULL"""

_REISSUED_TRIPS = f"""(
    SELECT * FROM (SELECT *, {PICKUP_MONTH} AS pickup_month FROM {TYPED_RAW_TRIPS}) JOIN deliveries USING (file_id)
    WHERE delivered_at IS NOT NULL AND pickup_month = date_trunc('month', file_month)
    QUALIFY rank() OVER (PARTITION BY pickup_month ORDER BY delivered_at DESC, file_id DESC) = 1)"""

REISSUE_DIFFERENCES_SQL = f"""
WITH new AS (SELECT pickup_month, total_amount AS amount, {TRIP_SELECT_LIST} FROM {_REISSUED_TRIPS}),
old AS (SELECT {PICKUP_MONTH} AS pickup_month, {nan_to_null_sql("total_amount")} AS amount, {NORMALIZED_SELECT_LIST} FROM trips),
marked AS (
    SELECT pickup_month, amount, 0 AS sign FROM (FROM new INTERSECT ALL FROM old)
    UNION ALL SELECT pickup_month, amount, 1 FROM (FROM new EXCEPT ALL FROM old)
    UNION ALL SELECT pickup_month, amount, -1 FROM (FROM old EXCEPT ALL FROM new))
SELECT pickup_month, file_id, count(*) FILTER (sign = 0) AS unchanged_rows, count(*) FILTER (sign = 1) AS added_rows,
       count(*) FILTER (sign = -1) AS dropped_rows, {exact_sum_sql("amount * sign")}::DOUBLE AS amount_change
FROM marked JOIN (SELECT DISTINCT pickup_month, file_id FROM {_REISSUED_TRIPS}) USING (pickup_month) GROUP BY 1, 2"""

REISSUED_MONTHS_SQL = f"""
WITH reissued AS (SELECT pickup_month, file_id, total_amount FROM {_REISSUED_TRIPS}),
untouched AS (
    SELECT * FROM (SELECT {PICKUP_MONTH} AS pickup_month, NULL::BIGINT AS file_id, total_amount FROM trips)
    ANTI JOIN reissued USING (pickup_month))
SELECT pickup_month, file_id, count(*) AS row_count, {exact_sum_sql()}::DOUBLE AS total_amount
FROM (FROM reissued UNION ALL FROM untouched) GROUP BY 1, 2"""


def _parse_time_sql(column: str) -> str:
    pattern = r" *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)? *"
    is_well_formed = (
        f"regexp_full_match({column}, '{pattern}') AND trim({column}) NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST(trim({column}) AS TIMESTAMP) END"


def _time_status_sql(column: str) -> str:
    return (
        f"CASE WHEN coalesce(trim({column}, ' '), '') = '' THEN 'missing' "
        f"WHEN {_parse_time_sql(column)} IS NULL THEN 'malformed' ELSE 'ok' END"
    )


def _overflow_check_sql(column: str) -> str:
    return f"{nan_to_null_sql(RAW_COLUMN_NAMES[column])} IS NOT NULL AND {cast_raw_column_sql(column)} IS NULL"


PARSED_TIMES_SQL = f"""
SELECT record_no,
       {_parse_time_sql("tpep_pickup_datetime")} AS pickup_datetime, {_time_status_sql("tpep_pickup_datetime")} AS pickup_status,
       {_parse_time_sql("tpep_dropoff_datetime")} AS dropoff_datetime, {_time_status_sql("tpep_dropoff_datetime")} AS dropoff_status
FROM legacy_trips"""

_LEGACY_VALUES = {name: cast_raw_column_sql(name) for name in TRIP_COLUMNS} | {
    "pickup_datetime": _parse_time_sql("tpep_pickup_datetime"),
    "dropoff_datetime": _parse_time_sql("tpep_dropoff_datetime"),
    "store_and_fwd_flag": "left(store_and_fwd_flag, 1)",
    "congestion_surcharge": "NULL::DOUBLE",
    "airport_fee": "NULL::DOUBLE",
}

LEGACY_TRIPS_SQL = f"""
SELECT record_no, rejected_for,
       {", ".join(f"IF(rejected_for IS NULL, {value}, NULL) AS {name}" for name, value in _LEGACY_VALUES.items())}
FROM (
    SELECT *, CASE WHEN {_overflow_check_sql("vendor_id")} THEN 'vendor_id'
                   WHEN {_time_status_sql("tpep_pickup_datetime")} = 'malformed' THEN 'pickup_datetime'
                   WHEN {_time_status_sql("tpep_dropoff_datetime")} = 'malformed' THEN 'dropoff_datetime'
                   WHEN {_overflow_check_sql("rate_code_id")} THEN 'rate_code_id'
                   WHEN length(rtrim(store_and_fwd_flag, ' ')) > 1 THEN 'store_and_fwd_flag'
                   WHEN {_overflow_check_sql("pickup_location_id")} THEN 'pickup_location_id'
                   WHEN {_overflow_check_sql("dropoff_location_id")} THEN 'dropoff_location_id'
                   WHEN {_overflow_check_sql("payment_type")} THEN 'payment_type' END AS rejected_for
    FROM legacy_trips)"""
