"""DuckDB reference SQL for the cleaning queries."""

from farelane.plans.sql import (
    CLEANED_SELECT_LIST,
    PICKUP_MONTH,
    TYPED_RAW_TRIPS,
    chunked_trips_sql,
    cleaned,
    lower_fence,
    flag_dropped_rows_sql,
    exact_sum_sql,
    side,
    trip_column_sql,
    upper_fence,
)
from farelane.schema import CLEANING_COLUMNS, FEATURE_SCHEMA, TRIP_SCHEMA

CLEANED_TRIPS_SQL = f"SELECT trip_id, {CLEANED_SELECT_LIST} FROM {cleaned()}"

CLEANED_EXPORT_SQL = f"SELECT {CLEANED_SELECT_LIST} FROM {cleaned()}"

CLEANED_PREVIEW_SQL = f"{CLEANED_TRIPS_SQL} ORDER BY trip_id LIMIT 5"

CLEANED_IN_DATABASE_SQL = f"""
SELECT * REPLACE (CASE WHEN trip_duration <> 0 THEN speed END AS speed) FROM ({CLEANED_TRIPS_SQL})"""

CLEANED_CHUNKS_SQL = f"SELECT trip_id, batch_id, {CLEANED_SELECT_LIST} FROM {cleaned(chunked_trips_sql(100_000), 'batch_id')}"

CLEANED_BY_ZONE_SQL = f"SELECT trip_id, pickup_location_id, {CLEANED_SELECT_LIST} FROM {cleaned(by='pickup_location_id')}"

CLEANED_FILES_SQL = (
    f"SELECT file_id, {CLEANED_SELECT_LIST} FROM {cleaned(TYPED_RAW_TRIPS, 'file_id')}"
)

LOAD_BATCHES_SQL = f"""
SELECT trip_id, row_position, batch_id, count(*) OVER (PARTITION BY batch_id) AS batch_rows FROM {chunked_trips_sql(200_000)}"""

CHUNK_AUDIT_SQL = f"""
SELECT batch_id, count(*) AS rows_in,
       count(*) FILTER (dropped_by = 'missing') AS removed_missing,
       count(*) FILTER (dropped_by = 'trip_distance') AS removed_distance,
       count(*) FILTER (dropped_by = 'fare_amount') AS removed_fare,
       count(*) FILTER (dropped_by IS NULL) AS rows_out
FROM {flag_dropped_rows_sql(chunked_trips_sql(100_000), "batch_id")} GROUP BY batch_id"""

CHUNK_SIZE_EFFECT_SQL = " UNION ALL ".join(
    f"""
    SELECT {chunk_size} AS chunk_size, count(DISTINCT batch_id) AS chunks,
           count(*) FILTER (chunk.dropped_by IS NULL AND whole.dropped_by IS NULL) AS kept_both,
           count(*) FILTER (chunk.dropped_by IS NULL AND whole.dropped_by IS NOT NULL) AS kept_chunked_only,
           count(*) FILTER (chunk.dropped_by IS NOT NULL AND whole.dropped_by IS NULL) AS kept_whole_only
    FROM {flag_dropped_rows_sql(chunked_trips_sql(chunk_size), "batch_id")} chunk JOIN {flag_dropped_rows_sql()} whole USING (trip_id)"""
    for chunk_size in (1_000, 10_000, 100_000)
)

FENCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, min({quartiles}[1]) AS q1, min({quartiles}[2]) AS q3,
           min({quartiles}[2] - {quartiles}[1]) AS iqr,
           min({lower_fence(quartiles)}) AS lower_fence, min({upper_fence(quartiles)}) AS upper_fence,
           count(*) FILTER ({side(column, quartiles)} < 0) AS below,
           count(*) FILTER ({side(column, quartiles)} > 0) AS above
    FROM {flag_dropped_rows_sql()} WHERE {input_filter}"""
    for column, quartiles, input_filter in (
        ("trip_distance", "distance_quartiles", "complete"),
        (
            "fare_amount",
            "fare_quartiles",
            "dropped_by IS NULL OR dropped_by = 'fare_amount'",
        ),
    )
)

CLEANED_PROFILE_SQL = f"WITH result AS MATERIALIZED ({CLEANED_EXPORT_SQL}) " + " UNION ALL ".join(
    f"""
    SELECT '{field.name}' AS column_name, {position} AS position, '{field.dataType.simpleString()}' AS data_type,
           count(*) AS row_count, count(*) - count({field.name}) AS null_count,
           count(*) FILTER ({field.name}::VARCHAR IN ('inf', '-inf')) AS infinite_count
    FROM result"""
    for position, field in enumerate(
        [*(TRIP_SCHEMA[name] for name in CLEANING_COLUMNS), *FEATURE_SCHEMA], start=1
    )
)

REJECTED_TRIPS_SQL = f"""
SELECT trip_id,
       CASE WHEN dropped_by = 'missing' THEN 'missing'
            WHEN dropped_by = 'trip_distance' AND trip_distance < distance_quartiles[1] THEN 'too_low'
            WHEN dropped_by = 'fare_amount' AND fare_amount < fare_quartiles[1] THEN 'too_low'
            ELSE 'too_high' END AS reason,
       CASE {" ".join(f"WHEN {trip_column_sql(name)} IS NULL THEN '{name}'" for name in CLEANING_COLUMNS)}
            ELSE dropped_by END AS column_name,
       CASE dropped_by WHEN 'trip_distance' THEN trip_distance WHEN 'fare_amount' THEN fare_amount END AS outlier_value
FROM {flag_dropped_rows_sql()} WHERE dropped_by IS NOT NULL"""

LOSS_BY_ZONE_SQL = f"""
SELECT pickup_location_id, zone_name, count(*) AS trip_count,
       count(*) FILTER (dropped_by = 'missing') AS removed_missing,
       count(*) FILTER (dropped_by <> 'missing') AS removed_outliers,
       count(dropped_by) / count(*) AS removed_share,
       {exact_sum_sql(where="dropped_by IS NOT NULL")}::DOUBLE AS removed_amount
FROM {flag_dropped_rows_sql()} LEFT JOIN zones ON pickup_location_id = location_id GROUP BY 1, 2"""

REVENUE_BRIDGE_SQL = f"""
SELECT {PICKUP_MONTH} AS pickup_month, {exact_sum_sql()}::DOUBLE AS billed_amount,
       {exact_sum_sql(where="dropped_by = 'missing'")}::DOUBLE AS incomplete_amount,
       {exact_sum_sql(where="dropped_by = 'trip_distance'")}::DOUBLE AS distance_outlier_amount,
       {exact_sum_sql(where="dropped_by = 'fare_amount'")}::DOUBLE AS fare_outlier_amount,
       {exact_sum_sql(where="dropped_by IS NULL")}::DOUBLE AS cleaned_amount
FROM {flag_dropped_rows_sql()} GROUP BY 1"""

MULTIPLIER_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {k}::DOUBLE AS multiplier,
           count(*) FILTER (dropped_by = 'trip_distance') AS removed_distance,
           count(*) FILTER (dropped_by = 'fare_amount') AS removed_fare,
           count(*) FILTER (dropped_by IS NULL) AS kept_rows,
           coalesce({exact_sum_sql(where="dropped_by IS NULL")}, 0)::DOUBLE AS kept_amount
    FROM {flag_dropped_rows_sql(k=k)}""" for k in ("1", "1.5", "2", "3"))

MONTHLY_FENCES_SQL = f"""
SELECT pickup_month,
       min({lower_fence("own.distance_quartiles")}) AS trip_distance_lower,
       min({upper_fence("own.distance_quartiles")}) AS trip_distance_upper,
       min({lower_fence("own.fare_quartiles")}) AS fare_amount_lower,
       min({upper_fence("own.fare_quartiles")}) AS fare_amount_upper,
       count(*) AS complete_rows,
       count(*) FILTER (own.dropped_by IS NULL AND whole.dropped_by IS NULL) AS kept_both,
       count(*) FILTER (own.dropped_by IS NULL AND whole.dropped_by IS NOT NULL) AS kept_group_only,
       count(*) FILTER (own.dropped_by IS NOT NULL AND whole.dropped_by IS NULL) AS kept_whole_only
FROM {flag_dropped_rows_sql(f"(SELECT *, {PICKUP_MONTH} AS pickup_month FROM trips)", "pickup_month")} own
JOIN {flag_dropped_rows_sql()} whole USING (trip_id)
WHERE own.complete GROUP BY pickup_month"""
