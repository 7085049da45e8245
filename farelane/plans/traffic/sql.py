"""DuckDB SQL equivalents of the traffic queries."""

from farelane.plans.sql import cleaned, exact_sum_sql

PERIOD_SUMMARY_SQL = f"""
SELECT time_of_day, is_weekend, payment_type, count(*) AS trip_count, {exact_sum_sql()}::DOUBLE AS total_amount,
       avg(trip_distance) AS mean_distance, quantile_cont(trip_duration, 0.5) AS median_duration
FROM {cleaned()} GROUP BY CUBE (time_of_day, is_weekend, payment_type) HAVING count(*) > 0"""

SPEED_PROFILE_SQL = f"""
SELECT district, (isodow(pickup_datetime) - 1)::INT AS pickup_weekday, hour(pickup_datetime)::INT AS pickup_hour,
       count(*) AS trip_count, quantile_cont(speed, 0.25) AS speed_q1, quantile_cont(speed, 0.5) AS speed_median,
       quantile_cont(speed, 0.75) AS speed_q3
FROM {cleaned()} LEFT JOIN zones ON pickup_location_id = location_id
WHERE dropoff_datetime > pickup_datetime GROUP BY 1, 2, 3"""

TOP_ROUTES_SQL = f"""
SELECT time_of_day, is_weekend,
       (row_number() OVER (PARTITION BY time_of_day, is_weekend
                           ORDER BY revenue DESC, pickup_location_id, dropoff_location_id))::INT AS route_rank,
       pickup_location_id, dropoff_location_id, trip_count, revenue::DOUBLE AS total_amount
FROM (
    SELECT time_of_day, is_weekend, pickup_location_id, dropoff_location_id,
           count(*) AS trip_count, {exact_sum_sql()} AS revenue
    FROM {cleaned()} WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY 1, 2, 3, 4)
QUALIFY route_rank <= 10"""

PEAK_CONCURRENCY_SQL = """
WITH timed AS (
    FROM trips WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR),
events AS (
    SELECT instant, step, sum(step) OVER (ORDER BY instant) AS under_way
    FROM (SELECT pickup_datetime AS instant, 1 AS step FROM timed UNION ALL SELECT dropoff_datetime, -1 FROM timed))
SELECT instant::DATE AS pickup_date, count(*) AS trip_count, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM events WHERE step = 1 GROUP BY 1"""
