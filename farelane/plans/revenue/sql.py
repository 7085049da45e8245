"""DuckDB SQL equivalents of the revenue queries."""

from farelane.plans.sql import (
    CORRECTED_TRIPS,
    PICKUP_MONTH,
    TREND_SELECT_LIST,
    TYPED_RAW_TRIPS,
    cleaned,
    daily,
    exact_sum_sql,
    side,
    trend,
    trip_column_sql,
)
from farelane.schema import TRIP_COLUMNS

_EXTREMUM_KIND = (
    "CASE WHEN is_peak THEN 'peak' WHEN is_trough THEN 'trough' ELSE 'none' END"
)
_DAILY_ZONE_REVENUE = daily(by="pickup_location_id")

REVENUE_TREND_SQL = f"""
SELECT {TREND_SELECT_LIST},
       CASE WHEN is_peak THEN 'Peak: $' WHEN is_trough THEN 'Trough: $' END || revenue::DECIMAL(38, 2) AS label,
       CASE WHEN is_peak OR is_trough THEN pickup_date + 7 END AS label_date,
       (CASE WHEN is_peak THEN revenue + 100 WHEN is_trough THEN revenue - 100 END)::DOUBLE AS label_value
FROM {trend(daily())} ORDER BY pickup_date"""

PEAKS_SQL = (
    f"SELECT pickup_date, trip_count, total_amount FROM {trend(daily())} WHERE is_peak"
)

TROUGHS_SQL = f"SELECT pickup_date, trip_count, total_amount FROM {trend(daily())} WHERE is_trough"

ZONE_TREND_SQL = f"SELECT pickup_location_id, {TREND_SELECT_LIST} FROM {trend(_DAILY_ZONE_REVENUE, 'pickup_location_id')}"

CLEANED_TREND_SQL = f"""
SELECT {TREND_SELECT_LIST}, uncleaned.revenue::DOUBLE AS uncleaned_amount
FROM {trend(daily(cleaned()))} JOIN {daily()} uncleaned USING (pickup_date)"""

_CALENDAR = f"""(
    SELECT pickup_date, coalesce(trip_count, 0) AS trip_count, coalesce(revenue, 0) AS revenue
    FROM (SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
          FROM {daily()})
    LEFT JOIN {daily()} USING (pickup_date))"""

CALENDAR_TREND_SQL = f"""
SELECT pickup_date, trip_count, total_amount, moving_avg,
       (revenue - lag(revenue, 7) OVER (ORDER BY pickup_date))::DOUBLE AS week_change
FROM {trend(_CALENDAR)}"""

OUTAGE_DATES_SQL = f"""
SELECT empty.pickup_date, count(*) AS compared_days, sum(revenue)::DOUBLE / count(*) AS expected_amount
FROM (SELECT pickup_date, pickup_date + 7 * unnest(range(-4, 5))::INT AS other
      FROM {_CALENDAR} WHERE trip_count = 0) empty
JOIN {daily()} days ON days.pickup_date = other GROUP BY 1 HAVING count(*) >= 4"""

_HOURLY_REVENUE = f"""(
    SELECT date_trunc('hour', pickup_datetime) AS hour_start, {exact_sum_sql()} AS revenue
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1)"""

HOURLY_TREND_SQL = f"""
SELECT hour_start, total_amount, previous::DOUBLE AS previous_amount, following::DOUBLE AS next_amount,
       CASE WHEN row_number() OVER (ORDER BY hour_start) >= 24 THEN moving_avg END AS moving_avg, is_peak, is_trough
FROM {trend(_HOURLY_REVENUE, order="hour_start", rows=24)}"""

MAJOR_EXTREMA_SQL = f"""
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY gap DESC, pickup_date))::INT AS extremum_rank,
       pickup_date, total_amount, gap::DOUBLE AS margin
FROM (SELECT *, {_EXTREMUM_KIND} AS kind, least(abs(revenue - previous), abs(revenue - following)) AS gap FROM {trend(daily())})
WHERE kind <> 'none' QUALIFY extremum_rank <= 10"""

EXTREMUM_CONTRIBUTORS_SQL = f"""
WITH days AS (
    SELECT pickup_date, {_EXTREMUM_KIND} AS kind, lag(pickup_date) OVER (ORDER BY pickup_date) AS date_before
    FROM {trend(daily())}),
changes AS (
    SELECT days.pickup_date, kind, pickup_location_id,
           sum(CASE WHEN zone_day.pickup_date = days.pickup_date THEN revenue ELSE -revenue END) AS change
    FROM days JOIN {_DAILY_ZONE_REVENUE} zone_day ON zone_day.pickup_date BETWEEN date_before AND days.pickup_date
    WHERE kind <> 'none' GROUP BY 1, 2, 3)
SELECT pickup_date,
       (row_number() OVER (PARTITION BY pickup_date
                           ORDER BY CASE WHEN kind = 'peak' THEN -change ELSE change END,
                                    pickup_location_id NULLS LAST))::INT AS zone_rank,
       kind, pickup_location_id, change::DOUBLE AS zone_change
FROM changes QUALIFY zone_rank <= 3"""

REVENUE_RUNS_SQL = f"""
WITH steps AS (
    SELECT pickup_location_id, pickup_date, lag(pickup_date) OVER series AS from_date,
           revenue - lag(revenue) OVER series AS change
    FROM {_DAILY_ZONE_REVENUE} WINDOW series AS (PARTITION BY pickup_location_id ORDER BY pickup_date)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_location_id ORDER BY pickup_date)
              - row_number() OVER (PARTITION BY pickup_location_id, sign(change) ORDER BY pickup_date) AS run
    FROM steps WHERE from_date IS NOT NULL)
SELECT pickup_location_id, min(from_date) AS start_date, max(pickup_date) AS end_date,
       CASE sign(change) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS direction,
       count(*)::INT AS step_count, sum(change)::DOUBLE AS amount_change
FROM numbered GROUP BY pickup_location_id, sign(change), run"""

OUTLIER_DAYS_SQL = f"""
SELECT pickup_location_id, pickup_date, total_amount, quartiles[3] AS median_amount,
       CASE WHEN total_amount < quartiles[1] THEN 'low' ELSE 'high' END AS side
FROM (
    SELECT *, revenue::DOUBLE AS total_amount,
           quantile_cont(revenue::DOUBLE, [0.25, 0.75, 0.5])
           OVER (PARTITION BY pickup_location_id, isodow(pickup_date)) AS quartiles
    FROM {_DAILY_ZONE_REVENUE} WHERE pickup_location_id IS NOT NULL)
WHERE {side("total_amount", "quartiles")} <> 0"""

DISTRICT_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(pickup_month, district, payment_type)))::INT AS depth,
       pickup_month, district, payment_type, count(*) AS trip_count, {exact_sum_sql()}::DOUBLE AS total_amount,
       {exact_sum_sql("fare_amount")}::DOUBLE AS fare_amount, {exact_sum_sql("tip_amount")}::DOUBLE AS tip_amount
FROM (SELECT *, {PICKUP_MONTH} AS pickup_month FROM trips WHERE pickup_datetime IS NOT NULL)
LEFT JOIN zones ON pickup_location_id = location_id
GROUP BY ROLLUP (pickup_month, district, payment_type) HAVING count(*) > 0"""

_HISTORY_AND_DELIVERIES = f"""(
    SELECT pickup_datetime, total_amount FROM trips
    UNION ALL SELECT pickup_datetime, total_amount FROM {TYPED_RAW_TRIPS})"""

REFRESHED_TREND_SQL = f"""
SELECT {TREND_SELECT_LIST}, history.revenue::DOUBLE AS previous_amount
FROM {trend(daily(_HISTORY_AND_DELIVERIES))} LEFT JOIN {daily()} history USING (pickup_date)"""

RESTATEMENT_SQL = f"""
SELECT pickup_date, amount_before, amount_after, kind_before, kind_after
FROM (SELECT pickup_date, total_amount AS amount_before, {_EXTREMUM_KIND} AS kind_before FROM {trend(daily())})
FULL JOIN (SELECT pickup_date, total_amount AS amount_after, {_EXTREMUM_KIND} AS kind_after FROM {trend(daily(CORRECTED_TRIPS))})
USING (pickup_date)"""

_DISTINCT_TRIPS = f"(SELECT DISTINCT {', '.join(f'{trip_column_sql(name)} AS {name}' for name in TRIP_COLUMNS)} FROM trips)"

DEDUPLICATED_TREND_SQL = f"""
SELECT pickup_date, once.total_amount, once.moving_avg, once.is_peak, once.is_trough,
       loaded.trip_count - once.trip_count AS repeated_trips,
       (loaded.revenue - once.revenue)::DOUBLE AS repeated_amount,
       loaded.is_peak AS was_peak, loaded.is_trough AS was_trough
FROM {trend(daily(_DISTINCT_TRIPS))} once JOIN {trend(daily())} loaded USING (pickup_date)"""
