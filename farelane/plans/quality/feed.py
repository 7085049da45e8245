"""Latency of the live meter feed and the impact of late-arriving data on the daily close."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.features import duration_minutes
from farelane.functions.money import exact_sum
from farelane.functions.times import date_of, hour_of
from farelane.operators.quantiles import group_quantiles
from farelane.plans.messages import parse_messages
from farelane.plans.revenue.trend import HOURS_PER_DAY, REVENUE_COLUMNS
from farelane.sources.files import read_dataset
from farelane.workspace import pin

DELAY_QUANTILES = {"median_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

# Latest cutoff to evaluate, in hours after the end of the pickup date.
MAX_CUTOFF_HOUR = 7 * HOURS_PER_DAY


def delay_quantiles(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of the dropoff-to-receipt delay in minutes, per vendor and received date.

    Messages are deduplicated and need a valid dropoff time and a valid or missing vendor. The received
    date is used because meter clocks may be wrong. Payloads are parsed once and never shuffled.
    """
    keys = ["vendor_id", "received_date"]
    delay = duration_minutes("dropoff_datetime", "received_at")
    valid_messages = parse_messages(messages, ["vendor_id", "dropoff_datetime"]).dropna(
        subset="dropoff_datetime"
    )
    delays = valid_messages.withColumns(
        {"received_date": date_of("received_at"), "delay": delay}
    )
    deduplicated = pin(
        delays.select("message_id", *keys, "delay").distinct().drop("message_id")
    )
    quantiles = group_quantiles(deduplicated, "delay", DELAY_QUANTILES, keys)
    return quantiles.withColumnRenamed("row_count", "message_count")


def compare_cutoff_hours(
    messages: DataFrame, max_hour: int = MAX_CUTOFF_HOUR
) -> DataFrame:
    """Return the late-arriving trips and revenue for each ``closing_hour`` after the end of the pickup date.

    Messages are deduplicated and need a pickup time and a total amount. They are aggregated by the
    latest cutoff they miss, so evaluating more cutoffs requires no additional scans.
    """
    valid_messages = parse_messages(messages, REVENUE_COLUMNS).dropna(
        subset=REVENUE_COLUMNS
    )
    days_late = F.datediff(date_of("received_at"), date_of("pickup_datetime")) - 1
    last_missed = F.greatest(
        F.least(days_late * HOURS_PER_DAY + hour_of("received_at"), F.lit(max_hour)),
        F.lit(-1),
    )
    arrivals = (
        valid_messages.select(
            "message_id", last_missed.alias("closing_hour"), "total_amount"
        )
        .distinct()
        .groupBy("closing_hour")
        .agg(F.count("*").alias("trips"), exact_sum("total_amount").alias("amount"))
    )
    hours = messages.sparkSession.range(-1, max_hour + 1).select(
        F.col("id").cast("int").alias("closing_hour")
    )
    descending_window = Window.orderBy(F.desc("closing_hour"))
    late_trips = F.zeroifnull(F.sum("trips").over(descending_window))
    cutoff_stats = hours.join(arrivals, "closing_hour", "left").select(
        "closing_hour",
        late_trips.alias("late_trips"),
        F.try_divide(late_trips, F.sum("trips").over(Window.partitionBy())).alias(
            "late_share"
        ),
        F.zeroifnull(F.sum("amount").over(descending_window))
        .cast("double")
        .alias("late_amount"),
    )
    return cutoff_stats.filter("closing_hour >= 0")


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily dropoff-to-receipt message latency per vendor."""
    return delay_quantiles(read_dataset(spark, data_dir, "trip_messages"))


def closing_hour_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue that would be booked late for each candidate cutoff hour."""
    return compare_cutoff_hours(read_dataset(spark, data_dir, "trip_messages"))
