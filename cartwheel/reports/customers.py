"""Customer reports: per-customer order summaries and active customer counts per city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from cartwheel.functions.columns import total
from cartwheel.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    period_index,
    utc_date,
)
from cartwheel.sources.tables import read_table

# A sketch is exact up to 2**14 customers; beyond that its standard error is 0.8%.
HLL_LG_CONFIG_K = 14
DAYS_PER_WEEK = 7


def summarize_customers(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, amount, first and last order time, longest gap and top item by line count."""
    orders = orders.filter(col("user_id").isNotNull())
    return _aggregate_activity(orders).join(
        _get_favourite_items(orders), "user_id", "left"
    )


def _aggregate_activity(orders: DataFrame) -> DataFrame:
    """Aggregate each customer's orders in stages: by timestamp, by hour, then over the full history.

    Orders are heavily skewed towards the guest account. Staging limits each sort to one hour of its distinct
    timestamps, and then to one row per hour.
    """
    has_duplicate_timestamp = col("first_time").isNotNull() & (col("order_count") > 1)
    by_timestamp = (
        orders.groupBy("user_id", col("event_time").alias("first_time"))
        .agg(count("*").alias("order_count"), total("order_amount").alias("amount"))
        .withColumns(
            {"last_time": col("first_time"), "gap": when(has_duplicate_timestamp, 0)}
        )
    )
    by_hour = _merge_spans(
        by_timestamp.withColumn("hour", period_index("first_time", HOUR)),
        "user_id",
        "hour",
    )
    return (
        _merge_spans(by_hour, "user_id")
        .withColumn("longest_gap_seconds", col("gap") / SECOND)
        .drop("gap")
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    previous_end = lag("last_time").over(
        Window.partitionBy(*keys).orderBy("first_time")
    )
    return (
        spans.withColumn(
            "gap", greatest("gap", micros_between(previous_end, "first_time"))
        )
        .groupBy(*keys)
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("amount").alias("amount"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("gap").alias("gap"),
        )
    )


def _get_favourite_items(orders: DataFrame) -> DataFrame:
    lines = orders.select("user_id", explode("items_parsed.item_id").alias("item_id"))
    counts = (
        lines.filter(col("item_id").isNotNull()).groupBy("user_id", "item_id").count()
    )
    top_item = F.min(struct(-col("count"), "item_id"))
    return counts.groupBy("user_id").agg(top_item["item_id"].alias("favourite_item"))


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per city for each day and for the seven days ending on that day.

    Orders are scanned once to build a theta sketch per city and day; weekly counts union the daily sketches. The
    union depends only on the set of customers, so duplicates and row order do not affect the estimates.
    """
    daily_sketches = (
        orders.filter(col("user_id").isNotNull() & col("event_time").isNotNull())
        .groupBy("city", utc_date("event_time").alias("order_day"))
        .agg(theta_sketch_agg(xxhash64("user_id"), HLL_LG_CONFIG_K).alias("sketch"))
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy("city", date_add("order_day", "age").alias("day"))
        .agg(
            *[
                theta_sketch_estimate(theta_union_agg(sketch, HLL_LG_CONFIG_K)).alias(
                    name
                )
                for name, sketch in (
                    ("daily_customers", when(is_same_day, col("sketch"))),
                    ("weekly_customers", col("sketch")),
                )
            ]
        )
        .filter(col("daily_customers") > 0)
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spending, longest gap between orders and favourite item."""
    return summarize_customers(read_table(spark, data_dir, "accepted_orders"))


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's distinct customers per day and over the trailing seven days."""
    return estimate_active_customers(read_table(spark, data_dir, "accepted_orders"))
