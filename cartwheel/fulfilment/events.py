"""Union orders with their events so that per-order metrics need a single aggregation and no join.

This is robust to key skew: partial aggregation reduces each task's rows to one per order before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from cartwheel.functions.columns import nulls_last
from cartwheel.functions.times import MINUTE
from cartwheel.operators.joins import hot_key_join
from cartwheel.sources.tables import read_table

# Source tables for orders, store processing events and rider delivery events.
FEEDS = ("accepted_orders", "processing_events", "delivery_events")

DELIVERY_SLA = 17 * MINUTE

# An order with no terminal event stops counting as open after this timeout.
MAX_OPEN_DURATION = 120 * MINUTE

# Reported durations outside these ranges are placeholders or errors.
VALID_RIDE_MINUTES = (1, 240)
VALID_PACKING_SECONDS = (1, 3600)


def read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the orders, processing events and delivery events from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in FEEDS]


def is_packed() -> Column:
    return col("processing_status") == "PACKED"


def is_delivered() -> Column:
    return col("delivery_status") == "DELIVERED"


def is_terminal_event() -> Column:
    return (col("processing_status") == "CANCELLED") | col("delivery_status").isin(
        "DELIVERED", "RETURNED"
    )


def any_event(condition: Column) -> Column:
    """Aggregate: whether any of an order's rows matches the condition."""
    return count_if(condition) > 0


def first_event_time(condition: Column) -> Column:
    """Aggregate: the time of an order's earliest event that matches the condition."""
    return F.min(when(condition, col("event_time")))


def ride_minutes() -> Column:
    """Aggregate: the minimum valid ride time across an order's DELIVERED events."""
    minutes = col("delivery_time_minutes")
    return F.min(when(is_delivered() & minutes.between(*VALID_RIDE_MINUTES), minutes))


def packing_seconds() -> Column:
    """Aggregate: the minimum valid packing time across an order's PACKED events."""
    seconds = col("processing_time_seconds")
    return F.min(when(is_packed() & seconds.between(*VALID_PACKING_SECONDS), seconds))


def union_orders_and_events(orders: DataFrame, *reports: DataFrame) -> DataFrame:
    """Union orders and events, dropping null order ids. Only order rows have ``is_order`` and ``placed_time`` set."""
    is_order = lit(True).alias("is_order")
    placed_time = col("event_time").alias("placed_time")
    combined = orders.select(
        "order_id", is_order, placed_time, "city", "zone", "item_count"
    )
    for feed in reports:
        combined = combined.unionByName(feed, allowMissingColumns=True)
    return combined.filter(col("order_id").isNotNull())


def placed_orders(orders: DataFrame, *reports: DataFrame, **facts: Column) -> DataFrame:
    """Return one row per order id with a non-null placed_time, plus the ``facts`` aggregates over its events.

    placed_time, city, zone and item_count come from the earliest order row, with ties broken by those columns in
    ascending order, nulls last.
    """
    order_columns = ("placed_time", "city", "zone", "item_count")
    earliest = F.min(when(col("placed_time").isNotNull(), nulls_last(*order_columns)))
    return (
        union_orders_and_events(orders, *reports)
        .groupBy("order_id")
        .agg(
            earliest.alias("earliest"),
            *[agg_expr.alias(name) for name, agg_expr in facts.items()],
        )
        .filter(col("earliest").isNotNull())
        .select("order_id", *[f"earliest.{name}" for name in order_columns], *facts)
    )


def with_next_event_time(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """Return placed orders with ``next_time``, the earliest event time at or after placed_time, or null.

    The min and max event times resolve nearly every order. Only orders with events both before and at or after
    placed_time are joined back to the individual events.
    """
    reports = reports.select("order_id", "event_time")
    placed = placed_orders(
        orders, reports, first=F.min("event_time"), last=F.max("event_time")
    )
    columns = ["order_id", "placed_time", "city", "zone"]
    first = col("first")
    placed_time = col("placed_time")
    needs_join = coalesce(
        (first < placed_time) & (col("last") >= placed_time), lit(False)
    )
    resolved = placed.filter(~needs_join).select(
        *columns, when(first >= placed_time, first).alias("next_time")
    )
    joined = (
        hot_key_join(reports, placed.filter(needs_join), ["order_id"])
        .filter(col("event_time") >= placed_time)
        .groupBy(*columns)
        .agg(F.min("event_time").alias("next_time"))
    )
    return resolved.union(joined)
