"""Fulfilment funnel, stage durations and event validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cartwheel.fulfilment.events import (
    any_event,
    first_event_time,
    is_delivered,
    is_packed,
    placed_orders,
    read_feeds,
    union_orders_and_events,
)
from cartwheel.functions.columns import first_matching_label
from cartwheel.functions.times import seconds_between, utc_date
from cartwheel.operators.joins import hot_key_join


def stage_times(
    orders: DataFrame, processing: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each order's earliest placed, packed and delivered times, and the stage durations in seconds."""
    return (
        union_orders_and_events(
            orders, processing.filter(is_packed()), deliveries.filter(is_delivered())
        )
        .groupBy("order_id")
        .agg(
            F.min("placed_time").alias("placed_time"),
            first_event_time(is_packed()).alias("processed_time"),
            first_event_time(is_delivered()).alias("delivered_time"),
            F.max("is_order").alias("is_order"),
        )
        .filter("is_order")
        .drop("is_order")
        .withColumns(
            {
                "processing_seconds": seconds_between("placed_time", "processed_time"),
                "delivery_seconds": seconds_between("processed_time", "delivered_time"),
                "total_seconds": seconds_between("placed_time", "delivered_time"),
            }
        )
    )


def build_funnel(
    orders: DataFrame, processing: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count placed orders per day and city, in total and by outcome. Orders with no events count as ``silent``."""
    outcomes = {
        "packed": any_event(is_packed()),
        "cancelled": any_event(col("processing_status") == "CANCELLED"),
        "delivered": any_event(is_delivered()),
        "failed": any_event(col("delivery_status") == "FAILED"),
        "returned": any_event(col("delivery_status") == "RETURNED"),
        "silent": ~any_event(col("is_order").isNull()),
    }
    return (
        placed_orders(orders, processing, deliveries, **outcomes)
        .groupBy(utc_date("placed_time").alias("day"), "city")
        .agg(
            count("*").alias("placed"),
            *[count_if(name).alias(name) for name in outcomes]
        )
    )


def find_invalid_events(
    orders: DataFrame, processing: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return events that are inconsistent with their order, with the first failed check in ``problem``.

    A single aggregation finds the few order ids with invalid events; only those are joined back to the events.
    """
    columns = ["feed", "event_id", "order_id", "event_time"]
    events = processing.withColumn("feed", lit("processing_events")).unionByName(
        deliveries.withColumn("feed", lit("delivery_events")), allowMissingColumns=True
    )
    is_delivery = col("feed") == "delivery_events"
    unknown = col("unknown")
    unpacked = col("unpacked")
    flagged_orders = (
        union_orders_and_events(orders, events)
        .groupBy("order_id")
        .agg(
            F.min("placed_time").alias("placed_time"),
            F.min("event_time").alias("first_report"),
            (~any_event(col("is_order"))).alias("unknown"),
            (any_event(is_delivery) & ~any_event(is_packed())).alias("unpacked"),
        )
        .filter(unknown | unpacked | (col("first_report") < col("placed_time")))
    )
    problem = first_matching_label(
        unknown_order=unknown,
        before_order=col("event_time") < col("placed_time"),
        never_packed=is_delivery & unpacked,
    )
    classified = hot_key_join(
        events.select(columns), flagged_orders, ["order_id"]
    ).select(*columns, problem.alias("problem"))
    null_id_events = events.filter(col("order_id").isNull()).select(
        *columns, lit("no_order_id")
    )
    return classified.filter(col("problem").isNotNull()).union(null_id_events)


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's placed, processed and delivered times and the duration of each stage."""
    return stage_times(*read_feeds(spark, data_dir))


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed orders per day and city that were packed, cancelled, delivered or had no events."""
    return build_funnel(*read_feeds(spark, data_dir))


def orphan_fulfilment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processing and delivery events that violate the placed, processed, delivered sequence."""
    return find_invalid_events(*read_feeds(spark, data_dir))
