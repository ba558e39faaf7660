"""Per-zone service and load metrics: delivery times and open order counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, least, lit, when

from cartwheel.fulfilment.events import (
    MAX_OPEN_DURATION,
    DELIVERY_SLA,
    first_event_time,
    is_terminal_event,
    is_delivered,
    is_packed,
    packing_seconds,
    placed_orders,
    read_feeds,
    ride_minutes,
    with_next_event_time,
)
from cartwheel.functions.times import (
    SECOND,
    micros_between,
    seconds_between,
    add_micros,
    ceil_slot_index,
    slot_start,
)
from cartwheel.operators.intervals import sum_interval_weights
from cartwheel.operators.percentiles import compute_distribution
from cartwheel.session import materialize
from cartwheel.sources.tables import read_table

PERCENTILES = (50, 90, 99)


def compute_delivery_time_percentiles(
    orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute each zone's exact order-to-delivery percentiles in seconds and its share of deliveries within the SLA."""
    durations = materialize(
        with_next_event_time(orders, deliveries.filter(is_delivered()))
        .filter(col("next_time").isNotNull())
        .select(
            "city", "zone", micros_between("placed_time", "next_time").alias("value")
        )
    )
    on_time = {"on_time": col("value") <= DELIVERY_SLA}
    return compute_distribution(
        durations, ["city", "zone"], PERCENTILES, SECOND, on_time
    ).select(
        "city",
        "zone",
        col("rows").alias("deliveries"),
        *[
            (col(f"p{percentile}") / SECOND).alias(f"p{percentile}")
            for percentile in PERCENTILES
        ],
        (col("on_time") / col("rows")).alias("on_time_share"),
    )


def open_orders(
    orders: DataFrame, processing: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count orders placed but not yet cancelled, delivered or returned, per zone at each five-minute boundary."""
    terminal_events = processing.unionByName(
        deliveries, allowMissingColumns=True
    ).filter(is_terminal_event())
    closed_at = least("next_time", add_micros("placed_time", MAX_OPEN_DURATION))
    intervals = with_next_event_time(orders, terminal_events).select(
        "city",
        "zone",
        ceil_slot_index("placed_time").alias("first"),
        (ceil_slot_index(closed_at) - 1).alias("last"),
        lit(1).alias("weight"),
    )
    return sum_interval_weights(intervals, ["city", "zone"]).select(
        "city",
        "zone",
        slot_start("slot").alias("time"),
        col("weight").alias("open_orders"),
    )


def compute_time_breakdown(
    orders: DataFrame, processing: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Split each zone's mean order-to-delivery seconds into active and wait time for processing and delivery.

    Active time is reported by stores and riders; wait time is the remaining time between events. Only orders with
    both PACKED and DELIVERED events, in sequence and with valid durations, count as ``measured``.
    """
    order_timings = placed_orders(
        orders,
        processing.filter(is_packed()),
        deliveries.filter(is_delivered()),
        packed_time=first_event_time(is_packed()),
        door_time=first_event_time(is_delivered()),
        packing=packing_seconds(),
        riding=ride_minutes() * 60,
    )
    processing_seconds = seconds_between("placed_time", "packed_time")
    delivery_seconds = seconds_between("packed_time", "door_time")
    packing = col("packing")
    riding = col("riding")
    is_valid = (
        (processing_seconds >= 0)
        & (delivery_seconds >= 0)
        & packing.isNotNull()
        & riding.isNotNull()
    )
    durations = {
        "queue": processing_seconds - packing,
        "packing": packing,
        "handover": delivery_seconds - riding,
        "riding": riding,
    }
    return order_timings.groupBy("city", "zone").agg(
        count("*").alias("placed"),
        count_if(is_valid).alias("measured"),
        *[
            avg(when(is_valid, duration)).alias(f"{stage}_seconds")
            for stage, duration in durations.items()
        ],
    )


def zone_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's exact order-to-delivery percentiles and its share of deliveries within 17 minutes."""
    orders = read_table(spark, data_dir, "accepted_orders")
    deliveries = read_table(spark, data_dir, "delivery_events")
    return compute_delivery_time_percentiles(orders, deliveries)


def zone_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders per zone at five-minute intervals."""
    return open_orders(*read_feeds(spark, data_dir))


def zone_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each zone's mean order-to-delivery time into queueing, packing, handover and riding."""
    return compute_time_breakdown(*read_feeds(spark, data_dir))
