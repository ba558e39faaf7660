"""Rider and store staffing requirements per zone for the next 15 minutes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    when,
)

from cartwheel.forecasting.local_models import forecast_zones
from cartwheel.forecasting.samples import HORIZON, ZONE_KEYS
from cartwheel.fulfilment.events import (
    MAX_OPEN_DURATION,
    any_event,
    is_terminal_event,
    is_packed,
    packing_seconds,
    placed_orders,
    read_feeds,
    ride_minutes,
)
from cartwheel.functions.times import MINUTE, SLOT, add_micros, slot_start
from cartwheel.operators.series import (
    truncate_series,
    filter_as_of,
    get_current_slot,
    count_orders_per_slot,
)
from cartwheel.session import materialize

PLANNING_HORIZON_MINUTES = HORIZON * SLOT // MINUTE

# Target utilization of riders and staff; the headroom absorbs random demand spikes.
UTILIZATION = 0.8

# Fallbacks for when neither the zone nor its city has a reported duration yet.
DEFAULT_RIDE_MINUTES = 12.5
DEFAULT_PACKING_SECONDS = 90.0


def build_staffing_plan(
    orders: DataFrame,
    processing: DataFrame,
    deliveries: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per zone for the 15 minutes from ``plan_time``, the end of the last complete window at ``as_of``.

    Rider counts follow Little's law: forecast orders per minute times round-trip time. Open orders above the
    steady-state level for that rate are backlog and add one rider each. Store staff are sized to pack all forecast
    and unpacked orders within the horizon. Zones too new to forecast fall back to their last 15 minutes of orders.
    """
    slot = get_current_slot(orders, as_of)
    plan_time = slot_start(lit(slot))
    orders = filter_as_of(orders, as_of).filter(col("event_time") < plan_time)
    counts = materialize(
        truncate_series(count_orders_per_slot(orders, *ZONE_KEYS), ZONE_KEYS, slot)
    )
    demand = (
        forecast_zones(counts)
        .groupBy(*ZONE_KEYS)
        .agg(F.sum(greatest("predicted", lit(0.0))).alias("forecast"))
    )
    zones = (
        _compute_zone_state(orders, processing, deliveries, plan_time)
        .join(demand, list(ZONE_KEYS), "left")
        .withColumn("forecast_orders", coalesce("forecast", "recent_orders"))
    )
    orders_per_minute = col("forecast_orders") / PLANNING_HORIZON_MINUTES
    ride_time = col("ride_minutes")
    packing_time = col("packing_seconds") / 60
    backlog = greatest(
        col("open_orders") - orders_per_minute * (packing_time + ride_time), lit(0.0)
    )
    packing_workload = (col("forecast_orders") + col("unpacked_orders")) * packing_time
    return zones.select(
        *ZONE_KEYS,
        plan_time.alias("plan_time"),
        "forecast_orders",
        "open_orders",
        "unpacked_orders",
        "ride_minutes",
        "packing_seconds",
        ceil(orders_per_minute * 2 * ride_time / UTILIZATION + backlog).alias("riders"),
        ceil(packing_workload / (PLANNING_HORIZON_MINUTES * UTILIZATION)).alias(
            "store_staff"
        ),
    )


def _compute_zone_state(
    orders: DataFrame, processing: DataFrame, deliveries: DataFrame, plan_time: Column
) -> DataFrame:
    """Compute recent, open and unpacked order counts and mean ride and packing times per zone at ``plan_time``."""
    placed_time = col("placed_time")
    placed = placed_orders(
        orders,
        *[
            feed.filter(col("event_time") <= plan_time)
            for feed in (processing, deliveries)
        ],
        packed=any_event(is_packed()),
        last_closing=F.max(when(is_terminal_event(), col("event_time"))),
        ride=ride_minutes(),
        packing=packing_seconds(),
    )
    is_closed = coalesce(col("last_closing") >= placed_time, lit(False))
    is_open = (placed_time > add_micros(plan_time, -MAX_OPEN_DURATION)) & ~is_closed
    zones = (
        placed.dropna(subset=list(ZONE_KEYS))
        .groupBy(*ZONE_KEYS)
        .agg(
            count_if(placed_time >= add_micros(plan_time, -HORIZON * SLOT)).alias(
                "recent_orders"
            ),
            count_if(is_open).alias("open_orders"),
            count_if(is_open & ~col("packed")).alias("unpacked_orders"),
            avg("ride").alias("ride"),
            avg("packing").alias("packing"),
        )
    )
    city_window = Window.partitionBy("city")
    return zones.withColumns(
        {
            "ride_minutes": coalesce(
                "ride", avg("ride").over(city_window), lit(DEFAULT_RIDE_MINUTES)
            ),
            "packing_seconds": coalesce(
                "packing",
                avg("packing").over(city_window),
                lit(DEFAULT_PACKING_SECONDS),
            ),
        }
    )


def rider_allocation_plan(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each zone's required riders and store staff from its demand forecast, open orders and ride times.

    ``as_of`` defaults to the latest order ``ingest_time``.
    """
    return build_staffing_plan(*read_feeds(spark, data_dir), as_of)
