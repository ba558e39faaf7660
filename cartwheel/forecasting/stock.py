"""Target start-of-day stock levels per zone and item."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_diff,
    greatest,
    lit,
    sqrt,
    struct,
    zeroifnull,
)

from cartwheel.forecasting.samples import ZONE_KEYS
from cartwheel.functions.times import EPOCH, latest, midnight, utc_date
from cartwheel.operators.series import drop_null_time_or_keys
from cartwheel.session import resolve_job_folder
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import explode_order_lines, read_table

# Safety stock z-score: a 95% daily service level if demand is approximately normal.
SAFETY_FACTOR = 1.645


def compute_stock_levels(orders: DataFrame, catalog: DataFrame, day: date) -> DataFrame:
    """Compute daily demand and target stock for each zone and catalog item it sold before ``day``.

    Demand is averaged over all days since the zone's first order, including days with no sales. The variance is
    floored at the mean (the Poisson variance), so that a few days of constant demand do not result in zero
    safety stock.
    """
    history = drop_null_time_or_keys(orders, *ZONE_KEYS).filter(
        col("event_time") < midnight(day)
    )
    zone_ages = history.groupBy(*ZONE_KEYS).agg(
        date_diff(lit(day), utc_date(F.min("event_time"))).alias("days")
    )
    units = col("units")
    mean = col("daily_units")
    days = col("days")
    return (
        explode_order_lines(
            history, *ZONE_KEYS, utc_date("event_time").alias("sold_on")
        )
        .filter(col("quantity") > 0)
        .groupBy(*ZONE_KEYS, "item_id", "sold_on")
        .agg(F.sum("quantity").cast("double").alias("units"))
        .groupBy(*ZONE_KEYS, "item_id")
        .agg(F.sum(units).alias("units"), F.sum(units * units).alias("squares"))
        .join(catalog, "item_id")
        .join(zone_ages, list(ZONE_KEYS))
        .withColumn("daily_units", units / days)
        .withColumn(
            "daily_deviation", sqrt(greatest(col("squares") / days - mean * mean, mean))
        )
        .withColumn("stock_units", ceil(mean + SAFETY_FACTOR * col("daily_deviation")))
        .select(
            *ZONE_KEYS,
            "item_id",
            "category",
            lit(day).alias("day"),
            "daily_units",
            "daily_deviation",
            "stock_units"
        )
    )


def compute_reorders(
    stock_levels: DataFrame, stock_counts: DataFrame, day: date
) -> DataFrame:
    """Return each zone's items that are below target stock at the start of ``day``, with reorder quantities.

    Uses the latest stock count at or before that midnight, breaking ties by lowest count. Negative counts are ignored.
    Items with no count are treated as out of stock.
    """
    valid_counts = stock_counts.filter(
        (col("counted_at") <= midnight(day)) & (col("units") >= 0)
    )
    latest_counts = valid_counts.groupBy(*ZONE_KEYS, "item_id").agg(
        F.max(struct("counted_at", -col("units"), "units")).alias("last")
    )
    return (
        stock_levels.join(latest_counts, [*ZONE_KEYS, "item_id"], "left")
        .select(
            *ZONE_KEYS,
            "item_id",
            "day",
            "stock_units",
            "last.counted_at",
            col("last.units").alias("on_hand")
        )
        .withColumn("reorder_units", col("stock_units") - zeroifnull("on_hand"))
        .filter(col("reorder_units") > 0)
    )


def zone_reorder_plan(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """List the reorders each zone needs to bring on-hand stock up to the day's target.

    ``day`` defaults to the date of the latest order ``ingest_time``.
    """
    orders = read_table(spark, data_dir, "accepted_orders")
    catalog = read_table(spark, data_dir, "item_catalog")
    day = day or (latest(orders, "ingest_time") or EPOCH).date()
    return compute_reorders(
        compute_stock_levels(orders, catalog, day),
        read_table(spark, data_dir, "stock_counts"),
        day,
    )


def zone_stock_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write the day's target stock level for each zone and item.

    ``day`` defaults to the date of the latest order ``ingest_time``.
    """
    orders = read_table(spark, data_dir, "accepted_orders")
    catalog = read_table(spark, data_dir, "item_catalog")
    day = day or (latest(orders, "ingest_time") or EPOCH).date()
    return overwrite_table(
        compute_stock_levels(orders, catalog, day),
        resolve_job_folder(spark, out_dir, "stock_plan"),
    )
