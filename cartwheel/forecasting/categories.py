"""Unit demand per catalog category, for stock planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from cartwheel.forecasting.samples import NUM_LAGS
from cartwheel.functions.columns import floor_div, total
from cartwheel.functions.times import (
    EPOCH,
    HOUR,
    latest,
    period_index,
    period_start,
    slot_index,
    slot_start,
)
from cartwheel.operators.series import build_sliding_windows, drop_null_time_or_keys
from cartwheel.session import materialize
from cartwheel.sources.tables import explode_order_lines, read_table

HOURS_PER_DAY = 24

# Shrinkage strength: the units sold at which a category's own hourly profile and the global one have equal weight.
PROFILE_UNITS = 5000

# Exponential decay factor: each day's weight relative to the following day.
DAILY_DECAY = 0.9


def _aggregate_category_units(
    orders: DataFrame, catalog: DataFrame, **keys: Column
) -> DataFrame:
    """Sum units into ``value`` by ``keys`` and category, pre-aggregating by item before the join."""
    order_lines = explode_order_lines(
        orders, *[key.alias(name) for name, key in keys.items()]
    )
    item_units = order_lines.groupBy(*keys, "item_id").agg(
        F.sum("quantity").alias("value")
    )
    return (
        item_units.join(catalog, "item_id")
        .groupBy(*keys, "category")
        .agg(total("value").alias("value"))
    )


def build_unit_series(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a gap-filled five-minute series of units per city and category, with a 30-minute rolling sum."""
    units = _aggregate_category_units(
        drop_null_time_or_keys(orders, "city"),
        catalog,
        city=col("city"),
        slot=slot_index("event_time"),
    )
    window_values = [col("run")[index] for index in range(NUM_LAGS)]
    return build_sliding_windows(
        units, ["city", "category"], NUM_LAGS, padded=True
    ).select(
        "city",
        "category",
        slot_start("slot").alias("time"),
        window_values[-1].alias("units"),
        sum(window_values).alias("units_30min"),
    )


def forecast_day(orders: DataFrame, catalog: DataFrame, day: date) -> DataFrame:
    """Return each category's predicted and actual units for the 24 hours of ``day``, training only on earlier days.

    The prediction is the category's baseline daily units, distributed by a weighted average of its own hourly profile
    and the global one. Low-volume categories are shrunk toward the global profile because their own is mostly noise.
    """
    epoch_day = (day - EPOCH.date()).days
    hourly_units = materialize(
        _aggregate_category_units(
            drop_null_time_or_keys(orders),
            catalog,
            period=period_index("event_time", HOUR),
        ).withColumns(
            {
                "age": epoch_day - floor_div("period", HOURS_PER_DAY),
                "clock": pmod("period", lit(HOURS_PER_DAY)),
            }
        )
    )
    day_weights = _compute_day_weights(hourly_units.filter(col("age") > 0))
    grouped_history = hourly_units.join(day_weights, ["category", "age"]).groupBy(
        "category", "clock"
    )
    weighted_units = zeroifnull("past")
    category_total = col("sold")
    hour_window = Window.partitionBy("clock")
    global_share = zeroifnull(
        try_divide(
            F.sum(weighted_units).over(hour_window),
            F.sum(category_total).over(hour_window),
        )
    )
    smoothed_share = (weighted_units + PROFILE_UNITS * global_share) / (
        category_total + PROFILE_UNITS
    )
    profiles = grouped_history.agg(
        F.sum(greatest("value", lit(0)) * col("weight")).alias("past")
    )
    return (
        day_weights.select("category", "usual")
        .distinct()
        .withColumn("clock", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .join(profiles, ["category", "clock"], "left")
        .join(hourly_units.filter(col("age") == 0), ["category", "clock"], "left")
        .withColumn("sold", F.sum(weighted_units).over(Window.partitionBy("category")))
        .select(
            "category",
            period_start(col("clock") + epoch_day * HOURS_PER_DAY, HOUR).alias("hour"),
            zeroifnull("value").alias("actual_units"),
            (col("usual") * smoothed_share).alias("predicted_units"),
        )
    )


def _compute_day_weights(hourly_units: DataFrame) -> DataFrame:
    """Compute the baseline daily units (``usual``) and the profile ``weight`` per category and ``age`` in days.

    The baseline is the recency-weighted median of all days since the first sale, so it tracks growth but is robust
    to one-day spikes. Days above the baseline are down-weighted, as their hourly pattern is less representative.
    """
    category_window = Window.partitionBy("category")
    units = col("units")
    recency_weight = F.pow(DAILY_DECAY, col("age") - 1)
    total_weight = (1 - F.pow(DAILY_DECAY, F.max("age").over(category_window))) / (
        1 - DAILY_DECAY
    )
    return (
        hourly_units.groupBy("category", "age")
        .agg(greatest(F.sum("value"), lit(0)).alias("units"))
        .withColumn(
            "as_busy",
            F.sum(recency_weight).over(category_window.orderBy(units.desc()))
            / total_weight,
        )
        .withColumn(
            "usual",
            zeroifnull(F.max(when(col("as_busy") >= 0.5, units)).over(category_window)),
        )
        .withColumn(
            "weight", recency_weight * least(try_divide("usual", units), lit(1.0)) ** 2
        )
    )


def category_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled five-minute unit demand per city and category, with a 30-minute rolling sum."""
    return build_unit_series(
        read_table(spark, data_dir, "accepted_orders"),
        read_table(spark, data_dir, "item_catalog"),
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Forecast a full day's hourly units per category from the preceding days.

    ``day`` defaults to the last complete day, which is the day before the latest order date.
    """
    orders = read_table(spark, data_dir, "accepted_orders")
    day = day or date.fromordinal(
        (latest(orders, "event_time") or EPOCH).toordinal() - 1
    )
    return forecast_day(orders, read_table(spark, data_dir, "item_catalog"), day)
