"""Forecasting samples: thirty minutes of order counts as input and the following fifteen as target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from cartwheel.functions.columns import total
from cartwheel.functions.times import SLOTS_PER_DAY, slot_index, slot_start
from cartwheel.operators.running import sum_before
from cartwheel.operators.series import (
    build_sliding_windows,
    count_orders_per_slot,
    drop_null_time_or_keys,
)
from cartwheel.session import resolve_job_folder, materialize
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import read_table

# Number of input, target and total windows per sample.
NUM_LAGS = 6
HORIZON = 3
SAMPLE_LENGTH = NUM_LAGS + HORIZON

ZONE_KEYS = ("city", "zone")


def inputs() -> Column:
    return F.slice("run", 1, NUM_LAGS)


def targets() -> Column:
    return F.slice("run", NUM_LAGS + 1, HORIZON)


def latest_inputs() -> Column:
    """Return an aggregate expression over samples that selects the last six counts of their series."""
    # Scalar aggregates allow hash aggregation; an array-valued one would force sort-based aggregation.
    return array(
        *[max_by(col("run")[index], "slot") for index in range(HORIZON, SAMPLE_LENGTH)]
    )


def build_gap_filled_samples(
    counts: DataFrame, keys: Sequence[str] = (), shared_end: bool = False
) -> DataFrame:
    """Build samples from each gap-filled series, with the keys, ``run`` (nine counts) and ``slot`` (the last slot)."""
    return build_sliding_windows(counts, keys, SAMPLE_LENGTH, shared_end=shared_end)


def build_unfilled_samples(counts: DataFrame) -> DataFrame:
    """Build samples from a single series, skipping empty windows.

    In addition to ``run`` and ``slot``, each sample has ``sample_index`` and ``slots``, the slots of its nine counts.
    """
    windows = counts.select(
        col("slot").alias("position"),
        lit(1).alias("value"),
        col("value").alias("orders"),
    )
    window_index = col("before")
    window_struct = struct("position", "orders").alias("window")
    return (
        sum_before(windows, [SLOTS_PER_DAY], F.sum("orders").alias("orders"))
        .select(
            window_struct,
            explode(sequence(window_index - (SAMPLE_LENGTH - 1), window_index)).alias(
                "sample_index"
            ),
        )
        .groupBy("sample_index")
        .agg(sort_array(collect_list("window")).alias("windows"))
        .filter(size("windows") == SAMPLE_LENGTH)
        .select(
            "sample_index",
            col("windows.orders").alias("run"),
            col("windows.position").alias("slots"),
        )
        .withColumn("slot", col("slots")[SAMPLE_LENGTH - 1])
    )


def build_samples_from_series(order_series: DataFrame) -> DataFrame:
    """Apply ``build_unfilled_samples`` to the published series table."""
    return build_unfilled_samples(
        order_series.select(
            slot_index("time").alias("slot"), col("order_count").alias("value")
        )
    )


def build_gap_filled_series(orders: DataFrame) -> DataFrame:
    """Count orders in every window from the first to the last; ``filled`` flags the zero-filled windows."""
    count = col("run")[0]
    return build_sliding_windows(count_orders_per_slot(orders), [], 1).select(
        slot_start("slot").alias("time"),
        count.alias("order_count"),
        (count == 0).alias("filled"),
    )


def build_numbered_samples(orders: DataFrame) -> DataFrame:
    """Build chronologically numbered samples from non-empty windows, with their input and target start times."""
    return build_unfilled_samples(materialize(count_orders_per_slot(orders))).select(
        "sample_index",
        slot_start(col("slots")[0]).alias("time"),
        slot_start(col("slots")[NUM_LAGS]).alias("target_time"),
        inputs().alias("x"),
        targets().alias("y"),
    )


def build_zone_samples(orders: DataFrame) -> DataFrame:
    """Build gap-filled samples for every zone, each with the start time of its first window."""
    return build_gap_filled_samples(
        count_orders_per_slot(orders, *ZONE_KEYS), ZONE_KEYS
    ).select(
        *ZONE_KEYS,
        slot_start(col("slot") - (SAMPLE_LENGTH - 1)).alias("time"),
        inputs().alias("x"),
        targets().alias("y")
    )


def get_latest_windows(orders: DataFrame) -> DataFrame:
    """Return each zone's last order time and its counts for the six windows ending at the latest slot of any zone."""
    counts = materialize(
        drop_null_time_or_keys(orders, *ZONE_KEYS)
        .groupBy(*ZONE_KEYS, slot_index("event_time").alias("slot"))
        .agg(F.count("*").alias("value"), F.max("event_time").alias("last_order_time"))
    )
    slot_offset = col("last_slot") - col("slot")
    input_window = array(
        *[
            total(when(slot_offset == lag, col("value")))
            for lag in reversed(range(NUM_LAGS))
        ]
    )
    return (
        counts.withColumn("last_slot", counts.select(F.max("slot")).scalar())
        .groupBy(*ZONE_KEYS, slot_start("last_slot").alias("last_time"))
        .agg(
            input_window.alias("input_window"),
            F.slice(input_window, -HORIZON, HORIZON).alias("last_actual"),
            F.max("last_order_time").alias("last_order_time"),
        )
    )


def order_series_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled five-minute order series, so that six windows always span 30 minutes."""
    return build_gap_filled_series(read_table(spark, data_dir, "accepted_orders"))


def demand_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training samples of six inputs and three targets from the order series."""
    return build_numbered_samples(read_table(spark, data_dir, "accepted_orders"))


def zone_demand_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish gap-filled forecasting samples for every zone as a gold table."""
    orders = read_table(spark, data_dir, "accepted_orders")
    return overwrite_table(
        build_zone_samples(orders), resolve_job_folder(spark, out_dir, "zone_samples")
    )


def zone_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone's latest 30 minutes as model input and its last 15 minutes of actual demand."""
    return get_latest_windows(read_table(spark, data_dir, "accepted_orders"))
