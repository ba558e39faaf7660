"""Time series of five-minute slots and their sliding windows, partitioned by day so no task holds a whole series."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from cartwheel.functions.columns import floor_div
from cartwheel.functions.times import (
    EPOCH,
    SLOTS_PER_DAY,
    to_utc,
    latest,
    datetime_to_slot,
    slot_index,
)
from cartwheel.session import get_shuffle_partitions

SLOTS_PER_BLOCK = SLOTS_PER_DAY


def drop_null_time_or_keys(orders: DataFrame, *keys: str) -> DataFrame:
    """Drop orders with a null ``event_time`` or key, since they cannot be assigned to a series."""
    for col_name in ("event_time", *keys):
        orders = orders.filter(col(col_name).isNotNull())
    return orders


def count_orders_per_slot(orders: DataFrame, *keys: str) -> DataFrame:
    """Return the order count as ``value`` per key and non-empty five-minute ``slot``."""
    by_slot = drop_null_time_or_keys(orders, *keys).groupBy(
        *keys, slot_index("event_time").alias("slot")
    )
    return by_slot.agg(count("*").alias("value"))


def get_current_slot(orders: DataFrame, as_of: datetime | None) -> int:
    """Return the slot containing ``as_of``, which defaults to the latest ingest time as producer clocks run ahead."""
    return datetime_to_slot(as_of or latest(orders, "ingest_time") or EPOCH)


def filter_as_of(orders: DataFrame, as_of: datetime | None) -> DataFrame:
    """Drop orders ingested after ``as_of``, if given."""
    return (
        orders.filter(coalesce(col("ingest_time") <= to_utc(as_of), lit(True)))
        if as_of
        else orders
    )


def truncate_series(series: DataFrame, keys: Sequence[str], end_slot: int) -> DataFrame:
    """Keep the points before ``end_slot``. Each remaining series gets a value at ``end_slot - 1``, defaulting to 0."""
    last_point = struct(
        lit(end_slot - 1).cast("long").alias("slot"), lit(0).cast("long").alias("value")
    )
    points = series.filter(col("slot") < end_slot).select(
        *keys, inline(array(_point_struct(), last_point))
    )
    return points.groupBy(*keys, "slot").agg(F.sum("value").alias("value"))


def _point_struct() -> Column:
    # Min and max slots also use the full struct, so all consumers read the same columns and share one scan.
    return struct("slot", "value")


def latest_slot(series: DataFrame) -> Column:
    """Return the latest slot across all series as a scalar subquery."""
    return series.select(F.max(_point_struct())["slot"]).scalar()


def build_sliding_windows(
    series: DataFrame,
    keys: Sequence[str],
    window_size: int,
    padded: bool = False,
    shared_end: bool = False,
) -> DataFrame:
    """Build every sliding window of ``window_size`` consecutive slots per series, filling missing slots with 0.

    ``series`` has the keys, ``slot`` and a bigint ``value``, with one row per key and slot. The result has the keys,
    ``slot`` (the window's last slot) and ``run`` (its values, oldest first). A series spans its first to its last
    slot, or with ``shared_end`` to the latest slot across all series. With ``padded``, windows may start before the
    series does, so a window ends at every slot.

    Only populated slots are shuffled. Each is sent to its own day's block, and to the next if a window ending there
    needs it. Gaps are filled after the shuffle.
    """
    overlap = window_size - 1
    slot, block = col("slot"), col("block")
    points = series.select(
        *keys,
        explode(
            sequence(
                floor_div(slot, SLOTS_PER_BLOCK),
                floor_div(slot + overlap, SLOTS_PER_BLOCK),
            )
        ).alias("block"),
        _point_struct().alias("point"),
    )
    series_bounds = (
        series.groupBy(*keys)
        .agg(
            F.min(_point_struct())["slot"].alias("first"),
            F.max(_point_struct())["slot"].alias("last"),
        )
        .withColumn("first", col("first") + (0 if padded else overlap))
        .withColumn("last", latest_slot(series) if shared_end else col("last"))
        .filter(col("first") <= col("last"))
        .withColumn(
            "block",
            explode(
                sequence(
                    floor_div("first", SLOTS_PER_BLOCK),
                    floor_div("last", SLOTS_PER_BLOCK),
                )
            ),
        )
    )
    # Use a fixed partition count, because the few shuffled rows expand several hundredfold afterwards.
    num_partitions = get_shuffle_partitions(series.sparkSession)
    blocks = (
        points.unionByName(series_bounds, allowMissingColumns=True)
        .repartition(num_partitions, *keys, "block")
        .groupBy(*keys, "block")
        .agg(
            sort_array(collect_list("point")).alias("points"),
            F.max("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(col("first").isNotNull())
    )
    block_start = block * SLOTS_PER_BLOCK
    window_ends = sequence(
        greatest("first", block_start),
        least("last", block_start + (SLOTS_PER_BLOCK - 1)),
    )
    return (
        blocks.withColumn(
            "values",
            _to_dense_array(
                col("points"), block_start - overlap, SLOTS_PER_BLOCK + overlap
            ),
        )
        .select(*keys, "block", "values", explode(window_ends).alias("slot"))
        .select(
            *keys,
            "slot",
            F.slice(
                "values", (slot - block_start + 1).cast("int"), lit(window_size)
            ).alias("run"),
        )
    )


def _to_dense_array(points: Column, start_slot: Column, min_size: int) -> Column:
    """Expand sorted sparse points into a zero-filled array of at least ``min_size`` values from ``start_slot``."""
    zero = lit(0).cast("long")

    def fill_gap(point: Column, index: Column) -> Column:
        gap = point["slot"] - coalesce(get(points, index - 1)["slot"] + 1, start_slot)
        return concat(array_repeat(zero, gap.cast("int")), array(point["value"]))

    return concat(flatten(transform(points, fill_gap)), array_repeat(zero, min_size))
