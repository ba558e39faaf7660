"""Point-in-time customer and zone features for model training, using only data ingested strictly before each order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from cartwheel.functions.columns import floor_div, total
from cartwheel.functions.times import HOUR, MINUTE, SECOND
from cartwheel.operators.joins import hot_key_join, is_hot_key, split_by_key_skew
from cartwheel.session import resolve_job_folder, materialize, get_shuffle_partitions
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import read_table

ZONE_LOOKBACK = 30 * MINUTE
# A zone's orders are grouped into time blocks of this width, each also including the preceding 30 minutes of orders.
ZONE_BLOCK_WIDTH = 4 * ZONE_LOOKBACK
# Hot key thresholds: total orders per customer, and orders per 30 minutes per block. Hot keys are spread across tasks.
BUSY_CUSTOMER_ORDERS = 1_000
BUSY_ZONE_ORDERS = 10_000

_PASSTHROUGH_COLUMNS = (
    "event_id",
    "order_id",
    "user_id",
    "city",
    "zone",
    "ingest_time",
)
_BLOCK_KEYS = ("city", "zone", "block")


def order_features(orders: DataFrame) -> DataFrame:
    """Compute one row of point-in-time features per order.

    Orders with the same ingest time are excluded from each other's history, and an order without one has no history.
    Customer features are null without a user id, and zone features are null without a city or a zone.

    Full order rows are shuffled once, to the partition (``task``) that counts their zone block. Customer features are
    computed on a narrow projection and shuffled to that partition. No task holds the full history of a guest account
    or a hot zone.
    """
    items = array_distinct(array_compact("items_parsed.item_id"))
    derived_columns = {
        "row": monotonically_increasing_id(),
        "time": unix_micros("ingest_time"),
        "items": items,
    }
    # Materialize so that all downstream branches see the same row ids.
    rows = materialize(
        orders.withColumns(derived_columns).select(
            *_PASSTHROUGH_COLUMNS, "order_amount", *derived_columns
        )
    )
    # Each task sorts its orders twice, by time and by row id, so use partitions of half the usual size.
    num_partitions = 2 * get_shuffle_partitions(orders.sparkSession)
    rows, arrivals = _assign_partitions(rows, num_partitions)
    regular, hot = split_by_key_skew(
        rows.dropna(subset=["user_id", "time"]), ["user_id"], BUSY_CUSTOMER_ORDERS
    )
    by_customer = _compute_regular_customer_features(
        regular, num_partitions
    ).unionByName(_compute_hot_customer_features(hot))
    by_hot_zone = _compute_hot_zone_features(
        arrivals.filter("busy_block").dropna(subset=_BLOCK_KEYS)
    )
    # All inputs are co-partitioned by task, so the joins need no extra shuffle.
    joined = (
        _compute_zone_features(arrivals, num_partitions)
        .join(
            by_customer.filter(col("user_orders") > 0).repartitionById(
                num_partitions, "task"
            ),
            ["task", "row"],
            "left",
        )
        .join(
            by_hot_zone.repartitionById(num_partitions, "task"), ["task", "row"], "left"
        )
    )
    has_user = col("user_id").isNotNull()
    has_zone = col("city").isNotNull() & col("zone").isNotNull()
    return joined.select(
        *_PASSTHROUGH_COLUMNS,
        *[
            when(has_user, zeroifnull(name)).alias(name)
            for name in ("user_orders", "user_amount")
        ],
        (col("idle") / SECOND).alias("idle_seconds"),
        when(has_user, zeroifnull("reorders")).cast("int").alias("reordered_items"),
        when(has_zone, coalesce("busy_zone_orders", "zone_orders")).alias(
            "zone_orders_30min"
        ),
    )


def _assign_partitions(
    orders: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the orders and the arrivals to count per block, both with ``block``, ``busy_block`` and ``task`` added.

    Arrivals are the orders plus overlap rows: each block's last 30 minutes, copied to the next with a null ``row``.
    """
    block = floor_div("time", ZONE_BLOCK_WIDTH)
    overlap_block = floor_div(col("time") + ZONE_LOOKBACK, ZONE_BLOCK_WIDTH)
    overlap = orders.filter(overlap_block > block).select(
        "city", "zone", "ingest_time", "time", overlap_block.alias("block")
    )
    orders = orders.withColumn("block", block)
    arrivals = orders.unionByName(overlap, allowMissingColumns=True)
    is_hot = is_hot_key(
        arrivals,
        _BLOCK_KEYS,
        BUSY_ZONE_ORDERS * (ZONE_BLOCK_WIDTH // ZONE_LOOKBACK + 1),
    )
    partition_hash = when(is_hot, xxhash64("row")).otherwise(xxhash64(*_BLOCK_KEYS))
    derived_columns = {
        "busy_block": is_hot,
        "task": pmod(partition_hash, lit(num_partitions)).cast("int"),
    }
    return orders.withColumns(derived_columns), arrivals.withColumns(derived_columns)


def _compute_regular_customer_features(
    orders: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute per-order features for customers whose orders fit in one task, using a single shuffle by customer."""
    first_order_time = F.min("time").over(Window.partitionBy("user_id", "item_id"))
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # Orders are exploded into lines after the shuffle, so AQE must not coalesce the small partitions.
    return (
        orders.repartition(num_partitions, "user_id")
        .select(
            "task",
            "row",
            "user_id",
            "time",
            "order_amount",
            explode_outer("items").alias("item_id"),
        )
        .withColumn(
            "again", col("item_id").isNotNull() & (first_order_time < col("time"))
        )
        .groupBy("task", "row", "user_id", "time", "order_amount")
        .agg(count_if("again").alias("reorders"))
        .select(
            "task",
            "row",
            F.count("*").over(history_window).alias("user_orders"),
            F.sum("order_amount").over(history_window).alias("user_amount"),
            (col("time") - F.max("time").over(history_window)).alias("idle"),
            "reorders",
        )
    )


def _compute_hot_customer_features(orders: DataFrame) -> DataFrame:
    """Compute per-order features for customers with any number of orders by partitioning their history by hour."""
    history = hot_key_join(
        orders,
        materialize(_compute_customer_history(orders)),
        ["user_id", "time"],
        matches="orders",
    )
    idle = (col("time") - col("previous")).alias("idle")
    totals = history.select("task", "row", "user_orders", "user_amount", idle)
    return totals.join(_with_reorders(orders), "row", "left")


def _compute_customer_history(orders: DataFrame) -> DataFrame:
    """Aggregate prior orders per customer and timestamp, adding within-hour running totals to earlier hours' totals."""
    by_timestamp = orders.groupBy(
        "user_id", floor_div("time", HOUR).alias("hour"), "time"
    ).agg(F.count("*").alias("orders"), total("order_amount").alias("amount"))
    aggs = {"orders": F.sum("orders"), "amount": F.sum("amount"), "time": F.max("time")}
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_hours = preceding.partitionBy("user_id").orderBy("hour")
    prior_hour_totals = (
        by_timestamp.groupBy("user_id", "hour")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .select(
            "user_id",
            "hour",
            *[
                agg.over(preceding_hours).alias(f"past_{name}")
                for name, agg in aggs.items()
            ],
        )
    )
    within_hour = {
        name: agg.over(preceding.partitionBy("user_id", "hour").orderBy("time"))
        for name, agg in aggs.items()
    }
    return by_timestamp.join(prior_hour_totals, ["user_id", "hour"]).select(
        "user_id",
        "time",
        "orders",
        (zeroifnull(within_hour["orders"]) + zeroifnull("past_orders")).alias(
            "user_orders"
        ),
        (zeroifnull(within_hour["amount"]) + zeroifnull("past_amount")).alias(
            "user_amount"
        ),
        coalesce(within_hour["time"], "past_time").alias("previous"),
    )


def _with_reorders(orders: DataFrame) -> DataFrame:
    """For each order with items, count the items that the customer has ordered before."""
    lines = orders.select("row", "user_id", "time", explode("items").alias("item_id"))
    first_orders = lines.groupBy("user_id", "item_id").agg(
        F.min("time").alias("first"), F.count("*").alias("lines")
    )
    joined = hot_key_join(
        lines, materialize(first_orders), ["user_id", "item_id"], matches="lines"
    )
    return joined.groupBy("row").agg(
        count_if(col("first") < col("time")).alias("reorders")
    )


def _compute_zone_features(arrivals: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition full order rows by ``task`` and add ``zone_orders``. The count is incomplete for hot blocks."""
    time = unix_micros("ingest_time")
    is_overlap = col("row").isNull()
    # Time and block can be derived from the other columns, so recompute them instead of shuffling them.
    return (
        arrivals.filter(~(is_overlap & col("busy_block")))
        .select("task", "row", *_PASSTHROUGH_COLUMNS)
        .repartitionById(num_partitions, "task")
        .withColumns(
            {
                "time": time,
                "block": floor_div(time, ZONE_BLOCK_WIDTH) + is_overlap.cast("int"),
            }
        )
        .withColumn("zone_orders", _sum_over_lookback(lit(1), "task", *_BLOCK_KEYS))
        .filter(~is_overlap)
        .select("task", "row", *_PASSTHROUGH_COLUMNS, "zone_orders")
    )


def _compute_hot_zone_features(arrivals: DataFrame) -> DataFrame:
    """Compute ``busy_zone_orders`` for orders in hot blocks by aggregating per timestamp and joining back."""
    group_keys = [*_BLOCK_KEYS, "time"]
    history = materialize(_compute_zone_history(arrivals.groupBy(group_keys).count()))
    joined = hot_key_join(
        arrivals.dropna(subset=["row"]),
        history,
        ["city", "zone", "time"],
        matches="count",
    )
    return joined.select("task", "row", "busy_zone_orders")


def _compute_zone_history(timestamp_counts: DataFrame) -> DataFrame:
    """Count the orders in the 30 minutes before each timestamp in a block, omitting overlap rows from the output.

    Each ``count`` is replicated into the next 30-minute period so that the window can be partitioned by period.
    """
    base_period = floor_div("time", ZONE_LOOKBACK)
    return (
        timestamp_counts.withColumn(
            "period", explode(array(base_period, base_period + 1))
        )
        .filter(floor_div("period", ZONE_BLOCK_WIDTH // ZONE_LOOKBACK) == col("block"))
        .withColumn(
            "busy_zone_orders",
            _sum_over_lookback(col("count"), "city", "zone", "period"),
        )
        .filter(col("period") == base_period)
        .drop("block", "period")
    )


def _sum_over_lookback(count: Column, *keys: str) -> Column:
    """Sum ``count`` over rows with the same keys and a strictly earlier ``time``, at most ``ZONE_LOOKBACK`` earlier."""
    window = Window.partitionBy(*keys).orderBy("time")
    before_lookback = window.rangeBetween(Window.unboundedPreceding, -ZONE_LOOKBACK - 1)
    before_current = window.rangeBetween(Window.unboundedPreceding, -1)
    # Two running sums take one pass, whereas a sliding frame is recomputed for every row.
    return zeroifnull(F.sum(count).over(before_current)) - zeroifnull(
        F.sum(count).over(before_lookback)
    )


def order_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every order with its point-in-time customer and zone features, for model training."""
    features = order_features(read_table(spark, data_dir, "accepted_orders"))
    return overwrite_table(
        features, resolve_job_folder(spark, out_dir, "order_features")
    )
