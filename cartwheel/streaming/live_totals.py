"""Streaming aggregations over accepted orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, window, zeroifnull

from cartwheel.functions.columns import total
from cartwheel.functions.times import (
    MINUTE,
    hour_start,
    add_micros,
    slot_index,
    slot_start,
)
from cartwheel.operators.joins import lookup_join
from cartwheel.operators.series import drop_null_time_or_keys
from cartwheel.reports.recent_orders import LOOKBACK_SLOTS
from cartwheel.schemas import ORDER_SERIES_SCHEMA
from cartwheel.session import resolve_job_folder
from cartwheel.sources.batch_tables import KeyedTable
from cartwheel.sources.folders import Folder
from cartwheel.sources.tables import (
    explode_order_lines,
    read_parquet_or_empty,
    read_table,
    stream_table,
)
from cartwheel.streaming.runner import (
    run_stream_pipeline,
    start_parquet_sink,
    start_foreach_batch,
    stream_into_keyed_table,
)

WATERMARK_DELAY_MINUTES = 10
CITY_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, city string, total_orders bigint"
)


def aggregate_closed_windows(
    orders: DataFrame, delay: str = f"{WATERMARK_DELAY_MINUTES} minutes"
) -> DataFrame:
    """Count orders per five-minute window, emitting each window once, when the watermark passes its end."""
    return (
        drop_null_time_or_keys(orders)
        .select("event_time")
        .withWatermark("event_time", delay)
        .groupBy(window("event_time", "5 minutes"))
        .agg(count("*").alias("order_count"))
        .select(col("window.start").alias("time"), "order_count")
    )


def count_orders_per_city_slot(orders: DataFrame) -> DataFrame:
    """Count orders with a non-null id per city and five-minute slot."""
    by_slot = drop_null_time_or_keys(orders).groupBy(
        "city", slot_index("event_time").alias("slot")
    )
    return by_slot.agg(count("order_id").alias("total_orders"))


def compute_sliding_city_totals(slot_counts: DataFrame) -> DataFrame:
    """Sum two-hour sliding windows, exploding each slot count (rather than each order) into its 24 windows."""
    start = slot_start("first")
    end = slot_start(col("first") + LOOKBACK_SLOTS)
    return (
        slot_counts.withColumn(
            "first", explode(sequence(col("slot") - (LOOKBACK_SLOTS - 1), "slot"))
        )
        .groupBy(start.alias("window_start"), end.alias("window_end"), "city")
        .agg(F.sum("total_orders").alias("total_orders"))
    )


def aggregate_hourly_category_sales(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate lines, units and revenue per hour and category. The state is small enough to need no watermark."""
    lines = explode_order_lines(
        drop_null_time_or_keys(orders), hour_start("event_time").alias("hour")
    )
    return (
        lookup_join(lines, catalog, ["item_id"])
        .groupBy("hour", "category")
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("line_total").alias("revenue"),
        )
    )


def count_dropped_late_orders(folder: Folder) -> DataFrame:
    """Count the late orders dropped from each closed window of ``order_series_stream``."""
    emitted_counts = read_parquet_or_empty(folder / "table", ORDER_SERIES_SCHEMA)
    total_counts = KeyedTable(
        folder / "seen" / "table",
        "slot bigint, value bigint, newest timestamp",
        ["slot"],
    ).read()
    watermark = add_micros(
        total_counts.select(F.max("newest")).scalar(), -WATERMARK_DELAY_MINUTES * MINUTE
    )
    return (
        total_counts.filter(slot_start(col("slot") + 1) <= watermark)
        .withColumn("time", slot_start("slot"))
        .join(emitted_counts, "time", "left")
        .select("time", (col("value") - zeroifnull("order_count")).alias("late_orders"))
        .filter(col("late_orders") > 0)
    )


def order_series_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Stream five-minute order counts, emitting each window when the ten-minute watermark closes it.

    Emitted windows are final. A second stream counts all orders, however late, for ``count_dropped_late_orders``.
    """
    folder = resolve_job_folder(spark, out_dir, "live_series")
    orders = stream_table(spark, data_dir, "accepted_orders", whole_backlog=True)
    by_slot = drop_null_time_or_keys(orders).groupBy(
        slot_index("event_time").alias("slot")
    )
    total_counts = by_slot.agg(
        count("*").alias("value"), F.max("event_time").alias("newest")
    )
    totals_table = KeyedTable(folder / "seen" / "table", total_counts.schema, ["slot"])
    stages = [
        lambda: start_parquet_sink(
            aggregate_closed_windows(orders),
            folder / "table",
            folder / "progress",
            live,
        ),
        lambda: start_foreach_batch(
            total_counts, totals_table.upsert, folder / "seen" / "progress", live
        ),
    ]
    run_stream_pipeline(stages, live)
    return read_parquet_or_empty(folder / "table", ORDER_SERIES_SCHEMA)


def recent_city_orders_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Maintain order counts per city over a 120-minute window that slides every five minutes.

    The stream aggregates per slot. Each micro-batch then upserts the affected windows, so they are ready to read.
    """
    slot_counts = count_orders_per_city_slot(
        stream_table(spark, data_dir, "accepted_orders")
    )
    folder = resolve_job_folder(spark, out_dir, "live_city_orders")
    slot_table = KeyedTable(folder / "slots", slot_counts.schema, ["city", "slot"])
    window_table = KeyedTable(
        folder / "table", CITY_WINDOW_SCHEMA, ["window_start", "city"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot_table.upsert(batch_df, batch_id)
        changed_slots = slot_table.read_batch(batch_id)
        updates = compute_sliding_city_totals(changed_slots)
        if batch_id > 0:
            first, last = (
                slot or 0
                for slot in changed_slots.agg(F.min("slot"), F.max("slot")).first()
            )
            nearby_slots = slot_table.read().filter(
                col("slot").between(first - LOOKBACK_SLOTS, last + LOOKBACK_SLOTS)
            )
            updates = compute_sliding_city_totals(nearby_slots).join(
                updates, "window_start", "left_semi"
            )
        window_table.upsert(updates, batch_id)

    start_foreach_batch(
        slot_counts, upsert_batch, folder / "progress", live
    ).awaitTermination()
    return window_table.read()


def category_sales_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Maintain a gold table of hourly sales per category from the order stream."""
    orders = stream_table(spark, data_dir, "accepted_orders")
    catalog = read_table(spark, data_dir, "item_catalog")
    folder = resolve_job_folder(spark, out_dir, "live_category_sales")
    return stream_into_keyed_table(
        aggregate_hourly_category_sales(orders, catalog),
        ["hour", "category"],
        folder,
        live,
    )
