"""Store processing and rider delivery streams, chained through the delivery queue."""

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import resolve_job_folder
from cartwheel.sources.folders import Folder
from cartwheel.sources.tables import read_parquet_or_empty
from cartwheel.sources.topics import stream_topic
from cartwheel.streaming.lifecycle import (
    build_delivered_orders,
    delivery_queue,
    start_processing_stream,
)
from cartwheel.streaming.runner import run_stream_pipeline, start_parquet_sink


def run_lifecycle(
    placed_messages: DataFrame, folder: Folder, live: bool = False
) -> DataFrame:
    """Run both streams under ``folder`` and return the delivered table. Raises if either stream fails."""
    delivered = build_delivered_orders(delivery_queue(folder).read_stream())
    stages = [
        lambda: start_processing_stream(placed_messages, folder, live),
        lambda: start_parquet_sink(
            delivered, folder / "delivered", folder / "rider_progress", live
        ),
    ]
    run_stream_pipeline(stages, live)
    return read_parquet_or_empty(folder / "delivered", delivered.schema)


def order_lifecycle_chain_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Run the chained store and rider streams, turning placed-order messages into delivered orders."""
    messages = stream_topic(spark, data_dir, "order_messages")
    delivered = run_lifecycle(
        messages, resolve_job_folder(spark, out_dir, "lifecycle"), live
    )
    timestamp_columns = ("event_time", "order_processed_time", "delivered_time")
    return delivered.select(
        "msg_offset", "event_id", "order_id", "city", *timestamp_columns
    )
