"""Order processing and delivery streams, connected by the delivery queue.

These streams add the expected packing and delivery times to each order. Actual times are reported later, in the
store and rider feeds.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.times import SECOND, add_micros
from cartwheel.schemas import KEYED_TOPIC_SCHEMA, PROCESSED_MESSAGE_SCHEMA
from cartwheel.session import resolve_job_folder
from cartwheel.sources.batch_tables import BatchTable
from cartwheel.sources.folders import Folder
from cartwheel.sources.topics import stream_topic
from cartwheel.streaming.messages import (
    decode_messages,
    decode_legacy_messages,
    encode_messages,
    choose_by_offset,
)
from cartwheel.streaming.runner import start_foreach_batch, stream_into_table

PROCESSING_SECONDS = range(60, 120)
DELIVERY_SECONDS = range(600, 900)


def build_processed_orders(placed_messages: DataFrame) -> DataFrame:
    """Decode placed orders and add a processing time one to two minutes after the event time."""
    delay = choose_by_offset(PROCESSING_SECONDS, "processing") * SECOND
    return decode_messages(placed_messages).withColumn(
        "order_processed_time", add_micros("event_time", delay)
    )


def build_delivered_orders(processed_messages: DataFrame) -> DataFrame:
    """Decode processed orders and add an ingest time and a delivery time 10 to 15 minutes after processing."""
    delay = choose_by_offset(DELIVERY_SECONDS, "delivery") * SECOND
    return decode_legacy_messages(
        processed_messages, PROCESSED_MESSAGE_SCHEMA
    ).withColumns(
        {
            "delivery_ingest_time": current_timestamp(),
            "delivered_time": add_micros("order_processed_time", delay),
        }
    )


def delivery_queue(folder: Folder) -> BatchTable:
    return BatchTable(folder / "delivery_queue", KEYED_TOPIC_SCHEMA)


def start_processing_stream(
    placed_messages: DataFrame, folder: Folder, live: bool = False
) -> StreamingQuery:
    """Append each micro-batch to the processed table, then to the delivery queue.

    The queue is written from the persisted batch, so both have the same processing time even if the job restarts
    between the two writes.
    """
    orders = build_processed_orders(placed_messages)
    table = BatchTable(folder / "processed", orders.schema)
    queue = delivery_queue(folder)

    def write_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, batch_id)
        queue.append(encode_messages(table.read_batch(batch_id)), batch_id)

    return start_foreach_batch(
        orders, write_and_publish, folder / "store_progress", live
    )


def processed_orders_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: bool = False,
    since: datetime | None = None,
) -> DataFrame:
    """Decode the stream of placed orders, add a processing time and append them to the processed table."""
    orders = build_processed_orders(
        stream_topic(spark, data_dir, "order_messages", since)
    )
    return stream_into_table(
        orders, resolve_job_folder(spark, out_dir, "processed"), live
    )


def delivered_orders_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: bool = False,
    since: datetime | None = None,
) -> DataFrame:
    """Decode the stream of processed orders, add a delivery time and append them to the delivered table."""
    orders = build_delivered_orders(
        stream_topic(spark, data_dir, "processed_messages", since)
    )
    return stream_into_table(
        orders, resolve_job_folder(spark, out_dir, "delivered"), live
    )


def delivery_queue_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Publish each processed order to the delivery queue as a JSON message keyed by order id.

    Returns the queued messages, with a few fields decoded as a consumer would see them.
    """
    folder = resolve_job_folder(spark, out_dir, "store")
    start_processing_stream(
        stream_topic(spark, data_dir, "order_messages"), folder, live
    ).awaitTermination()
    preview_schema = "event_id string, event_time string, city string, order_amount int"
    published = decode_messages(
        delivery_queue(folder).read(), preview_schema, keep=("msg_key", "value")
    )
    return published.select(
        "msg_offset",
        "msg_key",
        "value",
        "event_id",
        "event_time",
        "city",
        "order_amount",
    )
