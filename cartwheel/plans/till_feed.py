"""Publish point-of-sale (POS) orders to the order topic, so they pass through the same layers as app orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from cartwheel.quality.conform import conform_pos_orders
from cartwheel.quality.rules import parse_lines
from cartwheel.schemas import KEYED_TOPIC_SCHEMA
from cartwheel.session import resolve_job_folder
from cartwheel.sources.batch_tables import BatchTable
from cartwheel.sources.folders import Folder
from cartwheel.sources.tables import stream_table, table_folder
from cartwheel.streaming.messages import decode_messages, encode_messages
from cartwheel.streaming.runner import start_foreach_batch


class OrderPublisher:
    """Writes each streamed order exactly once to the order topic in the data folder ``folder``, keyed by order id."""

    def __init__(self, folder: Folder):
        self.topic = BatchTable(
            table_folder(folder, "order_messages"), KEYED_TOPIC_SCHEMA
        )
        self._progress = folder / "progress"

    def start(self, orders: DataFrame, live: bool = False) -> StreamingQuery:
        payloads = orders.withColumnRenamed("items_parsed", "items").drop("ingest_time")
        return start_foreach_batch(payloads, self._send, self._progress, live)

    def _send(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. Offsets are assigned per task: unique and increasing across batches, but with gaps."""
        offset = self._first_offset(batch_id) + monotonically_increasing_id()
        self.topic.append(
            encode_messages(batch.withColumn("msg_offset", offset)), batch_id
        )

    def _first_offset(self, batch_id: int) -> int:
        for previous_batch_id in reversed(range(batch_id)):
            max_offset = (
                self.topic.read_batch(previous_batch_id)
                .agg(F.max("msg_offset"))
                .first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0


def till_orders_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Publish POS orders as placed-order messages, using the store id as the zone.

    Returns the topic's orders as a consumer decodes them.
    """
    orders = conform_pos_orders(
        stream_table(spark, data_dir, "store_orders")
    ).withColumnRenamed("store_id", "zone")
    publisher = OrderPublisher(resolve_job_folder(spark, out_dir, "till_topic"))
    publisher.start(orders, live).awaitTermination()
    return parse_lines(decode_messages(publisher.topic.read(), keep=("msg_key",))).drop(
        "msg_offset", "items"
    )
