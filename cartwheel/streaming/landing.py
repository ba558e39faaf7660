"""Streaming ingestion of order messages: bronze, raw and dead-letter tables, plus a console tail for monitoring."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.times import EPOCH, MINUTE, latest, add_micros
from cartwheel.session import resolve_job_folder
from cartwheel.sources.tables import read_parquet_or_empty, read_table
from cartwheel.sources.topics import stream_topic
from cartwheel.streaming.messages import (
    decode_messages,
    decode_legacy_messages,
    find_invalid_messages,
    choose_by_offset,
)
from cartwheel.streaming.runner import (
    run_stream_pipeline,
    start,
    start_parquet_sink,
    stream_into_table,
)

RESTAMP_MINUTES = range(60)
TAIL_SPAN = timedelta(minutes=120)
_ALL_ROWS = 2**31 - 1


def restamp_orders(messages: DataFrame) -> DataFrame:
    """Decode orders and replace each event time with a timestamp within the hour after arrival.

    This spreads a burst of replayed or backdated messages across upcoming windows.
    """
    new_event_time = add_micros(
        "arrived_at", choose_by_offset(RESTAMP_MINUTES, "restamp") * MINUTE
    )
    return (
        decode_messages(messages, keep=("arrived_at",))
        .withColumn("event_time", new_event_time)
        .drop("arrived_at")
    )


def decode_raw_orders(messages: DataFrame) -> DataFrame:
    """Decode orders with the legacy schema, preserving the event time and adding the ingestion time."""
    return decode_legacy_messages(messages).withColumn(
        "ingest_time", current_timestamp()
    )


def decode_orders_with_ingest_time(messages: DataFrame) -> DataFrame:
    """Decode orders, preserving the event time and adding the ingestion time."""
    return decode_messages(messages).withColumn("ingest_time", current_timestamp())


def start_console_sink(
    df: DataFrame, live: bool = True, max_rows: int | None = None
) -> StreamingQuery:
    """Print every row, or the first ``max_rows`` of each micro-batch, to the console without truncating values."""
    writer = df.writeStream.format("console").options(
        truncate=False, numRows=max_rows or _ALL_ROWS
    )
    return start(writer, resolve_job_folder(df.sparkSession, None, "console"), live)


def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Decode placed-order messages into the bronze table, reassigning event times but applying no cleansing."""
    orders = restamp_orders(stream_topic(spark, data_dir, "order_messages"))
    return stream_into_table(orders, resolve_job_folder(spark, out_dir, "bronze"), live)


def raw_orders_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: bool = False,
    since: datetime | None = None,
) -> DataFrame:
    """Ingest order messages into a raw table with the legacy schema, adding the ingestion time."""
    orders = decode_raw_orders(stream_topic(spark, data_dir, "order_messages", since))
    return stream_into_table(orders, resolve_job_folder(spark, out_dir, "raw"), live)


def message_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Write raw messages that fail decoding or lack a valid event time to a dead-letter table for repair and replay."""
    invalid_messages = find_invalid_messages(
        stream_topic(spark, data_dir, "order_messages")
    )
    return stream_into_table(
        invalid_messages, resolve_job_folder(spark, out_dir, "dead_letters"), live
    )


def console_order_tail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live: bool = False,
    since: datetime | None = None,
    echo: bool = False,
) -> DataFrame:
    """Tail the order topic, skipping its history, and write the decoded messages to a table.

    With ``echo``, messages are also printed as they arrive. ``since`` defaults to two hours before the latest arrival
    in the data folder; earlier messages are never decoded.
    """
    since = (
        since
        or (
            latest(read_table(spark, data_dir, "order_messages"), "arrived_at") or EPOCH
        )
        - TAIL_SPAN
    )
    orders = decode_orders_with_ingest_time(
        stream_topic(spark, data_dir, "order_messages", since)
    )
    folder = resolve_job_folder(spark, out_dir, "tail")
    stages = [
        lambda: start_parquet_sink(orders, folder / "table", folder / "progress", live)
    ]
    if echo:
        stages.append(lambda: start_console_sink(orders, live))
    run_stream_pipeline(stages, live)
    return read_parquet_or_empty(folder / "table", orders.schema)
