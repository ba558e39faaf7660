"""Repair and replay dead-letter messages whose only error is an invalid event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwheel.quality.rules import parse_lines, with_reasons
from cartwheel.session import resolve_job_folder, build_rate_limited_reader
from cartwheel.sources.tables import read_parquet_or_empty
from cartwheel.sources.topics import stream_topic
from cartwheel.streaming.messages import decode_messages, find_invalid_messages
from cartwheel.streaming.runner import run_stream_pipeline, start_parquet_sink


def repair_orders(dead_letters: DataFrame) -> DataFrame:
    """Recover orders with an unparseable event time by using their ingest time, and add validation ``reasons``."""
    bad_time_messages = dead_letters.filter(col("reason") == "bad_event_time")
    orders = decode_messages(
        bad_time_messages, keep=(col("arrived_at").alias("ingest_time"),)
    )
    return with_reasons(
        parse_lines(orders.withColumn("event_time", col("ingest_time")))
    ).drop("items")


def dead_letter_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Update the dead-letter table and replay orders with an invalid event time, using their ingest time instead.

    This job shares that table and its checkpoint with ``message_dead_letters``, so do not run the two concurrently.
    """
    dead_letter_dir = resolve_job_folder(spark, out_dir, "dead_letters")
    repaired_dir = resolve_job_folder(spark, out_dir, "repaired_orders")
    invalid_messages = find_invalid_messages(
        stream_topic(spark, data_dir, "order_messages")
    )
    (dead_letter_dir / "table").create()
    orders = repair_orders(
        build_rate_limited_reader(spark)
        .schema(invalid_messages.schema)
        .parquet((dead_letter_dir / "table").path)
    )
    stages = [
        lambda: start_parquet_sink(
            invalid_messages,
            dead_letter_dir / "table",
            dead_letter_dir / "progress",
            live,
        ),
        lambda: start_parquet_sink(
            orders, repaired_dir / "table", repaired_dir / "progress", live
        ),
    ]
    run_stream_pipeline(stages, live)
    output_columns = (
        "msg_offset",
        "event_id",
        "event_time",
        "order_id",
        "city",
        "zone",
        "order_amount",
        "reasons",
    )
    return read_parquet_or_empty(repaired_dir / "table", orders.schema).select(
        *output_columns
    )
