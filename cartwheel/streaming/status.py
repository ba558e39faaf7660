"""Track the current status of each order from the store and rider streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cartwheel.session import resolve_job_folder
from cartwheel.sources.tables import stream_table
from cartwheel.streaming.runner import stream_into_keyed_table


def get_latest_statuses(processing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the latest status event per order. Ties prefer the rider event, then the status that sorts last.

    The max aggregate is independent of arrival order, so late or duplicate events cannot revert a status.
    """

    def normalize(df: DataFrame, status_col: str, by_rider: bool) -> DataFrame:
        return df.select(
            "order_id",
            "event_time",
            lit(by_rider).alias("by_rider"),
            col(status_col).alias("status"),
        )

    events = normalize(processing, "processing_status", False).union(
        normalize(deliveries, "delivery_status", True)
    )
    latest = (
        events.dropna()
        .groupBy("order_id")
        .agg(F.max(struct("event_time", "by_rider", "status")).alias("newest"))
    )
    return latest.select(
        "order_id",
        when(col("newest.by_rider"), "delivery").otherwise("processing").alias("stage"),
        "newest.status",
        col("newest.event_time").alias("status_time"),
    )


def order_status_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Maintain a table of each order's current status from the store and rider streams."""
    feeds = (
        stream_table(spark, data_dir, name)
        for name in ("processing_events", "delivery_events")
    )
    folder = resolve_job_folder(spark, out_dir, "order_status")
    return stream_into_keyed_table(
        get_latest_statuses(*feeds), ["order_id"], folder, live
    )
