"""Deduplicate redelivered events and detect order id collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by, struct

from cartwheel.functions.columns import nulls_last
from cartwheel.session import resolve_job_folder
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import read_table

# Deduplication keeps the first row per event, sorted by these columns in ascending order.
ARRIVAL_SORT_COLUMNS = (
    "ingest_time",
    "event_time",
    "order_id",
    "order_amount",
    "payment_method",
)


def first_arrivals(orders: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping all columns of the first arrival and adding the number of ``copies``.

    Partial aggregation reduces duplicates before the shuffle, so a heavily redelivered event does not cause skew.
    Rows with a null event id cannot be deduplicated; they are all kept and bypass the shuffle.
    """
    has_id = col("event_id").isNotNull()
    value_columns = [name for name in orders.columns if name != "event_id"]
    deduplicated = (
        orders.filter(has_id)
        .groupBy("event_id")
        .agg(
            min_by(struct(*value_columns), nulls_last(*ARRIVAL_SORT_COLUMNS)).alias(
                "first"
            ),
            count("*").alias("copies"),
        )
        .select("event_id", "first.*", "copies")
    )
    return deduplicated.unionByName(
        orders.filter(~has_id).withColumn("copies", lit(1).cast("long"))
    )


def shared_order_ids(orders: DataFrame) -> DataFrame:
    """Return order ids shared by two or more distinct events."""
    return (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count_distinct("event_id").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .filter(col("event_count") > 1)
    )


def order_events_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the deduplicated order history, keeping the first arrival of each event."""
    orders = read_table(spark, data_dir, "accepted_orders")
    stored = overwrite_table(
        first_arrivals(orders), resolve_job_folder(spark, out_dir, "distinct_orders")
    )
    return stored.select("event_id", *ARRIVAL_SORT_COLUMNS, "copies")


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids shared by distinct events, which would cause false matches in joins on order id."""
    return shared_order_ids(read_table(spark, data_dir, "accepted_orders"))
