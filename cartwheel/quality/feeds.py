"""Feed audits: schema drift, ingestion lag, and late data that a watermark would drop."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cartwheel.functions import strict_json
from cartwheel.functions.columns import total
from cartwheel.functions.times import DAY, MINUTE, SECOND, micros_between, utc_date
from cartwheel.operators.joins import NUM_SALT_BUCKETS
from cartwheel.operators.percentiles import compute_distribution
from cartwheel.operators.running import max_before
from cartwheel.schemas import ORDER_FIELDS
from cartwheel.sources.tables import read_table

LATENESS_THRESHOLD = 10 * MINUTE
AUDITED_DELAY_MINUTES = (10, 60, 120, 1440)
WATERMARK_BUCKET_WIDTH = 10 * SECOND


def _union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str, *columns: str
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias(label_column), *columns)
            for name, df in dfs.items()
        ),
    )


def profile_message_fields(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the top-level message fields and JSON types per topic, flagging fields declared in the order schema."""
    return (
        _union_with_label(topics, "topic", "arrived_at", "value")
        .select("topic", "arrived_at", inline(strict_json.field_types(col("value"))))
        .groupBy("topic", "field", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*ORDER_FIELDS))
    )


def compute_ingestion_lags(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute median and max lag and untimed, early and late counts per feed, source system and ingestion date."""
    lags = _union_with_label(
        feeds, "feed", "source_system", "event_time", "ingestion_time"
    ).withColumns(
        {
            "day": utc_date("ingestion_time"),
            "value": micros_between("event_time", "ingestion_time"),
        }
    )
    keys = ["feed", "source_system", "day"]
    lag = col("value")
    count_conditions = {
        "untimed": lag.isNull(),
        "early": lag < 0,
        "late": lag > LATENESS_THRESHOLD,
    }
    return compute_distribution(lags, keys, [50], SECOND, count_conditions).select(
        *keys,
        col("rows").alias("event_count"),
        *count_conditions,
        (col("p50") / SECOND).alias("median_lag"),
        (col("greatest") / SECOND).alias("max_lag"),
    )


def count_late_orders(
    orders: DataFrame, delay_minutes: Sequence[int] = AUDITED_DELAY_MINUTES
) -> DataFrame:
    """Count late orders per ingestion date and watermark delay.

    An order is late if its event time trails the maximum event time of earlier arrivals by more than the delay.
    This running maximum over ingestion timestamps is computed hierarchically: within ten-second buckets, then across
    the buckets of each day, then across days.
    """
    arrivals = orders.filter(col("event_time").isNotNull()).select(
        unix_micros("ingest_time").alias("position"),
        unix_micros("event_time").alias("value"),
    )
    # Bulk-loaded orders share a timestamp, so salt the join against skew, using only the salts each timestamp needs.
    salt = pmod(F.hash("value"), lit(NUM_SALT_BUCKETS))
    salts = sequence(F.min(salt), F.max(salt)).alias("salts")
    max_event_times = max_before(
        arrivals, [WATERMARK_BUCKET_WIDTH, DAY // WATERMARK_BUCKET_WIDTH], salts
    )
    lateness = col("before") - col("value")
    counts_per_delay = [
        struct(
            lit(minutes).alias("delay_minutes"),
            F.sum("count").alias("total_rows"),
            total(when(lateness > minutes * MINUTE, col("count"))).alias("late_rows"),
        )
        for minutes in delay_minutes
    ]
    return (
        arrivals.groupBy("position", "value")
        .count()
        .withColumn("salt", salt)
        .join(
            max_event_times.select(
                "position", explode("salts").alias("salt"), "before"
            ),
            ["position", "salt"],
        )
        .groupBy(utc_date(timestamp_micros("position")).alias("day"))
        .agg(array(*counts_per_delay).alias("delays"))
        .select("day", inline("delays"))
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in each topic against the declared order schema."""
    topics = ("order_messages", "processed_messages")
    return profile_message_fields(
        {name: read_table(spark, data_dir, name) for name in topics}
    )


def event_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ingestion lag of the POS, store and rider feeds per source system and day."""
    feeds = ("store_orders", "processing_events", "delivery_events")
    return compute_ingestion_lags(
        {name: read_table(spark, data_dir, name) for name in feeds}
    )


def late_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many orders a stream would drop as late under each watermark delay."""
    return count_late_orders(read_table(spark, data_dir, "accepted_orders"))
