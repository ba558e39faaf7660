"""Interval joins that combine the placed, packed and delivered streams into completed orders."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from cartwheel.fulfilment.events import FEEDS, is_delivered, is_packed
from cartwheel.functions.columns import floor_div
from cartwheel.functions.times import MINUTE
from cartwheel.operators.joins import lookup_join, many_to_many_join
from cartwheel.session import cached, resolve_job_folder
from cartwheel.sources.batch_tables import BatchTable
from cartwheel.sources.folders import Folder
from cartwheel.sources.tables import stream_table
from cartwheel.streaming.event_log import (
    EventLog,
    union_feeds,
    get_covering_time_ranges,
    flag_interval_matches,
)
from cartwheel.streaming.runner import start_foreach_batch

MAX_PACKING_DELAY = 30 * MINUTE
MAX_DELIVERY_DELAY = 60 * MINUTE
# Order IDs with at most this many events in a batch's time ranges produce few enough combinations for a plain join.
HOT_KEY_THRESHOLD = 30

CHAIN_SCHEMA = "order_id string, placed_time timestamp, processed_time timestamp, delivered_time timestamp"

_PLACED, _PACKED, _DELIVERED = range(3)


class _IntervalJoinSpec(NamedTuple):
    """A join to ``feed`` events from ``earliest`` to ``latest`` after packing. ``name`` is their output time column."""

    name: str
    feed: int
    earliest: int
    latest: int

    def among(self, events: DataFrame) -> DataFrame:
        return _filter_by_feed(events, self.feed).withColumnsRenamed(
            {"time": self.name, "is_new": "brings"}
        )

    def in_range(self, pairs: DataFrame) -> DataFrame:
        matches = pairs.filter(
            (col(self.name) - col("time")).between(self.earliest, self.latest)
        )
        return matches.withColumn("is_new", col("is_new") | col("brings")).drop(
            "brings"
        )


_INTERVAL_JOIN_SPECS = (
    _IntervalJoinSpec("placed_time", _PLACED, -MAX_PACKING_DELAY, 0),
    _IntervalJoinSpec("delivered_time", _DELIVERED, 0, MAX_DELIVERY_DELAY),
)


class CompletedOrders:
    """Appends each distinct event chain where an order is placed, packed within 30 minutes and delivered within 60 more.

    The three events may arrive out of order and arbitrarily late. Each micro-batch is appended to the event log and
    joined with logged events from the surrounding hours. A chain is written by the batch in which its last event arrives.
    """

    def __init__(self, folder: Folder):
        self.chains = BatchTable(folder / "table", CHAIN_SCHEMA)
        self.log = EventLog(folder / "events")
        self._progress = folder / "progress"

    def start(
        self,
        orders: DataFrame,
        processing: DataFrame,
        deliveries: DataFrame,
        live: bool = False,
    ) -> StreamingQuery:
        events = union_feeds(
            orders, processing.filter(is_packed()), deliveries.filter(is_delivered())
        )
        return start_foreach_batch(events, self._match, self._progress, live)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(batch_df, batch_id)
        candidates = self.log.during(
            get_covering_time_ranges(
                self.log.since_batch(batch_id), MAX_PACKING_DELAY + MAX_DELIVERY_DELAY
            )
        )
        events = candidates.select(
            "order_id", "feed", "time", (col("batch") == batch_id).alias("is_new")
        )
        hot_keys = (
            events.groupBy("order_id").count().filter(col("count") > HOT_KEY_THRESHOLD)
        )
        with cached(events), cached(hot_keys):
            if not hot_keys.count():
                self._store(_join_by_order_id(events), batch_id)
                return
            flagged_events = lookup_join(
                events, hot_keys, ["order_id"], "left", matches="count"
            )
            regular_events, hot_events = (
                flagged_events.filter(predicate).drop("count")
                for predicate in ("count is null", "count is not null")
            )
            packed_events = _find_matched_packings(hot_events)
            with cached(packed_events):
                self._store(
                    _join_by_order_id(regular_events).unionByName(
                        _join_by_time_bucket(packed_events, hot_events)
                    ),
                    batch_id,
                )

    def _store(self, chains: DataFrame, batch_id: int) -> None:
        column_mapping = {
            "placed_time": "placed_time",
            "processed_time": "time",
            "delivered_time": "delivered_time",
        }
        timestamp_cols = [
            timestamp_micros(source).alias(target)
            for target, source in column_mapping.items()
        ]
        self.chains.append(
            chains.filter("is_new").select("order_id", *timestamp_cols), batch_id
        )


def _filter_by_feed(events: DataFrame, feed: int) -> DataFrame:
    return events.filter(col("feed") == feed).drop("feed")


def _join_by_order_id(events: DataFrame) -> DataFrame:
    """Build chains for non-skewed order IDs. Both joins share a partitioning, so each event is shuffled once."""
    chains = _filter_by_feed(events, _PACKED)
    for spec in _INTERVAL_JOIN_SPECS:
        chains = spec.in_range(chains.join(spec.among(events), "order_id"))
    return chains


def _find_matched_packings(events: DataFrame) -> DataFrame:
    """Return packed events matched in both intervals. No pairs are generated, so unmatched hot keys stay cheap."""
    packed_events = _filter_by_feed(events, _PACKED)
    for _, feed, min_offset, max_offset in _INTERVAL_JOIN_SPECS:
        packed_events = flag_interval_matches(
            packed_events, _filter_by_feed(events, feed), min_offset, max_offset
        ).filter("has_partner")
    return packed_events.drop("has_partner")


def _join_by_time_bucket(packed_events: DataFrame, events: DataFrame) -> DataFrame:
    """Build chains for hot order IDs, reducing skew by joining on time buckets and salting within each bucket."""
    chains, time = packed_events, col("time")
    for spec in _INTERVAL_JOIN_SPECS:
        bucket_width = spec.latest - spec.earliest
        buckets = sequence(
            floor_div(time + spec.earliest, bucket_width),
            floor_div(time + spec.latest, bucket_width),
        )
        join_inputs = (
            chains.withColumn("period", explode(buckets)),
            spec.among(events).withColumn("period", floor_div(spec.name, bucket_width)),
        )
        chains = spec.in_range(
            many_to_many_join(*join_inputs, ["order_id", "period"])
        ).drop("period")
    return chains


def fulfilment_join_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Join the placed, processed and delivered streams into completed orders as their events arrive."""
    completed = CompletedOrders(resolve_job_folder(spark, out_dir, "completed_orders"))
    completed.start(
        *(stream_table(spark, data_dir, name) for name in FEEDS), live
    ).awaitTermination()
    return completed.chains.read()
