"""A date-partitioned log of events from multiple feeds, used to join events that arrive arbitrarily late."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, unix_micros

from cartwheel.functions.columns import floor_div
from cartwheel.functions.times import DAY, EPOCH
from cartwheel.sources.batch_tables import DatePartitionedTable
from cartwheel.sources.folders import Folder


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the feeds, tagging each with its zero-based index and dropping rows with a null order ID or event time."""
    tagged_feeds = (
        feed.select("order_id", lit(index).alias("feed"), "event_time")
        for index, feed in enumerate(feeds)
    )
    return reduce(DataFrame.union, tagged_feeds).dropna()


class EventLog:
    """An append-only event log. Reads return ``time`` in epoch microseconds and the ``batch`` each event arrived in."""

    def __init__(self, folder: Folder):
        self.table = DatePartitionedTable(
            folder, "order_id string, feed int, event_time timestamp, batch bigint"
        )

    def append(self, events: DataFrame, batch_id: int) -> None:
        self.table.append(
            events.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )

    def since_batch(self, batch_id: int) -> DataFrame:
        """Return the events from the given batch and all later batches."""
        dates = [
            day
            for day, partition in self.table.parts().items()
            if (partition.last_batch() or 0) >= batch_id
        ]
        return _to_epoch_micros(self.table.read(dates).filter(col("batch") >= batch_id))

    def during(self, time_ranges: Iterable[tuple[int, int]]) -> DataFrame:
        """Return distinct events in the time ranges, each with its first batch, reading only overlapping partitions."""
        time_ranges, predicate = [
            [EPOCH + timedelta(microseconds=micros) for micros in bounds]
            for bounds in time_ranges
        ], lit(False)
        for start, end in time_ranges:
            predicate |= col("event_time").between(start, end)

        def overlaps_any_range(day: date) -> bool:
            return any(start.date() <= day <= end.date() for start, end in time_ranges)

        events = _to_epoch_micros(
            self.table.read(filter(overlaps_any_range, self.table.dates())).filter(
                predicate
            )
        )
        return events.groupBy("order_id", "feed", "time").agg(
            F.min("batch").alias("batch")
        )


def get_covering_time_ranges(events: DataFrame, margin: int) -> list[tuple[int, int]]:
    """Return merged ranges covering all times within ``margin`` of an event, at most one per day with events."""
    time_ranges = []
    for _, min_time, max_time in sorted(
        events.groupBy(floor_div("time", DAY))
        .agg(F.min("time"), F.max("time"))
        .collect()
    ):
        start = (
            time_ranges.pop()[0]
            if time_ranges and time_ranges[-1][1] >= min_time - margin
            else min_time - margin
        )
        time_ranges.append((start, max_time + margin))
    return time_ranges


def flag_interval_matches(
    events: DataFrame, candidates: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Add ``has_partner``: whether a candidate with the same order ID occurs ``min_offset`` to ``max_offset`` later.

    To avoid generating pairs, time is split into buckets as wide as the interval. A match exists if the last candidate
    in the interval's starting bucket is at or after its start, or the first in the next bucket is at or before its end.
    """
    time = col("time")
    null_time = lit(None).cast("long")
    bucket = floor_div(time, max_offset - min_offset)
    bucket_entries = array(
        struct(bucket.alias("period"), time.alias("own"), null_time.alias("next")),
        struct(
            (bucket - 1).alias("period"), null_time.alias("own"), time.alias("next")
        ),
    )
    bucket_bounds = (
        candidates.select("order_id", inline(bucket_entries))
        .groupBy("order_id", "period")
        .agg(F.max("own").alias("last_own"), F.min("next").alias("first_next"))
    )
    has_match = (col("last_own") >= time + min_offset) | (
        col("first_next") <= time + max_offset
    )
    return (
        events.withColumn(
            "period", floor_div(time + min_offset, max_offset - min_offset)
        )
        .join(bucket_bounds, ["order_id", "period"], "left")
        .withColumn("has_partner", coalesce(has_match, lit(False)))
        .drop("period", "last_own", "first_next")
    )


def _to_epoch_micros(events: DataFrame) -> DataFrame:
    return events.select(
        "order_id", "feed", unix_micros("event_time").alias("time"), "batch"
    )
