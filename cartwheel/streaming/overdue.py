"""Alerts for orders that breach the delivery SLA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from cartwheel.fulfilment.events import DELIVERY_SLA, is_delivered
from cartwheel.functions.times import MINUTE
from cartwheel.session import resolve_job_folder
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

# How far past a deadline both feeds must advance in event time before a delivery is considered missing.
GRACE_PERIOD = 10 * MINUTE

ALERT_SCHEMA = "order_id string, placed_time timestamp, deadline timestamp"

_ORDERS, _DELIVERIES = range(2)


class OverdueAlerts:
    """Appends one alert for each order id and placed time that has no delivery by its deadline.

    An order is evaluated when it becomes due, or on arrival if that is later. Alerts are not retracted when a
    delivery is reported afterwards.
    """

    def __init__(self, folder: Folder):
        self.alerts = BatchTable(folder / "table", ALERT_SCHEMA)
        self.log = EventLog(folder / "events")
        self._progress = folder / "progress"

    def run(self, orders: DataFrame, deliveries: DataFrame, live: bool = False) -> None:
        """Log events and raise alerts. The whole backlog is logged first, as its files are not in event-time order."""
        events = union_feeds(orders, deliveries.filter(is_delivered()))
        start_foreach_batch(
            events, self.log.append, self._progress, live=False
        ).awaitTermination()
        self._judge()
        if live:
            start_foreach_batch(
                events, self._log_and_judge, self._progress, live
            ).awaitTermination()

    def _log_and_judge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(batch_df, batch_id)
        self._judge()

    def _judge(self) -> None:
        """Evaluate newly due orders and append their alerts under the id of the last batch covered."""
        last_logged = max(
            (part.last_batch() or 0 for part in self.log.table.parts().values()),
            default=None,
        )
        last_evaluated = self.alerts.last_batch()
        time = col("time")
        is_order = col("feed") == _ORDERS
        if (
            last_logged == last_evaluated
            or (cutoff := self._due_before(last_logged)) is None
        ):
            return
        next_batch, prev_cutoff = (
            (0, cutoff)
            if last_evaluated is None
            else (last_evaluated + 1, self._due_before(last_evaluated))
        )
        new_order_ranges = get_covering_time_ranges(
            self.log.since_batch(next_batch).filter(is_order), DELIVERY_SLA
        )
        events = self.log.during(
            [*new_order_ranges, (prev_cutoff, cutoff + DELIVERY_SLA)]
        )
        due = events.filter(
            is_order
            & (time < cutoff)
            & ((time >= prev_cutoff) | (col("batch") >= next_batch))
        )
        overdue = flag_interval_matches(
            due, events.filter(~is_order), 0, DELIVERY_SLA
        ).filter(~col("has_partner"))
        times = {"placed_time": time, "deadline": time + DELIVERY_SLA}
        alerts = overdue.select(
            "order_id",
            *[timestamp_micros(micros).alias(name) for name, micros in times.items()],
        )
        self.alerts.append(alerts, last_logged)

    def _due_before(self, batch_id: int) -> int | None:
        """Return the placed-time cutoff for due orders as of a batch. Reads dates newest first, only as needed."""
        latest_by_feed = {}
        for day in sorted(self.log.table.dates(), reverse=True):
            events = self.log.table.read([day]).filter(col("batch") <= batch_id)
            latest_by_feed = (
                dict(
                    events.groupBy("feed")
                    .agg(unix_micros(F.max("event_time")))
                    .collect()
                )
                | latest_by_feed
            )
            if latest_by_feed.keys() == {_ORDERS, _DELIVERIES}:
                return min(latest_by_feed.values()) - GRACE_PERIOD - DELIVERY_SLA
        return None


def overdue_orders_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Raise an alert for each order that is not delivered within 17 minutes of being placed."""
    monitor = OverdueAlerts(resolve_job_folder(spark, out_dir, "overdue_orders"))
    monitor.run(
        *(
            stream_table(spark, data_dir, name)
            for name in ("accepted_orders", "delivery_events")
        ),
        live,
    )
    return monitor.alerts.read()
