"""Operations report: order counts per city over the last two hours, computed every five minutes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from cartwheel.functions.times import (
    EPOCH,
    to_utc,
    latest,
    ceil_slot_index,
    slot_index,
    slot_start,
)
from cartwheel.operators.intervals import sum_interval_weights
from cartwheel.session import resolve_job_folder
from cartwheel.sources.folders import Folder
from cartwheel.sources.sinks import read_csv, write_csv
from cartwheel.sources.tables import read_table

LOOKBACK = timedelta(minutes=120)
LOOKBACK_SLOTS = LOOKBACK // timedelta(minutes=5)


def get_lookback_start(run_time: datetime) -> datetime:
    return to_utc(run_time) - LOOKBACK


def count_recent_orders(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Count orders with a non-null id per city, starting two hours before ``run_time``.

    There is no upper bound, because a producer's clock may run ahead of ours.
    """
    recent = orders.filter(col("event_time") >= get_lookback_start(run_time))
    return recent.groupBy("city").agg(count("order_id").alias("total_orders"))


def export_recent_orders(
    orders: DataFrame, run_time: datetime, folder: Folder
) -> Folder:
    """Write the report as CSV to a per-run folder and return that folder. A retry overwrites only that run."""
    run_folder = folder / f"{to_utc(run_time):%Y-%m-%d_%H-%M-%S}"
    write_csv(count_recent_orders(orders, run_time), run_folder)
    return run_folder


def backfill_recent_orders(orders: DataFrame) -> DataFrame:
    """Recompute the report for every five-minute run in the ingest time range, using only orders ingested by then.

    Each order counts towards a contiguous range of runs, from its ingest time until two hours after its event time.
    """
    last_run_slot = orders.select(slot_index(F.max("ingest_time"))).scalar()
    intervals = orders.filter(col("event_time").isNotNull()).select(
        "city",
        ceil_slot_index("ingest_time").alias("first"),
        least(slot_index("event_time") + LOOKBACK_SLOTS, last_run_slot).alias("last"),
        col("order_id").isNotNull().cast("int").alias("weight"),
    )
    return sum_interval_weights(intervals, ["city"]).select(
        slot_start("slot").alias("run_time"),
        "city",
        col("weight").alias("total_orders"),
    )


def recent_city_orders_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export order counts per city for the last 120 minutes as CSV.

    ``run_time`` defaults to the latest ingest time in the table. Returns the exported rows.
    """
    run_time = (
        run_time
        or latest(read_table(spark, data_dir, "accepted_orders"), "ingest_time")
        or EPOCH
    )
    orders = read_table(
        spark, data_dir, "accepted_orders", since=get_lookback_start(run_time).date()
    )
    run_folder = export_recent_orders(
        orders, run_time, resolve_job_folder(spark, out_dir, "recent_city_orders")
    )
    return read_csv(run_folder, "city string, total_orders bigint")


def recent_city_orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the recent orders report for every past five-minute run."""
    return backfill_recent_orders(read_table(spark, data_dir, "accepted_orders"))
