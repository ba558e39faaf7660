"""Small-file compaction for silver tables written by a stream."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from cartwheel.functions.columns import total
from cartwheel.functions.times import utc_date
from cartwheel.sources.batch_tables import DatePartitionedTable
from cartwheel.sources.tables import create_small_dataframe


def compact_orders(
    table: DatePartitionedTable, dates: Sequence[date | None] | None = None
) -> DataFrame:
    """Compact the given date partitions of a silver table (default: all) and report totals and file counts for each.

    The old files stay readable until the new ones are published, so an interruption cannot cause data loss.
    """
    files_before = table.file_counts(dates)
    table.compact(dates)
    file_count_rows = [
        (day, files_before.get(day, 0), count)
        for day, count in table.file_counts(dates).items()
    ]
    file_counts = create_small_dataframe(
        table.folder.spark,
        file_count_rows,
        "day date, files_before bigint, files_after bigint",
    )
    partition_totals = (
        table.read(dates)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            total(array_size("items_parsed.quantity")).alias("line_count"),
            total("order_amount").alias("amount"),
        )
    )
    return partition_totals.join(
        file_counts, col("event_date").eqNullSafe(col("day"))
    ).drop("day")
