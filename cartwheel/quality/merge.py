"""A silver table that holds the latest version of each event and applies corrections as upserts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, when
from pyspark.sql.types import StructType

from cartwheel.quality.rules import validate
from cartwheel.schemas import TABLE_SCHEMAS
from cartwheel.session import resolve_job_folder
from cartwheel.sources.batch_tables import BatchTable, KeyedTable
from cartwheel.sources.folders import Folder
from cartwheel.sources.tables import read_table

ORDER_SCHEMA = TABLE_SCHEMAS["accepted_orders"]

# The latest version of an event is its first row, sorted by these columns in descending order.
VERSION_SORT_COLUMNS = ("ingest_time", "order_amount", "item_count")


def latest_versions(orders: DataFrame) -> DataFrame:
    """Return the latest row for each event id. Spark keeps one row per id in each task before the shuffle."""
    version_window = Window.partitionBy("event_id").orderBy(
        *[desc(name) for name in VERSION_SORT_COLUMNS]
    )
    ranked = orders.filter(col("event_id").isNotNull()).withColumn(
        "version", row_number().over(version_window)
    )
    return ranked.filter(col("version") == 1).drop("version")


class MergedOrders:
    """Orders keyed by event id. ``action`` records how each row was written: 'unchanged' since the initial load,
    or 'inserted' or 'updated' by a merge.

    A merge appends its changes as one batch and rewrites nothing, so an interruption cannot lose existing rows.
    """

    def __init__(self, folder: Folder):
        self.orders = KeyedTable(
            folder / "orders", f"{ORDER_SCHEMA}, action string", ["event_id"]
        )
        self.unidentified = BatchTable(folder / "unidentified", ORDER_SCHEMA)

    def store_history(self, history: DataFrame) -> None:
        """Initialize the table from accepted orders. Does nothing if it is already initialized."""
        if self.orders.last_batch() is None:
            self.unidentified.append(history.filter(col("event_id").isNull()), 0)
            self.orders.append(
                latest_versions(history).withColumn("action", lit("unchanged")), 0
            )

    def merge(self, landed_orders: DataFrame) -> None:
        """Upsert the valid landed orders that are new or were ingested later than the stored version."""
        incoming = validate(landed_orders).select(
            StructType.fromDDL(ORDER_SCHEMA).names
        )
        unidentified = incoming.filter(col("event_id").isNull())
        self.unidentified.append_next(unidentified.exceptAll(self.unidentified.read()))

        stored = self.orders.read().select(
            "event_id", col("ingest_time").alias("stored_time")
        )
        is_new = col("stored_time").isNull()
        self.orders.append_next(
            latest_versions(incoming)
            .join(stored, "event_id", "left")
            .filter(is_new | (col("ingest_time") > col("stored_time")))
            .withColumn("action", when(is_new, "inserted").otherwise("updated"))
            .drop("stored_time")
        )


def silver_merge_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed valid orders into the silver table by event id, keeping the latest version."""
    silver = MergedOrders(resolve_job_folder(spark, out_dir, "merged_silver"))
    silver.store_history(read_table(spark, data_dir, "accepted_orders"))
    silver.merge(read_table(spark, data_dir, "landed_orders"))
    return silver.orders.read().select("event_id", "action", *VERSION_SORT_COLUMNS)
