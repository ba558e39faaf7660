"""Publish the item dimension from catalog files and validate sales against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    forall,
    inline,
    isnotnull,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartwheel.functions import strict_json
from cartwheel.functions.columns import expand_struct, first_matching_label, total
from cartwheel.quality.rules import AMOUNT_TOLERANCE
from cartwheel.schemas import CATALOG_ITEM_SCHEMA
from cartwheel.session import resolve_job_folder
from cartwheel.sources.folders import Folder
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import (
    explode_order_lines,
    read_table,
    create_small_dataframe,
)


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each catalog file (a multiline JSON array) as one export, timestamped with its modification time."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        xxhash64("path").alias("export_id"),
        col("modificationTime").alias("exported_at"),
        col("content").cast("string").alias("body"),
    )


def parse_latest_valid_export(exports: DataFrame) -> DataFrame | None:
    """Return the items of the latest export that is a well-formed JSON array of objects, or None if there is none."""
    items = strict_json.decode(col("body"), f"array<struct<{CATALOG_ITEM_SCHEMA}>>")
    decoded = exports.select(
        "export_id", "exported_at", expand_struct(struct(items.alias("items")))
    )
    valid_exports = decoded.filter(forall("items", isnotnull))
    latest = (
        valid_exports.select("exported_at", "export_id")
        .orderBy(desc("exported_at"), desc("export_id"))
        .first()
    )
    return (
        None
        if latest is None
        else decoded.filter(col("export_id") == latest.export_id).select(
            inline("items")
        )
    )


def publish_catalog(exports: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the dimension with the latest valid export and return its rows.

    If no export is valid, the dimension is left unchanged and an empty DataFrame is returned.
    """
    items = parse_latest_valid_export(exports)
    return (
        create_small_dataframe(exports.sparkSession, [], CATALOG_ITEM_SCHEMA)
        if items is None
        else overwrite_table(items, folder)
    )


def diff_catalog(
    orders: DataFrame, catalog: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Return the items that would change if ``proposed`` were published, with their historical sales.

    ``change`` is 'conflicting' for an item with multiple distinct entries, else 'added', 'removed' or 'changed'.
    ``revenue_change`` is the units sold multiplied by the price difference (new minus old).
    """
    entry = struct("category", "price")
    old_entries = catalog.select("item_id", entry.alias("old"))
    proposed_by_item = proposed.filter(col("item_id").isNotNull()).groupBy("item_id")
    new_entries = proposed_by_item.agg(
        F.min(entry).alias("new"), F.max(entry).alias("other")
    )
    sales = (
        explode_order_lines(orders)
        .groupBy("item_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    change_type = first_matching_label(
        conflicting=col("new") != col("other"),
        added=col("old").isNull(),
        removed=col("new").isNull(),
        changed=col("old") != col("new"),
    )
    units = zeroifnull("units")
    return (
        old_entries.join(new_entries, "item_id", "full")
        .filter(change_type.isNotNull())
        .join(sales, "item_id", "left")
        .select(
            "item_id",
            change_type.alias("change"),
            *[
                col(side)[name].alias(f"{side}_{name}")
                for name in ("category", "price")
                for side in ("old", "new")
            ],
            zeroifnull("lines").alias("line_count"),
            units.alias("units"),
            (units * (col("new.price").cast("double") - col("old.price"))).alias(
                "revenue_change"
            ),
        )
    )


def find_unlisted_items(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate sales of items missing from the catalog. Lines with a null item id are grouped into one row."""
    sales = (
        explode_order_lines(orders, "event_time")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("line_total").alias("revenue"),
            F.min("event_time").alias("first_seen"),
        )
    )
    return sales.join(catalog, "item_id", "left_anti")


def compute_price_discrepancies(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count undercharged and overcharged lines per catalog item, and sum the charged and list-price amounts.

    Identical lines are pre-aggregated so that best sellers do not skew the join.
    """
    line_counts = (
        explode_order_lines(orders)
        .dropna()
        .groupBy("item_id", "quantity", "line_total")
        .count()
    )
    count = col("count")
    expected_total = col("quantity").cast("long") * col("price")
    difference = col("line_total") - expected_total
    return (
        line_counts.join(catalog, "item_id")
        .groupBy("item_id", "price")
        .agg(
            F.sum(count).alias("line_count"),
            total(when(difference < -AMOUNT_TOLERANCE, count)).alias("under_lines"),
            total(when(difference > AMOUNT_TOLERANCE, count)).alias("over_lines"),
            F.sum(count * col("line_total")).alias("charged"),
            F.sum(count * expected_total).alias("at_list_price"),
        )
    )


def catalog_dimension_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest valid catalog file as the item dimension."""
    return publish_catalog(
        read_table(spark, data_dir, "catalog_exports"),
        resolve_job_folder(spark, out_dir, "item_dimension"),
    )


def unknown_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sold items that are missing from the catalog and therefore excluded from category reports."""
    return find_unlisted_items(
        read_table(spark, data_dir, "accepted_orders"),
        read_table(spark, data_dir, "item_catalog"),
    )


def catalog_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what was charged for each item with its catalog price."""
    return compute_price_discrepancies(
        read_table(spark, data_dir, "accepted_orders"),
        read_table(spark, data_dir, "item_catalog"),
    )


def catalog_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from publishing the latest valid catalog file, and the sales they affect."""
    orders = read_table(spark, data_dir, "accepted_orders")
    catalog = read_table(spark, data_dir, "item_catalog")
    proposed = parse_latest_valid_export(read_table(spark, data_dir, "catalog_exports"))
    return diff_catalog(orders, catalog, catalog if proposed is None else proposed)
