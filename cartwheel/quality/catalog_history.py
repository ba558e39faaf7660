"""Catalog item history as a type 2 slowly changing dimension (SCD), and sales per item version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    forall,
    isnotnull,
    lag,
    lead,
    max_by,
    posexplode,
    struct,
    when,
)

from cartwheel.functions import strict_json
from cartwheel.functions.columns import expand_struct, total
from cartwheel.operators.joins import lookup_join
from cartwheel.session import resolve_job_folder
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import explode_order_lines, read_table


def build_item_versions(exports: DataFrame) -> DataFrame:
    """Build one row per item version, collapsing consecutive exports in which the item is unchanged.

    ``valid_to`` is null for current versions. Each export that is a well-formed array of objects is a full snapshot,
    valid until the next one; other exports are skipped. If exports share a timestamp, the highest id is used. If an
    export lists an item more than once, the last entry is used.
    """
    items = strict_json.decode(
        col("body"), "array<struct<item_id: variant, category: variant, price: int>>"
    )
    decoded = exports.select(
        "export_id", "exported_at", expand_struct(struct(items.alias("items")))
    )
    valid_exports = decoded.filter(
        forall("items", isnotnull) & col("exported_at").isNotNull()
    )
    # An unpartitioned window is safe here: it has only one row per export.
    next_export_time = lead("exported_at").over(Window.orderBy("exported_at"))
    periods = (
        valid_exports.groupBy("exported_at")
        .agg(F.max("export_id").alias("export_id"))
        .withColumn("until", next_export_time)
    )
    item_window = Window.partitionBy("item_id").orderBy("exported_at")
    entry = col("entry")
    is_same_version = lag(entry).over(item_window).eqNullSafe(entry) & (
        lag("until").over(item_window) == col("exported_at")
    )
    return (
        valid_exports.join(periods, ["exported_at", "export_id"])
        .select("exported_at", "until", posexplode("items").alias("place", "item"))
        .withColumns(
            {
                name: strict_json.string_or_null(col(f"item.{name}"))
                for name in ("item_id", "category")
            }
        )
        .filter(col("item_id").isNotNull())
        .groupBy("item_id", "exported_at", "until")
        .agg(max_by(struct("category", "item.price"), "place").alias("entry"))
        .withColumn("opens", ~is_same_version)
        .withColumn(
            "valid_from",
            F.max(when(col("opens"), col("exported_at"))).over(item_window),
        )
        .groupBy("item_id", "valid_from", "entry")
        .agg(max_by("until", "exported_at").alias("valid_to"))
        .select("item_id", "valid_from", "valid_to", "entry.*")
    )


def aggregate_sales_per_version(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each item version with the line count, units and revenue of orders placed in its validity period."""
    event_time = col("event_time")
    version_keys = ["item_id", "valid_from"]
    sales = (
        lookup_join(explode_order_lines(orders, "event_time"), versions, ["item_id"])
        .filter(
            (event_time >= col("valid_from"))
            & (col("valid_to").isNull() | (event_time < col("valid_to")))
        )
        .groupBy(version_keys)
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("line_total").alias("revenue"),
        )
    )
    return versions.join(sales, version_keys, "left").fillna(
        0, ["line_count", "units", "revenue"]
    )


def catalog_history_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the catalog item history and attribute each order line to the version valid at its event time."""
    versions = build_item_versions(read_table(spark, data_dir, "catalog_exports"))
    history = overwrite_table(
        versions, resolve_job_folder(spark, out_dir, "catalog_history")
    )
    return aggregate_sales_per_version(
        read_table(spark, data_dir, "accepted_orders"), history
    )
