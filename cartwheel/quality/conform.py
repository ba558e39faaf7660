"""Conform carts and point-of-sale (POS) orders to the common order schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    struct,
    transform,
    when,
)

from cartwheel.functions.columns import nulls_last, total
from cartwheel.operators.joins import lookup_join
from cartwheel.sources.tables import read_table


def build_orders_from_carts(cart_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build priced orders with a sorted array of lines, a count and a total. Unlisted items get a null price.

    Duplicate lines are shuffled and sorted as one row with a count, and expanded only in the final array.
    """
    line_total = col("quantity").cast("long") * col("unit_price")
    copies = col("copies")
    line_counts = (
        cart_lines.filter(col("order_id").isNotNull())
        .groupBy("order_id", "line_no", "item_id", "quantity")
        .agg(count("*").cast("int").alias("copies"))
    )
    priced_lines = lookup_join(
        line_counts,
        catalog.select("item_id", col("price").alias("unit_price")),
        ["item_id"],
        "left",
    )
    line = struct(
        "item_id", "quantity", "unit_price", line_total.alias("line_total")
    ).alias("line")
    sorted_lines = sort_array(
        collect_list(struct(nulls_last("line_no", "item_id", "quantity"), line, copies))
    )
    return priced_lines.groupBy("order_id").agg(
        flatten(
            transform(
                sorted_lines, lambda entry: array_repeat(entry["line"], entry["copies"])
            )
        ).alias("items"),
        F.sum(copies).cast("int").alias("item_count"),
        total(line_total * copies).alias("order_amount"),
        total(when(line_total.isNull(), copies)).cast("int").alias("unpriced_lines"),
    )


def conform_pos_orders(store_orders: DataFrame) -> DataFrame:
    """Map POS orders to the common column names and types, without validation. The amount is truncated to an int."""
    lines = transform(
        "order_items",
        lambda line: struct(
            line["product_id"].alias("item_id"),
            line["quantity"].alias("quantity"),
            (line["quantity"] * line["price"]).cast("double").alias("line_total"),
        ),
    )
    return store_orders.select(
        "event_id",
        "event_type",
        "event_time",
        "order_id",
        col("customer_id").alias("user_id"),
        "city",
        "store_id",
        lines.alias("items_parsed"),
        array_size("order_items.quantity").alias("item_count"),
        col("total_amount").cast("int").alias("order_amount"),
        "payment_method",
        col("order_channel").alias("platform"),
        col("ingestion_time").alias("ingest_time"),
    )


def cart_orders_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flat cart lines into priced orders with a nested array of lines."""
    return build_orders_from_carts(
        read_table(spark, data_dir, "cart_lines"),
        read_table(spark, data_dir, "item_catalog"),
    )


def store_orders_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform POS orders to the common order schema."""
    return conform_pos_orders(read_table(spark, data_dir, "store_orders"))
