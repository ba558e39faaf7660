"""Order content audits: daily rule violation counts, and incorrect amounts that validation does not reject."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode, struct

from cartwheel.functions import strict_json
from cartwheel.functions.columns import expand_struct, first_matching_label
from cartwheel.functions.times import utc_date
from cartwheel.quality.rules import (
    AMOUNT_TOLERANCE,
    faults,
    is_valid,
    lines_total,
    parse_lines,
)
from cartwheel.schemas import PRICED_LINE_SCHEMA
from cartwheel.sources.tables import read_table


def _exceeds_tolerance(difference: Column) -> Column:
    return F.abs(difference) > AMOUNT_TOLERANCE


def count_daily_violations(landed_orders: DataFrame) -> DataFrame:
    """Count orders violating each rule per ingestion date and city. A wrong amount alone does not reject an order."""
    violations = faults() | {
        "wrong_amount": _exceeds_tolerance(col("order_amount") - lines_total()),
        "rejected": ~is_valid(),
    }
    metric_names = (
        "missing_payment",
        "count_mismatch",
        "negative_qty",
        "unreadable_item",
        "wrong_amount",
        "rejected",
    )
    return (
        parse_lines(landed_orders)
        .groupBy(utc_date("ingest_time").alias("day"), "city")
        .agg(
            count("*").alias("total_rows"),
            *[count_if(violations[name]).alias(name) for name in metric_names]
        )
        .withColumn("rejected_share", col("rejected") / col("total_rows"))
    )


def find_unreconciled_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose declared amount differs from the sum of their lines or cannot be verified."""
    difference = col("difference")
    return (
        orders.select(
            "event_id",
            "order_id",
            "order_amount",
            expand_struct(struct(lines_total().alias("lines_total"))),
        )
        .withColumn("difference", col("order_amount") - col("lines_total"))
        .withColumn(
            "status",
            first_matching_label(
                unverifiable=difference.isNull(),
                wrong_amount=_exceeds_tolerance(difference),
            ),
        )
        .filter(col("status").isNotNull())
    )


def find_miscalculated_lines(landed_orders: DataFrame) -> DataFrame:
    """Return lines whose total is not quantity times unit price. Lines missing any of these values are skipped."""
    raw_lines = landed_orders.select(
        "event_id", "order_id", posexplode("items").alias("index", "text")
    )
    line = strict_json.decode(col("text"), PRICED_LINE_SCHEMA)
    return (
        raw_lines.select(
            "event_id",
            "order_id",
            (col("index") + 1).alias("position"),
            expand_struct(line),
        )
        .withColumn("expected_total", col("quantity").cast("long") * col("unit_price"))
        .filter(_exceeds_tolerance(col("line_total") - col("expected_total")))
    )


def data_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violation counts and the rejection rate per ingestion date and city."""
    return count_daily_violations(read_table(spark, data_dir, "landed_orders"))


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted orders whose declared amount is not the sum of their lines."""
    return find_unreconciled_orders(read_table(spark, data_dir, "accepted_orders"))


def line_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed order lines whose total is not quantity times unit price."""
    return find_miscalculated_lines(read_table(spark, data_dir, "landed_orders"))
