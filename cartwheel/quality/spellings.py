"""Detect and normalize spelling variants that split one city or payment method across several report rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, collate, count, min_by, struct, trim

from cartwheel.operators.joins import lookup_join
from cartwheel.session import resolve_job_folder
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import read_table

NAME_FIELDS = ("event_type", "city", "zone", "payment_method", "platform")


def find_spelling_variants(
    orders: DataFrame, fields: Sequence[str] = NAME_FIELDS
) -> DataFrame:
    """Find each field's spellings that differ from a more common one only in case, accents or surrounding spaces.

    ``usual_spelling`` is the most frequent of the equivalent spellings; ties go to the first in code point order.
    """
    order_count = col("order_count")
    spelling = col("spelling")
    variant_window = Window.partitionBy("field", _trim_and_collate(spelling))
    return (
        orders.unpivot([], list(fields), "field", "spelling")
        .filter(spelling.isNotNull())
        .groupBy("field", "spelling")
        .agg(count("*").alias("order_count"))
        .withColumn(
            "usual_spelling",
            min_by(spelling, struct(-order_count, spelling)).over(variant_window),
        )
        .filter(spelling != col("usual_spelling"))
    )


def normalize_spellings(
    orders: DataFrame, known_variants: DataFrame, fields: Sequence[str] = NAME_FIELDS
) -> DataFrame:
    """Replace known variants with their canonical spelling in batch or streaming orders.

    ``known_variants`` is a stored result of ``find_spelling_variants``.
    """
    for field in fields:
        lookup = known_variants.filter(col("field") == field).select(
            col("spelling").alias(field), "usual_spelling"
        )
        joined = lookup_join(orders, lookup, [field], "left")
        orders = joined.withColumn(field, coalesce("usual_spelling", field)).select(
            orders.columns
        )
    return orders


def _trim_and_collate(text: Column) -> Column:
    return collate(trim(text), "UNICODE_CI_AI")


def name_spelling_variants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish spelling variants of cities, zones, payment methods and other names, with their canonical spelling."""
    orders = read_table(spark, data_dir, "accepted_orders")
    return overwrite_table(
        find_spelling_variants(orders),
        resolve_job_folder(spark, out_dir, "spelling_variants"),
    )
