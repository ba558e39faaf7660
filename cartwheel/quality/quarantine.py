"""Split landed orders into silver and quarantine tables, so that no order is silently dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from cartwheel.quality.rules import parse_lines, with_reasons
from cartwheel.session import resolve_job_folder
from cartwheel.sources.folders import Folder
from cartwheel.sources.tables import read_parquet_or_empty, read_table


def split_orders(
    landed_orders: DataFrame, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Write the silver and quarantine tables under ``folder`` and return both.

    The tables are two partitions of a single write, so the lines are parsed once and neither table can be
    overwritten without the other. Raises if the stored row count does not match the input.
    """
    layer = when(size("reasons") == 0, "silver").otherwise("quarantine")
    checked_orders = with_reasons(parse_lines(landed_orders)).withColumn("layer", layer)
    checked_orders.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("layer").parquet(folder.path)
    stored = read_parquet_or_empty(folder, checked_orders.schema)
    silver = stored.filter(col("layer") == "silver").drop("layer", "reasons")
    quarantine = stored.filter(col("layer") == "quarantine").drop(
        "layer", "items_parsed"
    )
    signed_counts = (
        silver.select(lit(1))
        .union(quarantine.select(lit(1)))
        .union(landed_orders.select(lit(-1)))
    )
    row_count_diff = signed_counts.groupBy().sum().first()[0]
    if row_count_diff:
        raise RuntimeError(
            f"Silver and quarantine in {folder} differ from their input by {row_count_diff:+} rows."
        )
    return silver, quarantine


def silver_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every order that fails validation, with all its rejection reasons."""
    _, quarantine = split_orders(
        read_table(spark, data_dir, "landed_orders"),
        resolve_job_folder(spark, out_dir, "checked"),
    )
    return quarantine
