"""Idempotent batch writers."""

from datetime import date

from pyspark.sql import Column, DataFrame

from cartwheel.sources.folders import Folder
from cartwheel.sources.tables import read_parquet_or_empty

ALL_DAYS = (date.min, date.max)

# Nulls are written as empty fields and empty strings are quoted; quotes are doubled and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def overwrite_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite a Parquet table with the DataFrame and return the written rows."""
    df.write.mode("overwrite").parquet(folder.path)
    return read_parquet_or_empty(folder, df.schema)


def overwrite_date_partitions(
    df: DataFrame,
    folder: Folder,
    partition_col: str,
    date_expr: Column,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Overwrite date partitions of a table partitioned by ``partition_col`` and return the full table.

    Partitions with rows in ``df`` are replaced. Other existing partitions in the inclusive ``date_range`` are emptied.
    """
    start, end = (bound.isoformat() for bound in date_range or (date.max, date.min))
    partitions = [
        folder / f"{partition_col}={value}"
        for value in folder.suffixes(f"{partition_col}=")
        if start <= value <= end
    ]
    old_files = [partition.names() for partition in partitions]
    output_df = df.withColumn(partition_col, date_expr)
    writer = (
        output_df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(partition_col).parquet(folder.path)
    for partition, files in zip(partitions, old_files):
        if partition.names() == files:
            overwrite_table(output_df.drop(partition_col).limit(0), partition)
    return read_parquet_or_empty(folder, output_df.schema).select(df.columns)


def write_csv(df: DataFrame, folder: Folder) -> None:
    """Overwrite a folder with the DataFrame as headerless CSV."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder.path)


def read_csv(folder: Folder, schema: str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # Spark reads quoted empty strings as null unless nullValue is set to a non-empty sentinel.
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", nullValue="\0null\0"
    )
    return reader.csv(folder.path)
