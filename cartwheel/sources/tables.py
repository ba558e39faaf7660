"""Readers for the input tables in a data folder, each stored as ``<name>.parquet`` (a single file or a folder)."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.functions.times import midnight
from cartwheel.schemas import TABLE_SCHEMAS
from cartwheel.session import build_rate_limited_reader
from cartwheel.sources.batch_tables import DatePartitionedTable
from cartwheel.sources.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_folder(data_folder: Folder, name: str) -> Folder:
    return data_folder / f"{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, since: date | None = None
) -> DataFrame:
    """Read a table's declared columns, optionally filtered to event times on or after the UTC date ``since``.

    The table may have extra columns and may be partitioned by any column. Tables written by this library's streams
    are read from their compacted files, and earlier date partitions are pruned before their files are listed.
    """
    table = table_folder(Folder(spark, data_dir), name)
    if DatePartitionedTable.is_at(table):
        partitioned_table = DatePartitionedTable(table, TABLE_SCHEMAS[name])
        df = partitioned_table.read(partitioned_table.dates(since))
    else:
        df = _select_declared_columns(
            spark.read.schema(TABLE_SCHEMAS[name]).parquet(table.path), name
        )
    return df.where(col("event_time") >= midnight(since)) if since else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, whole_backlog: bool = False
) -> DataFrame:
    """Read a table as a stream, starting with existing files and then picking up new ones.

    Streams that detect late data need ``whole_backlog`` in one micro-batch, since files are not ordered by event time.
    """
    table = table_folder(Folder(spark, data_dir), name)
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    path = f"{data_dir}/{{{table.name}}}" if table.is_file() else table.path
    reader = spark.readStream if whole_backlog else build_rate_limited_reader(spark)
    return _select_declared_columns(
        reader.schema(TABLE_SCHEMAS[name]).parquet(path), name
    )


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the columns in the table's schema, dropping any added by partition discovery."""
    return df.select(StructType.fromDDL(TABLE_SCHEMAS[name]).names)


def read_parquet_or_empty(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    return folder.spark.read.schema(schema).parquet(
        *([folder.path] if folder.exists() else [])
    )


def explode_order_lines(orders: DataFrame, *columns) -> DataFrame:
    """Return one row per order line with the given order columns, followed by item_id, quantity and line_total."""
    return orders.select(*columns, inline("items_parsed"))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) via Arrow, so reading it requires no Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
