"""SQL tables and views over orders and items, and the standard queries against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.functions.times import to_utc_ntz
from cartwheel.schemas import CATALOG_ITEM_SCHEMA, SQL_ORDER_SCHEMA, TABLE_SCHEMAS
from cartwheel.session import resolve_job_folder
from cartwheel.sources.external import declare_table
from cartwheel.sources.folders import Folder
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import read_table, table_path

ORDERS_TABLE = "silver_orders"
ITEMS_TABLE = "catalog_items"
PUBLISHED_TABLE = "published_orders"

LIST_LINES = f"SELECT order_id, inline(items_parsed) FROM {ORDERS_TABLE}"

# Pre-aggregate lines per item so that best sellers do not skew the join.
COUNT_CATEGORY_LINES = f"""
    WITH sold AS (
        SELECT item_id, count(*) AS line_count
        FROM (SELECT explode(items_parsed.item_id) AS item_id FROM {ORDERS_TABLE})
        GROUP BY item_id
    )
    SELECT category, sum(line_count) AS item_order_count
    FROM sold JOIN {ITEMS_TABLE} USING (item_id)
    GROUP BY category
"""

DAILY_TOTALS = """
    SELECT event_date, count(*) AS row_count, coalesce(sum(array_size(items_parsed)), 0) AS line_count,
           coalesce(sum(order_amount), 0) AS amount
    FROM IDENTIFIER(:orders) GROUP BY event_date
"""


def query_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Return the order count, line count and amount per event date from a silver-layer SQL table."""
    return spark.sql(DAILY_TOTALS, {"orders": table})


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table present in ``data_dir`` as a session-scoped temp view of the same name."""
    for name in TABLE_SCHEMAS:
        if Folder(spark, table_path(data_dir, name)).exists():
            read_table(spark, data_dir, name).createOrReplaceTempView(name)


def declare_orders(spark: SparkSession, location: str) -> None:
    declare_table(spark, ORDERS_TABLE, TABLE_SCHEMAS["accepted_orders"], location)


def declare_items(catalog: DataFrame, location: str) -> None:
    """Write the catalog as JSON Lines and register it as the external item table."""
    catalog.write.mode("overwrite").json(location)
    declare_table(
        catalog.sparkSession, ITEMS_TABLE, CATALOG_ITEM_SCHEMA, location, "json"
    )


def to_sql_layout(orders: DataFrame) -> DataFrame:
    """Select the twelve columns of ``SQL_ORDER_SCHEMA``, with the event time as a UTC string."""
    formatted = orders.withColumn("event_time", to_utc_ntz("event_time").cast("string"))
    return formatted.select(StructType.fromDDL(SQL_ORDER_SCHEMA).names)


def sql_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the stored orders as a SQL table and list every order line through it."""
    declare_orders(spark, table_path(data_dir, "accepted_orders"))
    return spark.sql(LIST_LINES)


def sql_category_line_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count order lines per catalog category with SQL over the order and item tables."""
    declare_orders(spark, table_path(data_dir, "accepted_orders"))
    declare_items(
        read_table(spark, data_dir, "item_catalog"),
        resolve_job_folder(spark, out_dir, ITEMS_TABLE).path,
    )
    return spark.sql(COUNT_CATEGORY_LINES)


def sql_contract_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the orders as a SQL table with the twelve-column schema that SQL users expect."""
    folder = resolve_job_folder(spark, out_dir, PUBLISHED_TABLE)
    overwrite_table(
        to_sql_layout(read_table(spark, data_dir, "accepted_orders")), folder
    )
    declare_table(spark, PUBLISHED_TABLE, SQL_ORDER_SCHEMA, folder.path)
    return spark.table(PUBLISHED_TABLE)
