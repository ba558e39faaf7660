"""Sales reports: rollups with subtotals, order amount quantiles and each store's daily close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    nullifzero,
    percentile_approx,
    when,
)

from cartwheel.functions.columns import total
from cartwheel.functions.times import utc_date
from cartwheel.session import resolve_job_folder
from cartwheel.sources.sinks import overwrite_table
from cartwheel.sources.tables import read_table

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Wide enough for any order, and narrow enough that sums and differences keep both decimal places.
_ORDER_AMOUNT_TYPE = "decimal(32,2)"
_TOTAL_AMOUNT_TYPE = "decimal(38,2)"


def roll_up_sales(orders: DataFrame) -> DataFrame:
    """Roll up orders, exact distinct customers and amounts by zone, city, day and overall; ``level`` is the grain."""
    level = (
        when(grouping("zone") == 0, "zone")
        .when(grouping("city") == 0, "city")
        .when(grouping("day") == 0, "day")
        .otherwise("all")
    )
    measures = {
        "order_count": count("*"),
        "customers": count_distinct("user_id"),
        "amount": total("order_amount"),
        "mean_amount": F.sum("order_amount") / nullifzero(count("order_amount")),
    }
    return (
        orders.withColumn("day", utc_date("event_time"))
        .rollup("day", "city", "zone")
        .agg(
            level.alias("level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("level", "day", "city", "zone", *measures)
    )


def estimate_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order amounts per city and day, using mergeable sketches."""
    quantiles = percentile_approx("order_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.filter(col("order_amount").isNotNull() & col("event_time").isNotNull())
        .groupBy("city", utc_date("event_time").alias("day"))
        .agg(
            count("*").alias("order_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )


def compute_daily_close(store_orders: DataFrame) -> DataFrame:
    """Compute exact gross, discount and total per store and day, and count orders where total != gross - discount."""
    zero = lit(0).cast(_ORDER_AMOUNT_TYPE)
    lines_sum = aggregate(
        "order_items",
        zero,
        lambda acc, line: (acc + coalesce(line["quantity"] * line["price"], zero)).cast(
            _ORDER_AMOUNT_TYPE
        ),
    )
    gross = col("gross")
    discount = coalesce("discount_amount", zero)
    amounts = {
        "gross": gross,
        "discount": discount,
        "total": coalesce("total_amount", zero),
    }
    return (
        store_orders.withColumn("gross", coalesce(lines_sum, zero))
        .groupBy("store_id", utc_date("event_time").alias("day"))
        .agg(
            count("*").alias("order_count"),
            *[
                F.sum(amount).cast(_TOTAL_AMOUNT_TYPE).alias(name)
                for name, amount in amounts.items()
            ],
            count_if(~col("total_amount").eqNullSafe(gross - discount)).alias(
                "mismatched"
            ),
        )
    )


def sales_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish orders, customers and amounts per day, city and zone, with subtotals."""
    orders = read_table(spark, data_dir, "accepted_orders")
    return overwrite_table(
        roll_up_sales(orders), resolve_job_folder(spark, out_dir, "sales_rollup")
    )


def order_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order amounts per city and day."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "accepted_orders"))


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's exact daily totals and count the orders whose total does not reconcile."""
    return compute_daily_close(read_table(spark, data_dir, "store_orders"))
