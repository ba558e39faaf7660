"""Item sales reports: top-N rankings, popularity tiers, heavy hitters per zone and frequent itemsets."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from cartwheel.functions.columns import total
from cartwheel.operators.ranking import get_top_n
from cartwheel.session import materialize
from cartwheel.sources.tables import explode_order_lines, read_table

MAX_POPULAR_ITEM_NUMBER = 20


def _aggregate_item_sales(orders: DataFrame, *keys: str) -> DataFrame:
    lines = explode_order_lines(orders, *keys).filter(col("item_id").isNotNull())
    return lines.groupBy(*keys, "item_id").agg(
        total("quantity").alias("units"), count("*").alias("line_count")
    )


def _explode_item_ids(orders: DataFrame, *keys: str) -> DataFrame:
    return orders.select(*keys, explode("items_parsed.item_id").alias("item_id"))


def get_most_ordered_items(
    orders: DataFrame, catalog: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the top items by line count, breaking ties by smallest id.

    Items missing from the catalog are included with a null category.
    """
    ranked = get_top_n(
        _aggregate_item_sales(orders),
        top_n,
        [-col("line_count"), col("item_id")],
        "rank",
    )
    return ranked.join(catalog, "item_id", "left").select(
        "rank", "item_id", "category", "line_count", "units"
    )


def get_best_sellers_per_city(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each city's top items by units sold, breaking ties by smallest id."""
    rank_window = Window.partitionBy("city").orderBy(desc("units"), "item_id")
    ranked = _aggregate_item_sales(orders, "city").withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(col("rank") <= top_n).select(
        "city", "rank", "item_id", "units", "line_count"
    )


def compute_tier_shares(orders: DataFrame) -> DataFrame:
    """Compute the share of lines for popular, regular and unnumbered items, tiered by the number in the item id."""
    number = regexp_extract("item_id", r"^[^_]*_([0-9]{1,9})(?:_|\z)", 1).try_cast(
        "int"
    )
    tier = (
        when(number <= MAX_POPULAR_ITEM_NUMBER, "popular")
        .when(number.isNotNull(), "regular")
        .otherwise("unnumbered")
    )
    tier_counts = (
        _explode_item_ids(orders)
        .groupBy("item_id")
        .count()
        .groupBy(tier.alias("tier"))
        .agg(
            F.sum("count").alias("line_count"), count("item_id").alias("distinct_items")
        )
    )
    summary = tier_counts.agg(
        collect_list(struct("*")).alias("tiers"), F.sum("line_count").alias("all_lines")
    )
    shares = summary.select(inline("tiers"), "all_lines")
    return shares.withColumn("share", col("line_count") / col("all_lines")).drop(
        "all_lines"
    )


def find_zone_item_heavy_hitters(
    orders: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the (zone, item) pairs that account for at least ``min_share`` of all lines.

    The counts are exact. Cardinality is bounded by zones times items and pairs are partially aggregated before the
    shuffle, so a sketch would save little and would have to be merged in one task.
    """
    keys = ["city", "zone", "item_id"]
    counts = (
        _explode_item_ids(orders, "city", "zone")
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(count("*").alias("line_count"))
    )
    counts = counts.withColumn(
        "total_lines", counts.select(F.sum("line_count")).scalar()
    )
    return counts.filter(col("line_count") / col("total_lines") >= min_share)


def find_frequent_itemsets(
    orders: DataFrame, min_percent: int = 1, min_baskets: int = 5
) -> DataFrame:
    """Find sets of two or more items that occur in at least ``min_percent`` percent and ``min_baskets`` of baskets."""
    observation = Observation()
    baskets = materialize(
        orders.select(
            array_distinct(array_compact("items_parsed.item_id")).alias("items")
        )
        .observe(observation, count("*").alias("baskets"))
        .filter(size("items") > 1)
    )
    total_baskets = observation.get["baskets"]
    min_count = max(min_baskets, -(-total_baskets * min_percent // 100))
    # FPGrowth rounds minSupport up to a whole count; subtract half a basket to guard against floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("item_ids"),
        size("items").alias("size"),
        col("freq").alias("baskets"),
        (col("freq") / total_baskets).alias("support"),
    )


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty most often ordered items."""
    orders = read_table(spark, data_dir, "accepted_orders")
    catalog = read_table(spark, data_dir, "item_catalog")
    return get_most_ordered_items(orders, catalog)


def top_items_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's ten best-selling items by units."""
    return get_best_sellers_per_city(read_table(spark, data_dir, "accepted_orders"))


def item_tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item tier's share of demand; popular items are those numbered up to 20."""
    return compute_tier_shares(read_table(spark, data_dir, "accepted_orders"))


def heavy_zone_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (zone, item) pairs that account for at least 0.2% of all order lines."""
    return find_zone_item_heavy_hitters(read_table(spark, data_dir, "accepted_orders"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of items that are often ordered together, for stocking and picking."""
    return find_frequent_itemsets(read_table(spark, data_dir, "accepted_orders"))
