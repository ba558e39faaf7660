"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from cartwheel.functions.columns import floor_div
from cartwheel.operators.joins import lookup_join
from cartwheel.session import materialize


def compute_distribution(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    bin_width: int,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Summarize the integer column ``value`` per key. Null keys form groups, and percentiles ignore null values.

    The result has the keys, ``rows``, a count for each entry in ``count_conditions``, ``greatest``, and one
    ``p<percentile>`` column per percentile, computed with the nearest-rank method.

    The input is scanned twice and never fully shuffled. The first pass builds a histogram to find the bin containing
    each target rank. The second sorts only those bins, each with at most ``bin_width`` distinct values.
    """
    binned = df.withColumns(
        {"group": struct(*keys), "bin": floor_div("value", bin_width)}
    )
    group_stats = materialize(_locate_ranks(binned, percentiles, count_conditions))
    bin_window = Window.partitionBy("group", "percent").orderBy("value")
    percentile_values = (
        lookup_join(
            binned, group_stats.select("group", inline("wanted")), ["group", "bin"]
        )
        .groupBy("group", "percent", "rank", "value")
        .count()
        .withColumn("reached", F.sum("count").over(bin_window))
        .filter(col("reached") >= col("rank"))
        .groupBy("group")
        .agg(
            *[
                F.min(when(col("percent") == p, col("value"))).alias(f"p{p}")
                for p in percentiles
            ]
        )
    )
    return (
        group_stats.join(percentile_values, "group", "left")
        .select("group.*", "*")
        .drop("group", "wanted")
    )


def _locate_ranks(
    binned: DataFrame,
    percentiles: Sequence[int],
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group with its totals and ``wanted``: each percentile's bin and rank within that bin."""
    count = col("count")
    group_window = Window.partitionBy("group")

    def locate_percentile(percentile: int) -> Column:
        rank = floor_div(col("size") * percentile + 99, 100) - col("below")
        location = struct(lit(percentile).alias("percent"), "bin", rank.alias("rank"))
        return F.max(when(rank.between(1, count), location))

    return (
        binned.groupBy("group", "bin")
        .agg(
            F.count("*").alias("rows"),
            F.count("value").alias("count"),
            F.max("value").alias("greatest"),
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        .withColumns(
            {
                "below": F.sum(count).over(group_window.orderBy("bin")) - count,
                "size": F.sum(count).over(group_window),
            }
        )
        .groupBy("group")
        .agg(
            *[F.sum(name).alias(name) for name in ("rows", *count_conditions)],
            F.max("greatest").alias("greatest"),
            array(*map(locate_percentile, percentiles)).alias("wanted"),
        )
    )
