"""Generate candidate pairs of groups from a token-group matrix, as rows of ``left`` and ``right`` group ids.

A group is one ``part`` of the sets that share an ``anchor``. Its ``family`` is null unless all its members are known
to be in the same connected component. Groups in the same family do not need to be compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    shiftright,
    when,
    xxhash64,
)

from cartwheel.operators.joins import many_to_many_join
from cartwheel.session import materialize, get_shuffle_partitions


def group_id(part: Column | str = "part") -> Column:
    return xxhash64("anchor", part)


def meeting_pairs(groups: DataFrame) -> DataFrame:
    """Return the distinct pairs of groups that share a rare token."""
    probe_tokens = groups.select(
        group_id().alias("left"), explode("probing").alias("token")
    )
    index_tokens = groups.select(
        group_id().alias("right"), explode("indexed").alias("token")
    )
    return _deduplicate_pairs(
        probe_tokens.join(index_tokens, "token").filter(col("left") != col("right"))
    )


def spanning_pairs(groups: DataFrame) -> DataFrame:
    """Return about one pair per group: a binary tree over each anchor's parts, plus roots that share a rare token."""
    tree_edges = groups.filter(col("part") > 0).select(
        group_id(), group_id(shiftright("part", 1))
    )
    return meeting_pairs(groups.filter(col("part") == 0)).union(tree_edges)


def unrelated_pairs(groups: DataFrame) -> DataFrame:
    """Return a superset of the ``meeting_pairs`` whose groups are not in the same family.

    Groups with the same family and anchor are collapsed into one block before the token join, so pairs within a block
    are never generated.
    """
    block_key = when(col("family").isNull(), group_id()).otherwise(col("anchor"))

    def explode_tokens(tokens_col: str, side: str) -> DataFrame:
        family = coalesce("family", group_id()).alias(f"{side}_family")
        return groups.select(
            block_key.alias(side), family, explode(tokens_col).alias("token")
        ).distinct()

    candidates = explode_tokens("probing", "left").join(
        explode_tokens("indexed", "right"), "token"
    )
    pairs = _deduplicate_pairs(
        candidates.filter(col("left_family") != col("right_family"))
    )
    for side in ("left", "right"):
        parts = groups.select(block_key.alias("block"), group_id().alias(side))
        pairs = many_to_many_join(
            materialize(pairs).withColumnRenamed(side, "block"), parts, ["block"]
        ).drop("block")
    return pairs


def repartition_pairs(pairs: DataFrame) -> DataFrame:
    """Repartition pairs so Spark does not coalesce them into one task; they are small but expensive to compare."""
    return pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "left", "right"
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()
