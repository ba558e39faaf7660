"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cartwheel.operators.joins import lookup_join
from cartwheel.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` in the (``left``, ``right``) edge list, ignoring self-loops.

    Each iteration labels every node with its minimum neighbour under a new random ordering, then contracts nodes that
    share a label. The graph shrinks by a constant fraction each time, so even long chains converge in few iterations.
    Each iteration is materialized in the shared directory; no edges or labels are collected to the driver.
    """
    left, right = col("left"), col("right")
    edges = edges.select(left, right).filter(left != right)
    label_maps = []
    for seed in count():
        ranks = [
            struct(xxhash64(node, lit(seed)).alias("lot"), node.alias("end"))
            for node in (left, right)
        ]
        endpoints = edges.select(
            explode(array(left, right)).alias("node"), least(*ranks).alias("lowest")
        )
        label_maps.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("lowest")["end"].alias("label"))
            )
        )
        merged = _relabel_nodes(
            _relabel_nodes(edges, "left", label_maps[-1]), "right", label_maps[-1]
        ).filter(left != right)
        ordered = merged.select(
            least(left, right).alias("left"), greatest(left, right).alias("right")
        )
        edges = materialize(ordered.distinct())
        if edges.isEmpty():
            break
    labels = label_maps.pop()
    while label_maps:
        labels = materialize(_relabel_nodes(label_maps.pop(), "label", labels))
    return labels


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("new"))
    return (
        lookup_join(df, lookup, [column], "left")
        .withColumn(column, coalesce("new", column))
        .select(df.columns)
    )
