"""Partition documents into cells small enough to fit in one task's memory."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from cartwheel.functions.columns import total
from cartwheel.llm.corpus import document_key, sanitized_text
from cartwheel.operators.joins import lookup_join
from cartwheel.session import materialize, get_shuffle_partitions

# Per-row overhead added to the text size, so empty documents also count toward the cell size.
ROW_BYTES = 256


@dataclass(frozen=True)
class DocumentCells:
    """Partitioned rows with columns ``document`` (the key), ``text`` and ``cell`` (an id in ``[0, count)``)."""

    rows: DataFrame
    count: int

    def grouped(self, df: DataFrame, id_col: str = "cell") -> GroupedData:
        """Group by an id in ``[0, count)``. Unlike hash partitioning, this spreads groups evenly across tasks."""
        return df.repartitionById(
            min(self.count, get_shuffle_partitions(df.sparkSession)), id_col
        ).groupBy(id_col)


def partition_into_cells(
    docs: DataFrame, cell_bytes: int, fewest: int = 1
) -> DocumentCells:
    """Assign documents to cells of about ``cell_bytes`` by hashing id and text, regardless of input partitioning.

    The exception is hot keys: duplicate rows that together exceed a quarter of a cell are distributed by row position.
    """
    rows = docs.select(document_key().alias("document"), "text").withColumn(
        "lot", xxhash64("document")
    )
    is_hot_key = (col("copies") > 1) & (col("bytes") > cell_bytes // 4)
    key_stats = materialize(
        rows.groupBy("lot")
        .agg(
            F.sum(zeroifnull(octet_length("text")) + ROW_BYTES).alias("bytes"),
            F.count("*").alias("copies"),
        )
        .groupBy(when(is_hot_key, col("lot")).alias("lot"))
        .agg(F.sum("bytes").alias("bytes"), F.sum("copies").alias("copies"))
    )
    total_bytes, num_hot_keys = key_stats.agg(total("bytes"), F.count("lot")).first()
    num_cells = max(fewest, math.ceil(total_bytes / cell_bytes))
    partition_hash = col("lot")
    if num_hot_keys:
        rows = rows.withColumn("position", monotonically_increasing_id())
        rows = lookup_join(rows, key_stats, ["lot"], "left", matches="copies")
        partition_hash = when(col("copies").isNull(), partition_hash).otherwise(
            xxhash64("position")
        )
    cell = pmod(partition_hash, lit(num_cells)).cast("int")
    return DocumentCells(
        rows.select("document", sanitized_text().alias("text"), cell.alias("cell")),
        num_cells,
    )
