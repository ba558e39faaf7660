"""Deterministically shuffle rows into shards using a keyed Feistel permutation of global row numbers.

The permutation is computed arithmetically, which avoids sorting by a random key. The seed and row count are enough
to map a row to its slot or a slot back to its row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from cartwheel.llm.corpus import document_key
from cartwheel.llm.words import GOLDEN_GAMMA, mix64
from cartwheel.operators.joins import lookup_join
from cartwheel.session import materialize
from cartwheel.sources.tables import create_small_dataframe

FEISTEL_ROUNDS = 6
# ``monotonically_increasing_id`` stores the row offset in this many low bits and the partition ID in the bits above.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in ``[0, size)``.

    The network's domain is the smallest power of four that covers this range. Out-of-range results are permuted again
    until they are in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers. Slot ``s`` of shard ``k`` is position ``s * num_shards + k``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = mix64(np.full(FEISTEL_ROUNDS, self.seed % 2**64, np.uint64))
        return mix64(
            seeds + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _walk(
        self, numbers: Sequence[int] | np.ndarray, round_keys: np.ndarray
    ) -> np.ndarray:
        values = np.array(numbers, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to below {self.size} are permuted."
            )
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns. Shard sizes differ by at most one row; slots are contiguous.

    Rows are numbered from 0 by ``order``, which defaults to ID (nulls first) and then text hash, so the result is
    independent of input partitioning. Tied rows get consecutive numbers in arbitrary order. Every row gets a unique
    slot, including duplicates and rows with nulls.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered_df, row_count = _assign_row_numbers(
        docs, struct(*order) if order else document_key()
    )
    permutation = FeistelPermutation(row_count, seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    position = arrow_udf(permute, "bigint")("number")
    sharded_row = (
        col("row")
        .withField("row_number", col("number"))
        .withField("shard", (position % num_shards).cast("int"))
        .withField("slot", call_function("div", position, lit(num_shards)))
    )
    return numbered_df.select(sharded_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write Parquet to a new directory per shard. Reading a shard's files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def _assign_row_numbers(docs: DataFrame, sort_key: Column) -> tuple[DataFrame, int]:
    """Return each ``row`` with its global ``number``, and the row count. Only per-partition counts are collected.

    Ties are broken by input partition ID. The sorted rows are materialized before counting so that executor loss
    cannot change the numbering.
    """
    keyed_df = docs.select(
        struct("*").alias("row"),
        sort_key.alias("rank"),
        spark_partition_id().alias("origin"),
    )
    sorted_df = keyed_df.repartitionByRange("rank", "origin").sortWithinPartitions(
        "rank", "origin"
    )
    indexed_df = materialize(
        sorted_df.select("row", monotonically_increasing_id().alias("place"))
    )
    indexed_df = indexed_df.withColumn("part", shiftright("place", _ROW_OFFSET_BITS))
    counts = sorted(indexed_df.groupBy("part").count().collect())
    starts = list(accumulate((count for _, count in counts), initial=0))
    offsets = [
        (partition_id, start - (partition_id << _ROW_OFFSET_BITS), count)
        for (partition_id, count), start in zip(counts, starts)
    ]
    offsets_df = create_small_dataframe(
        docs.sparkSession, offsets, "part bigint, shift bigint, count bigint"
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["part"], matches="count")
    return (
        joined_df.select("row", (col("place") + col("shift")).alias("number")),
        starts[-1],
    )
