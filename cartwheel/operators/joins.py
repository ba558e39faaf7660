"""Joins that handle key skew with broadcasting and salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

NUM_SALT_BUCKETS = 32
BROADCAST_BYTES = 16 * 2**20
# A key with more rows than this is split into enough salt buckets to keep each one below the limit.
ROWS_PER_SALT = 200_000
MOST_SALTED_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
) -> DataFrame:
    """Inner or left join a large batch or streaming DataFrame to a stored lookup table with few rows per key.

    A table whose files total at most ``BROADCAST_BYTES`` is broadcast, which avoids shuffling ``rows``. Otherwise the
    hot keys are salted. Hot keys cannot be known in advance for a stream, so streaming joins salt every key.
    """
    if estimate_size_in_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    if rows.isStreaming:
        return _salted_join(rows, lookup, keys, how, lit(NUM_SALT_BUCKETS))
    return hot_key_join(rows, lookup, keys, how, matches)


def hot_key_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
) -> DataFrame:
    """Run an inner or left join that salts the hot keys of ``rows`` and replicates only their ``lookup`` rows.

    ``matches`` names a ``lookup`` column holding each key's row count in ``rows``. If omitted, rows are counted first.
    """
    key_counts = (
        lookup.select(*keys, col(matches).alias("count"))
        if matches
        else rows.groupBy(*keys).count()
    )
    hot_keys = _get_hot_key_salts(key_counts, keys, ROWS_PER_SALT)
    rows, lookup = (side.join(hot_keys, list(keys), "left") for side in (rows, lookup))
    return _salted_join(rows, lookup, keys, how, coalesce("salts", lit(1))).drop(
        "salts"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int = 1000
) -> DataFrame:
    """Run a salted many-to-many inner join of distinct rows. Fan-out makes a key hot even at a low row count."""
    hot_keys = _get_hot_key_salts(left.groupBy(*keys).count(), keys, rows_per_task)
    with_salts = (side.join(hot_keys, list(keys), "left") for side in (left, right))
    return _salted_join(
        *with_salts, keys, "inner", coalesce("salts", lit(1)), xxhash64(*left.columns)
    ).drop("salts")


def split_by_key_skew(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those of regular keys and those of keys with more than ``max_rows``. No key appears in both."""
    is_hot = is_hot_key(rows, keys, max_rows)
    return rows.filter(~is_hot), rows.filter(is_hot)


def is_hot_key(rows: DataFrame, keys: Sequence[str], max_rows: int) -> Column:
    """Return a predicate for keys with more than ``max_rows`` in ``rows``, usable on any DataFrame with those columns.

    Keys are counted eagerly. Only the ``MOST_SALTED_KEYS`` most frequent can be hot, which bounds the number of key
    hashes collected to the driver regardless of input size.
    """
    key_hash = xxhash64(*keys)
    hot_keys = (
        rows.groupBy(key_hash.alias("code")).count().filter(col("count") > max_rows)
    )
    top_keys = hot_keys.orderBy(desc("count"), "code").limit(MOST_SALTED_KEYS).collect()
    return key_hash.isin([row.code for row in top_keys])


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a stored table this is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_hot_key_salts(
    key_counts: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the hottest keys with their salt bucket count as ``salts``. All other keys are joined unsalted."""
    return broadcast(
        key_counts.filter(col("count") > rows_per_salt)
        .groupBy(*keys)
        .agg(ceil(F.max("count") / rows_per_salt).alias("salts"))
        .orderBy(desc("salts"), *keys)
        .limit(MOST_SALTED_KEYS)
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salts: Column,
    lot: Column | None = None,
) -> DataFrame:
    """Join on the keys plus a salt derived from ``lot``, by default the partition id so exact duplicates spread too.

    Rows with a null join key never match, so they use ``lot`` without the modulo to avoid landing in a single task.
    """
    has_null_key = array_contains(array(*[col(key).isNull() for key in keys]), True)
    lot = spark_partition_id() if lot is None else lot
    salted_rows = rows.withColumn(
        "salt", when(has_null_key, lot).otherwise(pmod(lot, salts))
    )
    replicated_lookup = lookup.withColumn("salt", explode(sequence(lit(0), salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
