"""Aggregate overlapping intervals per time slot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from cartwheel.functions.columns import floor_div
from cartwheel.functions.times import SLOTS_PER_DAY


def sum_interval_weights(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``weight`` per key and covered ``slot``, where each interval spans ``first`` to ``last`` inclusive.

    Uses a sweep line: each interval emits a positive delta at its start and a negative one after its end, so its length
    barely affects the cost. Deltas are pre-aggregated before the shuffle, and intervals are split at midnight, so each
    running sum covers only one day of one key.
    """
    first = col("first")
    last = col("last")
    weight = col("weight")
    slot = col("slot")
    day_start = col("day") * SLOTS_PER_DAY
    start_delta = struct(
        greatest(first, day_start).alias("slot"), lit(1).alias("covers"), weight
    )
    end_delta = struct(
        least(last + 1, day_start + SLOTS_PER_DAY).alias("slot"),
        lit(-1).alias("covers"),
        (-weight).alias("weight"),
    )
    deltas = (
        intervals.filter(first <= last)
        .withColumn(
            "day",
            explode(
                sequence(
                    floor_div(first, SLOTS_PER_DAY), floor_div(last, SLOTS_PER_DAY)
                )
            ),
        )
        .select(*keys, "day", inline(array(start_delta, end_delta)))
        .groupBy(*keys, "day", "slot")
        .agg(F.sum("covers").alias("covers"), F.sum("weight").alias("weight"))
    )
    day_window = Window.partitionBy(*keys, "day").orderBy("slot")
    running_totals = deltas.select(
        *keys,
        slot,
        lead(slot).over(day_window).alias("next_step"),
        F.sum("covers").over(day_window).alias("covers"),
        F.sum("weight").over(day_window).alias("weight"),
    )
    covered = running_totals.filter(col("covers") > 0)
    return covered.select(
        *keys, explode(sequence(slot, col("next_step") - 1)).alias("slot"), "weight"
    )
