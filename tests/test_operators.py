import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, nullifzero, when

from cartwheel.operators import joins
from cartwheel.operators.intervals import sum_interval_weights
from cartwheel.operators.percentiles import compute_distribution
from cartwheel.operators.series import build_sliding_windows
from cartwheel.sources.tables import create_small_dataframe
from tests.support import values


@pytest.mark.parametrize(
    ("length", "padded", "shared_end"),
    [(1, False, False), (9, False, True), (6, True, False)],
)
def test_sliding_windows_span_day_boundaries_and_empty_days(
    spark, length, padded, shared_end
):
    series = {
        "a": {-3: 1, 0: 2, 280: 3, 287: 4, 288: 0, 1200: 5},
        "short": {287: 7, 290: 8},
        None: {1199: 9},
    }
    points = [
        (key, slot, value)
        for key, slots in series.items()
        for slot, value in slots.items()
    ]
    df = create_small_dataframe(spark, points, "key string, slot bigint, value bigint")
    actual = values(build_sliding_windows(df, ["key"], length, padded, shared_end))
    warmup_slots = 0 if padded else length - 1
    assert actual == [
        (
            key,
            end,
            [series[key].get(slot, 0) for slot in range(end - length + 1, end + 1)],
        )
        for key in (None, "a", "short")
        for end in range(
            min(series[key]) + warmup_slots,
            (1200 if shared_end else max(series[key])) + 1,
        )
    ]


def test_interval_weights_match_brute_force_sum(spark):
    rng, expected = random.Random(2), Counter()
    starts = [rng.randrange(-300, 2000) for _ in range(60)]
    intervals = [
        (
            rng.choice(["a", None]),
            first,
            first + rng.choice([-1, 0, 5, 700]),
            rng.randrange(2),
        )
        for first in starts
    ]
    for key, first, last, weight in intervals:
        for slot in range(first, last + 1):
            expected[key, slot] += weight
    actual = values(
        sum_interval_weights(
            create_small_dataframe(
                spark, intervals, "key string, first bigint, last bigint, weight int"
            ),
            ["key"],
        )
    )
    assert {(key, slot): weight for key, slot, weight in actual} == dict(expected)
    assert len(actual) == len(expected)


def test_percentiles_match_nearest_rank_method(spark):
    rng, groups = random.Random(3), defaultdict(list)
    pairs = [
        (rng.choice(["a", "a", None]), rng.randrange(-40, 400)) for _ in range(500)
    ]
    pairs += [("hundred", value) for value in range(100)] + [
        ("one", 5),
        ("one", None),
        ("none", None),
    ]
    for key, value in pairs:
        groups[key].append(value)
    df = create_small_dataframe(spark, pairs, "key string, value bigint")
    actual = values(
        compute_distribution(
            df, ["key"], [1, 50, 99, 100], 16, {"negative": col("value") < 0}
        )
    )
    assert len(actual) == len(groups)
    for key, count, negative_count, max_value, *percentiles in actual:
        sorted_values = sorted(value for value in groups[key] if value is not None)
        assert (count, negative_count) == (
            len(groups[key]),
            sum(value < 0 for value in sorted_values),
        )
        assert max_value == max(sorted_values, default=None)
        ranks = [
            -(-len(sorted_values) * percent // 100) for percent in (1, 50, 99, 100)
        ]
        assert percentiles == [
            sorted_values[rank - 1] if sorted_values else None for rank in ranks
        ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_broadcast_and_salted_lookup_joins_match_plain_join(
    spark, monkeypatch, capsys, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    events_df = spark.range(300).select(
        nullifzero(col("id") % 3).alias("key"), (col("id") % 50).alias("n")
    )
    lookup_df = create_small_dataframe(
        spark, [(1, "x"), (7, "y"), (None, "z")], "key bigint, label string"
    )
    joined_df = joins.lookup_join(events_df, lookup_df, ["key"], how)
    assert values(joined_df) == values(events_df.join(lookup_df, "key", how))
    joined_df.explain()
    assert ("salt" in capsys.readouterr().out) == (broadcast_bytes == 0)


@pytest.mark.parametrize("matches", [None, "known"])
def test_only_hot_keys_are_salted(spark, monkeypatch, matches):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    salt_counts = []
    original_salted_join = joins._salted_join

    def spy_salted_join(df, lookup_df, keys, how, salts):
        salt_counts.extend(values(lookup_df.select("key", salts)))
        return original_salted_join(df, lookup_df, keys, how, salts)

    monkeypatch.setattr(joins, "_salted_join", spy_salted_join)
    events_df = spark.range(0, 210, 1, 6).select(
        when(col("id") < 200, 1).when(col("id") < 205, 2).alias("key")
    )
    lookup_df = create_small_dataframe(
        spark, [(1, 200), (2, 5), (3, 0)], "key int, known bigint"
    )
    joined_df = joins.hot_key_join(events_df, lookup_df, ["key"], "left", matches)
    assert values(joined_df) == values(events_df.join(lookup_df, "key", "left"))
    assert salt_counts == [(1, 4), (2, 1), (3, 1)]


@pytest.mark.parametrize(
    ("most_rows", "hot_keys"), [(9, set()), (5, {"a"}), (1, {"a", None})]
)
def test_split_by_key_skew_respects_threshold_and_hot_key_limit(
    spark, monkeypatch, most_rows, hot_keys
):
    monkeypatch.setattr(joins, "MOST_SALTED_KEYS", 2)
    events_df = create_small_dataframe(
        spark, [("a",)] * 9 + [(None,)] * 5 + [("b",)] * 3 + [("c",)], "key string"
    )
    non_skewed_df, skewed_df = joins.split_by_key_skew(events_df, ["key"], most_rows)
    assert set(values(skewed_df)) == hot_keys and not hot_keys & set(
        values(non_skewed_df)
    )
    assert values(non_skewed_df.union(skewed_df)) == values(events_df)
