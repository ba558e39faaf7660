from collections import Counter
from datetime import date, datetime
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from cartwheel.reports import customers, features, items, recent_orders, sales
from cartwheel.reports import duckdb_sql as sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    line,
    order,
    rows,
    sql_rows,
    values,
)

MINUTES_PER_DAY = 1440


def test_export_preserves_special_city_names_and_previous_runs(spark, data, out_dir):
    names = [
        None,
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "\\N",
        "#hash",
        "Şé",
    ]
    data.add(accepted_orders=[order(city=name) for name in names])
    for run_time in (at(120), at(125), datetime(2025, 3, 1, 2)):
        report_df = recent_orders.recent_city_orders_export(
            spark, data.path, out_dir, run_time
        )
    assert_same_rows(
        rows(report_df), [{"city": name, "total_orders": 1} for name in names]
    )
    run_dirs = sorted(
        path.name for path in Path(out_dir, "recent_city_orders").iterdir()
    )
    assert run_dirs == ["2025-03-01_02-00-00", "2025-03-01_02-05-00"]


def test_frequent_item_sets_match_brute_force_counts(spark, data):
    baskets = (
        [list("abcd")] * 6
        + [list("aab")]
        + [list("xy")] * 5
        + [list("bcdefghijk")]
        + [[]] * 587
    )
    data.add(
        accepted_orders=[
            order(items_parsed=[line(item) for item in basket]) for basket in baskets
        ]
    )
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 11)
        for subset in combinations(sorted(set(basket)), size)
    )
    actual = {
        tuple(row["item_ids"]): row["baskets"]
        for row in rows(items.frequent_item_sets(spark, data.path))
    }
    assert actual == {subset: count for subset, count in counts.items() if count >= 6}


def test_customer_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    visits_df = spark.range(120_000).select(
        lit("A").alias("city"),
        timestamp_seconds(col("id") % 2 * 86_400).alias("event_time"),
        (col("id") % 90_001).cast("string").alias("user_id"),
    )
    estimates = values(
        customers.estimate_active_customers(visits_df),
        "day",
        "daily_customers",
        "weekly_customers",
    )
    assert [count for row in estimates for count in row[1:]] == pytest.approx(
        [60_000] * 3 + [90_001], rel=0.03
    )
    with_duplicates_df = customers.estimate_active_customers(
        visits_df.union(visits_df).repartition(3)
    )
    assert (
        values(with_duplicates_df, "day", "daily_customers", "weekly_customers")
        == estimates
    )


def test_amount_quantiles_are_within_rank_error_bound(spark, any_data):
    groups = sql_rows(
        "SELECT city, event_time::DATE AS day, list(order_amount) AS amounts FROM accepted_orders "
        "WHERE order_amount IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL",
        any_data,
    )
    actual = {
        (row["city"], row["day"]): row
        for row in rows(sales.order_amount_quantiles_approx(spark, any_data))
    }
    assert len(actual) == len(groups)
    for group in groups:
        row, amounts = actual[group["city"], group["day"]], group["amounts"]
        assert row["order_count"] == len(amounts)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts) / len(amounts)
                <= percentile / 100 + 0.005
            )
            assert (
                sum(amount <= estimate for amount in amounts) / len(amounts)
                >= percentile / 100 - 0.005
            )


@pytest.mark.parametrize(
    "busy_from", [0, 5, 1000], ids=["all busy", "some busy", "none busy"]
)
def test_features_are_independent_of_hot_key_thresholds(
    spark, data, monkeypatch, busy_from
):
    """Cover a high-volume half hour between low-volume ones, duplicates, tied ingest times and nulls in each column."""
    monkeypatch.setattr(features, "BUSY_CUSTOMER_ORDERS", busy_from)
    monkeypatch.setattr(features, "BUSY_ZONE_ORDERS", busy_from)
    basket = [line("a"), line("a"), line("b"), line(None), None]
    arrivals = [
        at(-1),
        at(0),
        at(30),
        at(30),
        at(30, 1),
        at(45),
        at(59),
        at(60),
        at(60, 1),
        at(200),
    ]
    orders = [
        order(user_id="guest", ingest_time=time, items_parsed=basket[i % 6 :])
        for i, time in enumerate(arrivals)
    ]
    orders += [
        order(ingest_time=at(31), items_parsed=basket, order_amount=2**31 - 1)
    ] * 2
    orders += [
        order(items_parsed=[], order_amount=None),
        order(ingest_time=at(100), items_parsed=[]),
    ]
    orders += [order(ingest_time=at(61), items_parsed=[line("b"), line("c")])]
    nullable_cols = [
        "event_id",
        "order_id",
        "user_id",
        "city",
        "zone",
        "ingest_time",
        "items_parsed",
        "order_amount",
    ]
    orders += [
        order(user_id="", ingest_time=at(40 + i)) | {name: None}
        for i, name in enumerate(nullable_cols)
    ]
    data_dir = data.add(accepted_orders=orders)
    assert_matches_sql(
        features.order_feature_table(spark, data_dir), sql.ORDER_FEATURES, data_dir
    )


@pytest.mark.parametrize(
    "busy_from", [0, 4, 1000], ids=["all busy", "some busy", "none busy"]
)
def test_feature_lookback_crosses_skewed_time_bucket_boundaries(
    spark, data, monkeypatch, busy_from
):
    """Cover two hot time buckets between low-volume ones, plus skew on null user, city, zone and ingest time keys."""
    monkeypatch.setattr(features, "BUSY_ZONE_ORDERS", busy_from)
    offsets = [(-30, -1), (-30, 0), (0, -1), (0, 0), (30, -1), (30, 0)]
    orders = [
        order(ingest_time=at(bound + mins, micros))
        for bound in range(0, 601, 120)
        for mins, micros in offsets
    ]
    orders += [order(ingest_time=at(minute)) for minute in (130, 235, 300)] * 20
    orders += [order(zone="south", ingest_time=at(minute)) for minute in (235, 240)]
    orders += [
        order(ingest_time=at(235)) | {name: None}
        for name in ("user_id", "city", "zone", "ingest_time")
    ] * 25
    data_dir = data.add(accepted_orders=orders)
    assert_matches_sql(
        features.order_feature_table(spark, data_dir), sql.ORDER_FEATURES, data_dir
    )
