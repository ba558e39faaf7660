"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartwheel.forecasting import local_models, samples
from cartwheel.fulfilment import events, progress, zones
from cartwheel.quality import duplicates, merge
from cartwheel.reports import customers, features, items, recent_orders
from cartwheel.session import default_settings
from cartwheel.sources.tables import read_table
from tests.support import at


@pytest.fixture
def plan_of(capsys):
    def explain(query: DataFrame | StreamingQuery) -> str:
        query.explain("formatted" if isinstance(query, DataFrame) else False)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def orders(spark, given_data) -> DataFrame:
    return read_table(spark, given_data, "accepted_orders")


def list_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_lookback_filter_is_pushed_down_to_scan(plan_of, orders):
    assert "GreaterThanOrEqual(event_time," in plan_of(
        recent_orders.count_recent_orders(orders, at())
    )


@pytest.mark.parametrize("follow", [progress.stage_times, events.placed_orders])
def test_three_feeds_are_combined_in_one_shuffle_without_join(
    spark, given_data, plan_of, follow
):
    operators = list_operators(plan_of(follow(*events.read_feeds(spark, given_data))))
    assert operators.count("Exchange") == 1
    assert not any("Join" in name for name in operators)


@pytest.mark.parametrize(
    "reduce_copies",
    [duplicates.first_arrivals, duplicates.shared_order_ids, merge.latest_versions],
)
def test_duplicates_are_reduced_before_shuffle(plan_of, orders, reduce_copies):
    operators = list_operators(plan_of(reduce_copies(orders)))
    assert operators[operators.index("Exchange") - 1] in (
        "HashAggregate",
        "SortAggregate",
        "WindowGroupLimit",
    )


def test_zone_series_is_hash_partitioned_by_day(plan_of, orders):
    assert re.search(
        r"hashpartitioning\(city#\d+, zone#\d+, block#",
        plan_of(samples.build_zone_samples(orders)),
    )


def test_order_features_shuffle_ids_and_items_once_each(spark, plan_of, orders):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(features.order_features(orders))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    id_shuffles, item_shuffles = (
        [columns for columns in shuffle_inputs if name in columns]
        for name in ("event_id#", "items#")
    )
    assert len(id_shuffles) == len(item_shuffles) == 1 and id_shuffles != item_shuffles


def test_order_features_reuse_full_row_shuffle_for_zone_counts(spark, plan_of, orders):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(features.order_features(orders))
    assert re.search(
        r"Window\nInput .*event_id#.*\nArguments: .*windowspecdefinition\([^)]*zone#",
        plan,
    )
    assert list_operators(plan).count("Exchange") == 3
    assert "BroadcastExchange" not in list_operators(plan)


@pytest.mark.parametrize(
    "job",
    [
        customers.customer_order_summary,
        items.heavy_zone_items_approx,
        items.top_items,
        local_models.zone_demand_forecast,
        progress.orphan_fulfilment_events,
        recent_orders.recent_city_orders_backfill,
        zones.zone_open_orders,
    ],
)
def test_job_avoids_unbounded_broadcasts_cross_joins_and_row_wise_python_udfs(
    spark, given_data, plan_of, job
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        operators = list_operators(plan_of(job(spark, given_data)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not [
        name
        for name in operators
        if name.startswith(("BroadcastNestedLoop", "Cartesian", "BatchEvalPython"))
    ]
    non_filter_operators = [name for name in operators if name != "Filter"]
    broadcast_sources = {
        source
        for source, name in zip(non_filter_operators, non_filter_operators[1:])
        if name == "BroadcastExchange"
    }
    assert broadcast_sources <= {
        "TakeOrderedAndProject"
    }, "only the list of hot keys, whose length is limited, may be sent"
