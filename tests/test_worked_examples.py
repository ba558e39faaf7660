"""Test reports on small synthetic datasets against hand-calculated results."""

import json
from datetime import date

from cartwheel.fulfilment import zones
from cartwheel.quality import catalog, feeds
from cartwheel.reports import customers, sales
from tests.support import (
    at,
    make_delivery_event,
    line,
    order,
    make_packing_event,
    values,
)

DAY = date(2025, 3, 1)


def test_rollup_counts_distinct_customers_across_zones(spark, data):
    data.add(
        accepted_orders=[
            order(order_amount=10),
            order(order_amount=None),
            order(zone="south", order_amount=30),
        ]
    )
    assert values(sales.sales_rollup(spark, data.path)) == [
        ("all", None, None, None, 3, 1, 40, 20.0),
        ("city", DAY, "A", None, 3, 1, 40, 20.0),
        ("day", DAY, None, None, 3, 1, 40, 20.0),
        ("zone", DAY, "A", "north", 2, 1, 10, 10.0),
        ("zone", DAY, "A", "south", 1, 1, 30, 30.0),
    ]


def test_max_order_gap_spans_hours_and_lowest_item_id_breaks_ties(spark, data):
    purchases = [(at(0), "b"), (at(50), "b"), (at(130), "a"), (None, "a")]
    data.add(
        accepted_orders=[
            order(event_time=time, items_parsed=[line(item)])
            for time, item in purchases
        ]
    )
    assert values(customers.customer_order_summary(spark, data.path)) == [
        ("u", 4, 20, at(0), at(130), 4800.0, "a")
    ]


def test_order_is_late_only_when_watermark_delay_is_exceeded(spark, data):
    times = [(0, 100), (100, 100), (90, 101), (89, 102), (39, 103)]
    data.add(
        accepted_orders=[
            order(event_time=at(placed), ingest_time=at(ingested))
            for placed, ingested in times
        ]
    )
    expected = {10: 2, 60: 1, 120: 0, 1440: 0}
    assert values(feeds.late_order_audit(spark, data.path)) == [
        (DAY, delay, 5, count) for delay, count in expected.items()
    ]


def test_open_order_interval_includes_start_and_excludes_end(spark, data):
    data.add(
        accepted_orders=[order(order_id="a"), order(order_id="b", event_time=at(1))],
        processing_events=[make_packing_event("b", at(11), "CANCELLED")],
        delivery_events=[make_delivery_event("a", at(10))],
    )
    open_orders = values(
        zones.zone_open_orders(spark, data.path), "time", "open_orders"
    )
    assert open_orders == [(at(0), 1), (at(5), 2), (at(10), 1)]


def test_wait_time_is_elapsed_time_minus_processing_and_delivery_time(spark, data):
    data.add(
        accepted_orders=[order(order_id="a"), order()],
        processing_events=[make_packing_event("a", at(3), processing_time_seconds=100)],
        delivery_events=[make_delivery_event("a", at(15), delivery_time_minutes=10)],
    )
    assert values(zones.zone_time_breakdown(spark, data.path)) == [
        ("A", "north", 2, 1, 80, 100, 120, 600)
    ]


def test_catalog_change_impact_applies_price_change_to_units_sold(spark, data):
    item = {"item_id": "item_1", "category": "Dairy", "price": 5}
    data.add(
        item_catalog=[item],
        catalog_exports=[
            {
                "export_id": 1,
                "exported_at": at(),
                "body": json.dumps([item | {"price": 7}]),
            }
        ],
        accepted_orders=[order(items_parsed=[line(quantity=3), line()])],
    )
    impact_df = catalog.catalog_change_impact(spark, data.path)
    assert values(impact_df) == [
        ("item_1", "changed", "Dairy", "Dairy", 5, 7, 2, 4, 8.0)
    ]
