import json

from cartwheel.quality.catalog_history import catalog_history_sales
from tests.support import at, line, order, values


def make_export(export_id: int, minutes: int, *items) -> dict:
    return {
        "export_id": export_id,
        "exported_at": at(minutes),
        "body": json.dumps(items),
    }


def test_line_items_join_to_catalog_version_valid_at_order_time(spark, data, out_dir):
    item_a = {"item_id": "a", "category": "Dairy", "price": 5}
    item_b = {"item_id": "b", "category": 3, "price": "5"}
    exports = [
        make_export(9, 0, item_a | {"price": 1}, item_a, item_b, {"item_id": 7}),
        make_export(1, 10, item_a | {"price": 99}),
        make_export(2, 10, item_a),
        make_export(3, 10) | {"body": '[{"item_id": "a"'},
        make_export(4, 20, item_a | {"price": 6}, {"item_id": "b"}),
        make_export(5, 30, item_a, "no object"),
    ]
    sales = [
        order(event_time=event_time, items_parsed=[line("a", 2, 10.0)])
        for event_time in (at(-1), at(0), at(20, -1), at(20))
    ]
    data.add(
        catalog_exports=exports,
        accepted_orders=[*sales, order(event_time=at(10), items_parsed=[line("b")])],
    )
    for _ in range(2):
        assert values(catalog_history_sales(spark, data.path, out_dir)) == [
            ("a", at(0), at(20), "Dairy", 5, 2, 4, 20.0),
            ("a", at(20), None, "Dairy", 6, 1, 2, 10.0),
            ("b", at(0), at(10), None, None, 0, 0, 0.0),
            ("b", at(20), None, None, None, 0, 0, 0.0),
        ]


def test_item_validity_periods_do_not_overlap(spark, any_data):
    periods = values(
        catalog_history_sales(spark, any_data), "item_id", "valid_from", "valid_to"
    )
    assert all(
        item_id != next_item_id or end <= next_start
        for (item_id, _, end), (next_item_id, next_start, _) in zip(
            periods, periods[1:]
        )
    )
