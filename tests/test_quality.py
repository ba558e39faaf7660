import json
from datetime import date
from pathlib import Path

import pytest

from cartwheel.quality import (
    audits,
    catalog,
    conform,
    duplicates,
    feeds,
    merge,
    quarantine,
    spellings,
)
from cartwheel.quality import duckdb_sql as sql
from cartwheel.quality.compaction import compact_orders
from cartwheel.sources.batch_tables import DatePartitionedTable
from cartwheel.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    line,
    order,
    rows,
    values,
)

REFERENCE_SQL = {
    audits.data_quality_daily: sql.DAILY_VIOLATIONS,
    audits.order_amount_reconciliation: sql.UNRECONCILED_ORDERS,
    audits.line_total_check: sql.MISCALCULATED_LINES,
    catalog.catalog_dimension_publish: sql.LATEST_VALID_CATALOG,
    catalog.unknown_catalog_items: sql.UNLISTED_ITEMS,
    catalog.catalog_price_check: sql.PRICE_DISCREPANCIES,
    catalog.catalog_change_impact: sql.PENDING_CATALOG_CHANGES,
    conform.cart_orders_nest: sql.ORDERS_FROM_CARTS,
    conform.store_orders_conform: sql.CONFORMED_POS_ORDERS,
    duplicates.order_events_dedup: sql.FIRST_ARRIVALS,
    duplicates.order_id_collisions: sql.SHARED_ORDER_IDS,
    feeds.message_schema_drift: sql.MESSAGE_FIELD_PROFILE,
    feeds.event_feed_lag: sql.INGESTION_LAGS,
    feeds.late_order_audit: sql.LATE_ORDERS,
    merge.silver_merge_upsert: sql.MERGED_VERSIONS,
    quarantine.silver_quarantine: sql.REJECTED_ORDERS,
    spellings.name_spelling_variants: sql.SPELLING_VARIANTS,
}


def make_landed_order(**overrides) -> dict:
    return order(**{"items": [json.dumps(line())]} | overrides)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, any_data, job):
    assert_matches_sql(job(spark, any_data), REFERENCE_SQL[job], any_data)


def test_union_of_silver_and_quarantine_equals_input(spark, awkward_data, folder):
    orders_df = read_table(spark, awkward_data, "landed_orders")
    silver_df, rejected_df = quarantine.split_orders(orders_df, folder)
    assert_same_rows(
        rows(
            silver_df.select(orders_df.columns).union(
                rejected_df.select(orders_df.columns)
            )
        ),
        rows(orders_df),
    )


def test_deduplication_returns_unmodified_input_rows(spark, awkward_data):
    orders_df = read_table(spark, awkward_data, "accepted_orders")
    assert (
        duplicates.first_arrivals(orders_df)
        .drop("copies")
        .exceptAll(orders_df)
        .isEmpty()
    )


def test_malformed_catalog_file_does_not_overwrite_dimension(spark, tmp_path, folder):
    catalog_json = json.dumps(
        [{"item_id": "item_1", "category": "Dairy", "price": 5}], indent=2
    )
    (tmp_path / "whole.json").write_text(catalog_json)
    (tmp_path / "cut.json").write_text(catalog_json[:-3])
    catalog.publish_catalog(
        catalog.read_catalog_files(spark, str(tmp_path / "whole.json")), folder
    )
    assert catalog.publish_catalog(
        catalog.read_catalog_files(spark, str(tmp_path / "cut.json")), folder
    ).isEmpty()
    assert values(spark.read.parquet(folder.path)) == [("item_1", "Dairy", 5)]


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, data, folder, stop_publishing
):
    data.add(
        accepted_orders=[
            order(event_id=event_id, ingest_time=at(5))
            for event_id in ("newer", "equal", "older", None)
        ],
        landed_orders=[
            make_landed_order(
                event_id=event_id, ingest_time=at(minutes), city="corrected"
            )
            for event_id, minutes in [
                ("newer", 6),
                ("equal", 5),
                ("older", 4),
                ("new", 0),
                (None, 0),
            ]
        ],
    )
    silver = merge.MergedOrders(folder)
    incoming_df = read_table(spark, data.path, "landed_orders")
    silver.store_history(read_table(spark, data.path, "accepted_orders"))

    stop_publishing("orders/batch_id=1")
    with pytest.raises(OSError):
        silver.merge(incoming_df)
    assert values(silver.orders.read(), "city") == ["A"] * 3

    silver.merge(incoming_df)
    files_before_rerun = sorted(Path(folder.path).rglob("*"))
    silver.merge(incoming_df)
    assert sorted(Path(folder.path).rglob("*")) == files_before_rerun
    assert values(
        silver.orders.read(), "event_id", "action", "city", "items_parsed"
    ) == [
        ("equal", "unchanged", "A", [line()]),
        ("new", "inserted", "corrected", [line()]),
        ("newer", "updated", "corrected", [line()]),
        ("older", "unchanged", "A", [line()]),
    ]
    assert values(silver.unidentified.read(), "city") == ["A", "corrected"]


def test_interrupted_compaction_preserves_all_rows(
    spark, awkward_data, folder, stop_publishing
):
    orders_df = read_table(spark, awkward_data, "accepted_orders")
    table = DatePartitionedTable(folder, orders_df.schema)
    for batch_id in range(2):
        table.append(orders_df, batch_id)

    single_day_report_df = compact_orders(table, [date(2025, 3, 1)])
    assert values(
        single_day_report_df, "event_date", "files_before", "files_after"
    ) == [(date(2025, 3, 1), 2, 1)]

    stop_publishing("event_date=2025-03-03")
    with pytest.raises(OSError):
        compact_orders(table)
    assert_same_rows(rows(table.read()), rows(orders_df) * 2)

    report_df = compact_orders(table)
    assert set(values(report_df, "files_after")) == {1}
    assert sum(values(report_df, "row_count")) == 2 * orders_df.count()
    assert_same_rows(rows(table.read()), rows(orders_df) * 2)


def test_spelling_variants_are_normalized_to_most_frequent_form(spark, data):
    cities = ["Téra", "Téra", "Te\u0301ra", "tera ", "Terra", None]
    data.add(accepted_orders=[order(city=city) for city in cities])
    variants_df = spellings.name_spelling_variants(spark, data.path)
    normalized_df = spellings.normalize_spellings(
        read_table(spark, data.path, "accepted_orders"), variants_df
    )
    assert values(normalized_df, "city") == [None, "Terra"] + ["Téra"] * 4
