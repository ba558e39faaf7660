"""Explicit schemas for messages and tables. The library never infers a schema from external data."""

LINE_SCHEMA = "struct<item_id: string, quantity: int, line_total: double>"
PRICED_LINE_SCHEMA = (
    "struct<item_id: string, quantity: int, unit_price: int, line_total: double>"
)
POS_LINE_SCHEMA = "struct<product_id: string, product_name: string, category: string, quantity: int, price: decimal(10,2)>"


def _build_order_schema(event_time_type: str, line_fields: str) -> str:
    return (
        f"event_id string, event_type string, event_time {event_time_type}, order_id string, user_id string, "
        f"city string, zone string, {line_fields}, order_amount int, payment_method string, platform string"
    )


_TEXT_LINE_FIELDS = "items array<string>, item_count int"
_PARSED_LINE_FIELDS = f"items_parsed array<{LINE_SCHEMA}>, item_count int"
_LINE_COUNT_FIELDS = "items int, items_count int"
_EVENT_FIELDS = "event_id string, event_type string, event_time timestamp, ingestion_time timestamp, source_system string"

# JSON message schemas. Timestamps are ISO 8601 strings; the legacy schema has an integer instead of the lines array.
ORDER_MESSAGE_SCHEMA = _build_order_schema("string", _TEXT_LINE_FIELDS)
LEGACY_ORDER_MESSAGE_SCHEMA = _build_order_schema("string", _LINE_COUNT_FIELDS)
PROCESSED_MESSAGE_SCHEMA = (
    f"{LEGACY_ORDER_MESSAGE_SCHEMA}, ingest_time string, order_processed_time string"
)
ORDER_FIELDS = tuple(field.split()[0] for field in ORDER_MESSAGE_SCHEMA.split(", "))

TOPIC_SCHEMA = "msg_offset bigint, arrived_at timestamp, value string"
KEYED_TOPIC_SCHEMA = (
    "msg_offset bigint, arrived_at timestamp, msg_key string, value string"
)
CATALOG_ITEM_SCHEMA = "item_id string, category string, price int"
SQL_ORDER_SCHEMA = _build_order_schema("string", _PARSED_LINE_FIELDS)
ORDER_SERIES_SCHEMA = "time timestamp, order_count bigint"

TABLE_SCHEMAS = {
    "order_messages": TOPIC_SCHEMA,
    "processed_messages": KEYED_TOPIC_SCHEMA,
    "landed_orders": f"{_build_order_schema('timestamp', _TEXT_LINE_FIELDS)}, ingest_time timestamp",
    "accepted_orders": f"{_build_order_schema('timestamp', _PARSED_LINE_FIELDS)}, ingest_time timestamp",
    "processing_events": f"{_EVENT_FIELDS}, order_id string, processing_status string, processing_time_seconds int",
    "delivery_events": f"{_EVENT_FIELDS}, order_id string, delivery_status string, delivery_time_minutes int",
    "store_orders": (
        f"{_EVENT_FIELDS}, order_id string, customer_id string, city string, store_id string, payment_method string, "
        "order_channel string, total_amount decimal(10,2), discount_amount decimal(10,2), "
        f"order_items array<{POS_LINE_SCHEMA}>"
    ),
    "cart_lines": "order_id string, line_no int, item_id string, quantity int",
    "item_catalog": CATALOG_ITEM_SCHEMA,
    "catalog_exports": "export_id bigint, exported_at timestamp, body string",
    "stock_counts": "count_id bigint, counted_at timestamp, city string, zone string, item_id string, units int",
}

# Lakehouse bronze and silver layer schemas.
BRONZE_SCHEMA = f"msg_offset bigint, {TABLE_SCHEMAS['landed_orders']}, run int"
SILVER_SCHEMA = f"{BRONZE_SCHEMA}, items_parsed array<{LINE_SCHEMA}>, check_count int, has_negative_qty boolean, missing_payment_method boolean"
