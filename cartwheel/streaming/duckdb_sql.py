"""DuckDB reference queries that the tests compare with each stream's output once all input is processed.

Columns derived from wall-clock time or from a distribution of delays are excluded.
"""

from cartwheel.quality.duckdb_sql import (
    CHECKED_ORDERS,
    LANDED_COLUMNS,
    json_int,
    json_object,
    with_validation_flags,
)
from cartwheel.reports.duckdb_sql import ORDER_LINES, ORDER_SERIES


def _parse_timestamp_sql(field: str) -> str:
    text = f"json_extract_string(doc, '$.{field}')"
    iso_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""try_cast(
        CASE WHEN regexp_full_match({text}, '{iso_pattern}') THEN {text} || 'Z'
             WHEN regexp_full_match({text}, '{iso_pattern}(Z|[+-]\d\d:\d\d)') THEN {text} END AS TIMESTAMPTZ) AS {field}"""


def _decode_topic_sql(topic: str) -> str:
    string_fields = (
        "event_id",
        "event_type",
        "order_id",
        "user_id",
        "city",
        "zone",
        "payment_method",
        "platform",
    )
    int_fields = ("item_count", "items_count", "order_amount")
    return f"""
        SELECT *, {", ".join(f"doc ->> '$.{name}' AS {name}" for name in string_fields)},
               {", ".join(f"{json_int('doc', name)} AS {name}" for name in int_fields)},
               {", ".join(map(_parse_timestamp_sql, ("event_time", "ingest_time", "order_processed_time")))},
               CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN doc ->> '$.items[*]' END AS items,
               {json_int("doc", "items")} AS items_number
        FROM (SELECT *, {json_object("value")} AS doc FROM {topic})
    """


DECODED_ORDERS = with_validation_flags(f"({_decode_topic_sql('order_messages')})")

ORDERS_WITH_EVENT_TIME = f"""
    SELECT msg_offset, event_id, event_type, event_time, order_id, user_id, city, zone, items, item_count,
           order_amount, payment_method, platform
    FROM ({DECODED_ORDERS})
"""

ORDERS_WITHOUT_TIME = f"SELECT * EXCLUDE (event_time) FROM ({ORDERS_WITH_EVENT_TIME})"

ORDERS_OF_LAST_TWO_HOURS = f"""
    {ORDERS_WITH_EVENT_TIME} WHERE arrived_at > (SELECT max(arrived_at) FROM order_messages) - INTERVAL 120 MINUTES
"""

_LEGACY_COLUMNS = (
    "msg_offset, event_id, event_type, event_time, order_id, user_id, city, zone, items_number AS items, "
    "items_count, order_amount, payment_method, platform"
)

LEGACY_ORDERS = f"SELECT {_LEGACY_COLUMNS} FROM ({DECODED_ORDERS})"

DECODED_PROCESSED_ORDERS = f"""
    SELECT {_LEGACY_COLUMNS}, ingest_time, order_processed_time FROM ({_decode_topic_sql("processed_messages")})
"""

QUEUED_FIELDS = f"""
    SELECT msg_offset, order_id AS msg_key, event_id, event_time, city, order_amount FROM ({DECODED_ORDERS})
"""

INVALID_MESSAGES = rf"""
    SELECT msg_offset, arrived_at, value,
           CASE WHEN value IS NULL OR regexp_full_match(value, '[ \t\r\n]*') THEN 'empty'
                WHEN NOT json_valid(value) THEN 'malformed' WHEN doc IS NULL THEN 'not_object'
                ELSE 'bad_event_time' END AS reason
    FROM ({DECODED_ORDERS}) WHERE event_time IS NULL
"""

VALID_ORDERS = f"""
    SELECT {LANDED_COLUMNS},
           [{{'item_id': line.item_id, 'quantity': line.quantity, 'line_total': line.line_total}} FOR line IN lines]
               AS items_parsed,
           len(items)::INT AS check_count, false AS has_negative_qty, false AS missing_payment_method
    FROM ({CHECKED_ORDERS}) WHERE valid
"""

HOURLY_VALIDATION_COUNTS = f"""
    SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour, count(*) AS messages, count(*) FILTER (valid) AS kept,
           count(*) FILTER (NOT valid) AS rejected, count(*) FILTER (NOT valid) / count(*) AS rejected_share
    FROM ({DECODED_ORDERS}) GROUP BY ALL
"""

DEDUPLICATED_ORDERS = f"""
    SELECT event_id, msg_offset, order_id, city, order_amount, event_time FROM ({DECODED_ORDERS})
    WHERE event_id IS NOT NULL QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY event_id)
"""

CLOSED_WINDOWS = f"""
    SELECT * FROM ({ORDER_SERIES})
    WHERE time + INTERVAL 5 MINUTES <= (SELECT max(event_time) FROM accepted_orders) - INTERVAL 10 MINUTES
"""

SLIDING_CITY_TOTALS = """
    SELECT window_start, window_start + INTERVAL 120 MINUTES AS window_end, city, count(order_id) AS total_orders
    FROM (SELECT city, order_id,
                 time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(unnest(range(0, 120, 5))) AS window_start
          FROM accepted_orders WHERE event_time IS NOT NULL)
    GROUP BY ALL
"""

HOURLY_CATEGORY_SALES = f"""
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour, category, count(*) AS line_count,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_total), 0) AS revenue
    FROM ({ORDER_LINES}) JOIN item_catalog USING (item_id) WHERE event_time IS NOT NULL GROUP BY ALL
"""

COMPLETED_CHAINS = """
    SELECT DISTINCT order_id, placed.event_time AS placed_time, packed.event_time AS processed_time,
           delivered.event_time AS delivered_time
    FROM accepted_orders placed JOIN processing_events packed USING (order_id)
    JOIN delivery_events delivered USING (order_id)
    WHERE processing_status = 'PACKED' AND delivery_status = 'DELIVERED'
      AND processed_time BETWEEN placed_time AND placed_time + INTERVAL 30 MINUTES
      AND delivered_time BETWEEN processed_time AND processed_time + INTERVAL 60 MINUTES
"""

LATEST_STATUSES = """
    WITH reports AS (
        SELECT order_id, 'processing' AS stage, processing_status AS status, event_time AS status_time
        FROM processing_events
        UNION ALL SELECT order_id, 'delivery', delivery_status, event_time FROM delivery_events
    )
    SELECT * FROM reports WHERE order_id IS NOT NULL AND status IS NOT NULL AND status_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_time DESC, stage, status DESC) = 1
"""

OVERDUE_ORDERS = """
    WITH placed AS (
        SELECT DISTINCT order_id, event_time AS placed_time, event_time + INTERVAL 1020 SECONDS AS deadline
        FROM accepted_orders WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    ),
    delivered AS (SELECT * FROM delivery_events WHERE delivery_status = 'DELIVERED' AND order_id IS NOT NULL)
    SELECT * FROM placed
    ANTI JOIN delivered ON delivered.order_id = placed.order_id AND event_time BETWEEN placed_time AND deadline
    WHERE deadline + INTERVAL 10 MINUTES < (SELECT max(placed_time) FROM placed)
      AND deadline + INTERVAL 10 MINUTES < (SELECT max(event_time) FROM delivered)
"""
