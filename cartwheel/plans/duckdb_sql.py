"""Reference DuckDB SQL for the pipelines. The tests compare each job's output with these queries."""

from cartwheel.quality.duckdb_sql import CONFORMED_POS_ORDERS
from cartwheel.streaming.duckdb_sql import DECODED_ORDERS

GOLD_TOTALS = f"""
    WITH silver AS (
        SELECT * FROM ({DECODED_ORDERS}) WHERE valid
        QUALIFY event_id IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY event_id)
    ),
    sold AS (SELECT city, unnest(lines).item_id AS item_id FROM silver)
    SELECT 'city' AS gold_table, city AS name, NULL::TIMESTAMPTZ AS time, count(*) AS total FROM sold GROUP BY city
    UNION ALL
    SELECT 'category', category, NULL, count(*) FROM sold JOIN item_catalog USING (item_id) GROUP BY category
    UNION ALL
    SELECT 'series', NULL, time_bucket(INTERVAL 5 MINUTES, event_time) AS time, count(*) FROM silver
    WHERE event_time IS NOT NULL GROUP BY time
"""

LAYER_ROW_COUNTS = f"""
    WITH orders AS ({DECODED_ORDERS}),
    layers AS (
        SELECT 'bronze' AS layer, count(*) AS n FROM orders
        UNION ALL SELECT 'silver', count(*) FROM orders WHERE valid
        UNION ALL SELECT 'series', count(DISTINCT time_bucket(INTERVAL 5 MINUTES, event_time)) FROM orders WHERE valid
    )
    SELECT layer, n AS rows_before, 0::BIGINT AS rows_after_reset, n AS rows_rebuilt FROM layers
"""

DELIVERED_PASSTHROUGH_FIELDS = (
    f"SELECT msg_offset, event_id, order_id, city, event_time FROM ({DECODED_ORDERS})"
)

PUBLISHED_POS_ORDERS = f"""
    SELECT event_id, event_type, event_time, order_id, user_id, city, store_id AS zone, item_count, order_amount,
           payment_method, platform, order_id AS msg_key, items_parsed
    FROM ({CONFORMED_POS_ORDERS})
"""

REPAIRED_ORDERS = f"""
    SELECT msg_offset, event_id, arrived_at AS event_time, order_id, city, zone, order_amount,
           list_where(['count_mismatch', 'negative_qty', 'unreadable_item', 'missing_payment'],
                      [count_mismatch, negative_qty, unreadable_item, missing_payment]) AS reasons
    FROM ({DECODED_ORDERS}) AS decoded WHERE doc IS NOT NULL AND decoded.event_time IS NULL
"""
