"""Reference DuckDB SQL for the silver jobs and audits. The tests compare each job's output with these queries."""

from cartwheel.reports.duckdb_sql import ORDER_LINES


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_int(document: str, field: str) -> str:
    is_integer = f"json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(json_extract_string({document}, '$.{field}') AS INT) END"


def json_number(document: str, field: str) -> str:
    is_number = f"json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN json_extract_string({document}, '$.{field}')::DOUBLE END"


def with_validation_flags(orders: str) -> str:
    """Return SQL that selects orders with their parsed ``lines``, a flag per rule violation, and ``valid``."""
    return f"""
        SELECT *, coalesce(item_count <> len(lines), true) AS count_mismatch,
               coalesce(len([1 FOR line IN lines IF line.quantity < 0]) > 0, false) AS negative_qty,
               coalesce(len([1 FOR line IN lines IF line.quantity IS NULL]) > 0, false) AS unreadable_item,
               payment_method IS NULL AS missing_payment,
               NOT (count_mismatch OR negative_qty OR unreadable_item OR missing_payment) AS valid
        FROM (
            SELECT *, [{{'item_id': if(json_type(doc, '$.item_id') = 'VARCHAR', doc ->> '$.item_id', NULL),
                        'quantity': {json_int("doc", "quantity")},
                        'unit_price': {json_int("doc", "unit_price")},
                        'line_total': {json_number("doc", "line_total")}}}
                       FOR doc IN [{json_object("element")} FOR element IN items]] AS lines
            FROM {orders}
        )
    """


CHECKED_ORDERS = with_validation_flags("landed_orders")

LANDED_COLUMNS = (
    "event_id, event_type, event_time, order_id, user_id, city, zone, items, item_count, order_amount, "
    "payment_method, platform, ingest_time"
)

REJECTED_ORDERS = f"""
    SELECT {LANDED_COLUMNS},
           CASE WHEN coalesce(event_id, event_type, order_id, user_id, city, zone, payment_method, platform) IS NULL
                     AND event_time IS NULL AND items IS NULL AND item_count IS NULL AND order_amount IS NULL
                THEN ['malformed']
                ELSE list_where(['count_mismatch', 'negative_qty', 'unreadable_item', 'missing_payment'],
                                [count_mismatch, negative_qty, unreadable_item, missing_payment]) END AS reasons
    FROM ({CHECKED_ORDERS}) WHERE NOT valid
"""

DAILY_VIOLATIONS = f"""
    SELECT (ingest_time AT TIME ZONE 'UTC')::DATE AS day, city, count(*) AS total_rows,
           count(*) FILTER (missing_payment) AS missing_payment, count(*) FILTER (count_mismatch) AS count_mismatch,
           count(*) FILTER (negative_qty) AS negative_qty, count(*) FILTER (unreadable_item) AS unreadable_item,
           count(*) FILTER (list_count(totals) = len(totals)
                            AND abs(order_amount - coalesce(list_sum(totals), 0)) > 0.005) AS wrong_amount,
           count(*) FILTER (NOT valid) AS rejected, count(*) FILTER (NOT valid) / count(*) AS rejected_share
    FROM (SELECT *, [line.line_total FOR line IN lines] AS totals FROM ({CHECKED_ORDERS})) GROUP BY ALL
"""

UNRECONCILED_ORDERS = """
    SELECT event_id, order_id, order_amount,
           CASE WHEN list_count(totals) = len(totals) THEN coalesce(list_sum(totals), 0) END AS lines_total,
           order_amount - lines_total AS difference,
           CASE WHEN difference IS NULL THEN 'unverifiable' ELSE 'wrong_amount' END AS status
    FROM (SELECT *, [line.line_total FOR line IN items_parsed] AS totals FROM accepted_orders)
    WHERE difference IS NULL OR abs(difference) > 0.005
"""

MISCALCULATED_LINES = f"""
    SELECT event_id, order_id, position, line.item_id, line.quantity, line.unit_price, line.line_total,
           line.quantity::BIGINT * line.unit_price AS expected_total
    FROM (SELECT event_id, order_id, generate_subscripts(lines, 1)::INT AS position, unnest(lines) AS line
          FROM ({CHECKED_ORDERS}))
    WHERE abs(line.line_total - expected_total) > 0.005
"""

MESSAGE_FIELD_PROFILE = f"""
    WITH messages AS (
        SELECT 'order_messages' AS topic, msg_offset, arrived_at, value AS text FROM order_messages
        UNION ALL SELECT 'processed_messages', msg_offset, arrived_at, value FROM processed_messages
    ),
    members AS (
        SELECT topic, arrived_at, key AS field,
               CASE WHEN type LIKE '%BIGINT' THEN 'integer' WHEN type = 'DOUBLE' THEN 'float'
                    WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type
        FROM messages, json_each({json_object("text")})
        QUALIFY id = max(id) OVER (PARTITION BY topic, msg_offset, key)
    )
    SELECT topic, field, json_type, count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
           field IN ('event_id', 'event_type', 'event_time', 'order_id', 'user_id', 'city', 'zone', 'items',
                     'item_count', 'order_amount', 'payment_method', 'platform') AS declared
    FROM members GROUP BY topic, field, json_type
"""

INGESTION_LAGS = """
    WITH events AS (
        SELECT 'store_orders' AS feed, source_system, event_time, ingestion_time FROM store_orders
        UNION ALL SELECT 'processing_events', source_system, event_time, ingestion_time FROM processing_events
        UNION ALL SELECT 'delivery_events', source_system, event_time, ingestion_time FROM delivery_events
    )
    SELECT feed, source_system, (ingestion_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS event_count,
           count(*) - count(lag) AS untimed, count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 600) AS late,
           quantile_disc(lag, 0.5) AS median_lag, max(lag) AS max_lag
    FROM (SELECT *, (epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6 AS lag FROM events) GROUP BY ALL
"""

LATE_ORDERS = """
    WITH arrivals AS (
        SELECT ingest_time, event_time,
               max(event_time) OVER (ORDER BY ingest_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS frontier
        FROM accepted_orders WHERE event_time IS NOT NULL
    )
    SELECT (ingest_time AT TIME ZONE 'UTC')::DATE AS day, delay_minutes, count(*) AS total_rows,
           count(*) FILTER (event_time < frontier - to_minutes(delay_minutes)) AS late_rows
    FROM (SELECT *, unnest([10, 60, 120, 1440]) AS delay_minutes FROM arrivals) GROUP BY ALL
"""

LATEST_VALID_CATALOG = f"""
    WITH arrays AS MATERIALIZED (
        SELECT * FROM catalog_exports WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
    ),
    newest AS (
        SELECT body FROM arrays WHERE len([1 FOR kind IN json_type(body, '$[*]') IF kind <> 'OBJECT']) = 0
        ORDER BY exported_at DESC, export_id DESC LIMIT 1
    )
    SELECT item ->> '$.item_id' AS item_id, item ->> '$.category' AS category, {json_int("item", "price")} AS price
    FROM (SELECT unnest(json_extract(body, '$[*]')) AS item FROM newest)
"""

PENDING_CATALOG_CHANGES = f"""
    WITH entries AS (SELECT DISTINCT * FROM ({LATEST_VALID_CATALOG}) WHERE item_id IS NOT NULL),
    proposed AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS versions FROM entries
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY category NULLS FIRST, price NULLS FIRST) = 1
    ),
    sold AS (SELECT item_id, count(*) AS lines, sum(quantity)::BIGINT AS quantity FROM ({ORDER_LINES}) GROUP BY ALL)
    SELECT item_id,
           CASE WHEN versions > 1 THEN 'conflicting' WHEN listed.item_id IS NULL THEN 'added'
                WHEN versions IS NULL THEN 'removed' ELSE 'changed' END AS change,
           listed.category AS old_category, proposed.category AS new_category,
           listed.price AS old_price, proposed.price AS new_price,
           coalesce(lines, 0) AS line_count, coalesce(quantity, 0) AS units,
           units * (new_price::DOUBLE - old_price) AS revenue_change
    FROM item_catalog listed FULL JOIN proposed USING (item_id) LEFT JOIN sold USING (item_id)
    WHERE versions > 1 OR listed.category IS DISTINCT FROM proposed.category
       OR listed.price IS DISTINCT FROM proposed.price
"""

UNLISTED_ITEMS = f"""
    SELECT item_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(line_total), 0) AS revenue, min(event_time) AS first_seen
    FROM ({ORDER_LINES}) ANTI JOIN item_catalog USING (item_id) GROUP BY ALL
"""

PRICE_DISCREPANCIES = f"""
    SELECT item_id, price, count(*) AS line_count, count(*) FILTER (line_total - listed < -0.005) AS under_lines,
           count(*) FILTER (line_total - listed > 0.005) AS over_lines, sum(line_total) AS charged,
           sum(listed)::BIGINT AS at_list_price
    FROM (SELECT *, quantity::BIGINT * price AS listed FROM ({ORDER_LINES}) JOIN item_catalog USING (item_id))
    WHERE quantity IS NOT NULL AND line_total IS NOT NULL GROUP BY ALL
"""

FIRST_ARRIVALS = """
    SELECT event_id, ingest_time, event_time, order_id, order_amount, payment_method,
           CASE WHEN event_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY event_id) END AS copies
    FROM accepted_orders
    QUALIFY event_id IS NULL OR row_number() OVER (
        PARTITION BY event_id ORDER BY ingest_time, event_time, order_id, order_amount, payment_method) = 1
"""

SHARED_ORDER_IDS = """
    SELECT order_id, count(DISTINCT event_id) AS event_count, count(DISTINCT user_id) AS user_count,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM accepted_orders WHERE order_id IS NOT NULL GROUP BY ALL HAVING event_count > 1
"""

MERGED_VERSIONS = f"""
    WITH sides AS (
        SELECT event_id, true AS is_stored, ingest_time, order_amount, item_count FROM accepted_orders
        UNION ALL SELECT event_id, false, ingest_time, order_amount, item_count FROM ({CHECKED_ORDERS}) WHERE valid
    )
    SELECT event_id,
           CASE WHEN is_stored THEN 'unchanged' WHEN bool_or(is_stored) OVER (PARTITION BY event_id) THEN 'updated'
                ELSE 'inserted' END AS action,
           ingest_time, order_amount, item_count
    FROM sides WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ingest_time DESC, is_stored DESC, order_amount DESC, item_count DESC) = 1
"""

ORDERS_FROM_CARTS = """
    SELECT order_id,
           list({'item_id': item_id, 'quantity': quantity, 'unit_price': price, 'line_total': line_total}
                ORDER BY line_no, item_id, quantity) AS items,
           count(*)::INT AS item_count, coalesce(sum(line_total), 0)::BIGINT AS order_amount,
           (count(*) - count(line_total))::INT AS unpriced_lines
    FROM (SELECT *, quantity::BIGINT * price AS line_total FROM cart_lines LEFT JOIN item_catalog USING (item_id))
    WHERE order_id IS NOT NULL GROUP BY ALL
"""

CONFORMED_POS_ORDERS = """
    SELECT event_id, event_type, event_time, order_id, customer_id AS user_id, city, store_id,
           [{'item_id': line.product_id, 'quantity': line.quantity,
             'line_total': (line.quantity * line.price::DECIMAL(24,2))::DOUBLE}
            FOR line IN order_items] AS items_parsed,
           len(order_items)::INT AS item_count, trunc(total_amount)::INT AS order_amount, payment_method,
           order_channel AS platform, ingestion_time AS ingest_time
    FROM store_orders
"""

SPELLING_VARIANTS = """
    SELECT field, spelling, count(*) AS order_count,
           first(spelling) OVER (
               PARTITION BY field, lower(strip_accents(trim(spelling))) ORDER BY count(*) DESC, spelling
           ) AS usual_spelling
    FROM accepted_orders UNPIVOT (spelling FOR field IN (event_type, city, zone, payment_method, platform))
    GROUP BY field, spelling QUALIFY spelling <> usual_spelling
"""
