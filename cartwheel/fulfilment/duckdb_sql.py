"""DuckDB reference queries that the tests compare against the fulfilment jobs' output."""

PLACED_ORDERS = """
    SELECT order_id, event_time AS placed_time, city, zone FROM accepted_orders
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, city, zone) = 1
"""

KNOWN_ORDERS = """
    SELECT order_id, min(event_time) AS placed_time FROM accepted_orders WHERE order_id IS NOT NULL GROUP BY ALL
"""

STAGE_TIMES = f"""
    SELECT *, (epoch_us(processed_time) - epoch_us(placed_time)) / 1e6 AS processing_seconds,
           (epoch_us(delivered_time) - epoch_us(processed_time)) / 1e6 AS delivery_seconds,
           (epoch_us(delivered_time) - epoch_us(placed_time)) / 1e6 AS total_seconds
    FROM ({KNOWN_ORDERS})
    LEFT JOIN (SELECT order_id, min(event_time) AS processed_time FROM processing_events
               WHERE processing_status = 'PACKED' GROUP BY ALL) USING (order_id)
    LEFT JOIN (SELECT order_id, min(event_time) AS delivered_time FROM delivery_events
               WHERE delivery_status = 'DELIVERED' GROUP BY ALL) USING (order_id)
"""

OUTCOME_FUNNEL = f"""
    SELECT (placed_time AT TIME ZONE 'UTC')::DATE AS day, city, count(*) AS placed,
           count(*) FILTER ('PACKED' IN by_store) AS packed, count(*) FILTER ('CANCELLED' IN by_store) AS cancelled,
           count(*) FILTER ('DELIVERED' IN by_rider) AS delivered, count(*) FILTER ('FAILED' IN by_rider) AS failed,
           count(*) FILTER ('RETURNED' IN by_rider) AS returned,
           count(*) FILTER (by_store IS NULL AND by_rider IS NULL) AS silent
    FROM ({PLACED_ORDERS})
    LEFT JOIN (SELECT order_id, list(processing_status) AS by_store
               FROM processing_events GROUP BY ALL) USING (order_id)
    LEFT JOIN (SELECT order_id, list(delivery_status) AS by_rider
               FROM delivery_events GROUP BY ALL) USING (order_id)
    GROUP BY ALL
"""

INVALID_EVENTS = f"""
    WITH reports AS (
        SELECT 'processing_events' AS feed, event_id, order_id, event_time FROM processing_events
        UNION ALL SELECT 'delivery_events', event_id, order_id, event_time FROM delivery_events
    ),
    packed AS (SELECT DISTINCT order_id FROM processing_events WHERE processing_status = 'PACKED')
    SELECT reports.*,
           CASE WHEN reports.order_id IS NULL THEN 'no_order_id' WHEN known.order_id IS NULL THEN 'unknown_order'
                WHEN event_time < placed_time THEN 'before_order'
                WHEN feed = 'delivery_events' AND packed.order_id IS NULL THEN 'never_packed' END AS problem
    FROM reports LEFT JOIN ({KNOWN_ORDERS}) known USING (order_id) LEFT JOIN packed USING (order_id)
    WHERE problem IS NOT NULL
"""

DELIVERY_TIME_PERCENTILES = f"""
    WITH durations AS (
        SELECT city, zone, order_id, min(epoch_us(event_time) - epoch_us(placed_time)) / 1e6 AS duration
        FROM ({PLACED_ORDERS}) JOIN delivery_events USING (order_id)
        WHERE delivery_status = 'DELIVERED' AND event_time >= placed_time GROUP BY ALL
    ),
    ranked AS (
        SELECT *, 100 * row_number() OVER (PARTITION BY city, zone ORDER BY duration) AS place,
               count(*) OVER (PARTITION BY city, zone) AS size
        FROM durations
    )
    SELECT city, zone, count(*) AS deliveries, min(duration) FILTER (place >= 50 * size) AS p50,
           min(duration) FILTER (place >= 90 * size) AS p90, min(duration) FILTER (place >= 99 * size) AS p99,
           count(*) FILTER (duration <= 1020) / count(*) AS on_time_share
    FROM ranked GROUP BY ALL
"""

OPEN_ORDERS = f"""
    WITH closings AS (
        SELECT order_id, event_time FROM processing_events WHERE processing_status = 'CANCELLED'
        UNION ALL SELECT order_id, event_time FROM delivery_events WHERE delivery_status IN ('DELIVERED', 'RETURNED')
    ),
    spans AS (
        SELECT city, zone, placed_time,
               least(min(event_time) FILTER (event_time >= placed_time), placed_time + INTERVAL 120 MINUTES) AS closed
        FROM ({PLACED_ORDERS}) LEFT JOIN closings USING (order_id) GROUP BY order_id, city, zone, placed_time
    )
    SELECT city, zone, time, count(*) AS open_orders
    FROM (SELECT *, unnest(generate_series(time_bucket(INTERVAL 5 MINUTES, placed_time), closed, INTERVAL 5 MINUTES))
                    AS time FROM spans)
    WHERE time >= placed_time AND time < closed GROUP BY ALL
"""

LABELLED_RIDES = f"""
    SELECT order_id, min(delivery_time_minutes) AS actual_minutes,
           placed_time > (SELECT max(event_time) FROM accepted_orders) - INTERVAL 48 HOURS AS held_out
    FROM ({PLACED_ORDERS}) JOIN delivery_events USING (order_id)
    WHERE delivery_status = 'DELIVERED' AND delivery_time_minutes BETWEEN 1 AND 240 GROUP BY order_id, placed_time
"""

TIME_BREAKDOWN = f"""
    WITH timed AS (
        SELECT *, processing_seconds >= 0 AND delivery_seconds >= 0 AND packing + riding IS NOT NULL AS usable
        FROM ({PLACED_ORDERS}) JOIN ({STAGE_TIMES}) USING (order_id)
        LEFT JOIN (SELECT order_id, min(processing_time_seconds) AS packing FROM processing_events
                   WHERE processing_status = 'PACKED' AND processing_time_seconds BETWEEN 1 AND 3600
                   GROUP BY ALL) USING (order_id)
        LEFT JOIN (SELECT order_id, 60 * min(delivery_time_minutes) AS riding FROM delivery_events
                   WHERE delivery_status = 'DELIVERED' AND delivery_time_minutes BETWEEN 1 AND 240
                   GROUP BY ALL) USING (order_id)
    )
    SELECT city, zone, count(*) AS placed, count(*) FILTER (usable) AS measured,
           avg(processing_seconds - packing) FILTER (usable) AS queue_seconds,
           avg(packing) FILTER (usable) AS packing_seconds,
           avg(delivery_seconds - riding) FILTER (usable) AS handover_seconds,
           avg(riding) FILTER (usable) AS riding_seconds
    FROM timed GROUP BY ALL
"""
