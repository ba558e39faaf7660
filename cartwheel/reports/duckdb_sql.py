"""Plain DuckDB SQL reference queries for the reports. Tests compare job output against their results."""

ORDER_LINES = """
    SELECT * EXCLUDE (line), line.item_id, line.quantity, line.line_total
    FROM (SELECT order_id, user_id, city, zone, event_time, ingest_time, unnest(items_parsed) AS line
          FROM accepted_orders)
"""

LINES_PER_CITY = (
    f"SELECT city, count(*) AS count_per_city FROM ({ORDER_LINES}) GROUP BY ALL"
)

LINES_PER_ARRIVAL_DAY_AND_CITY = f"""
    SELECT (ingest_time AT TIME ZONE 'UTC')::DATE AS run_day, city, count(*) AS count_per_city
    FROM ({ORDER_LINES}) GROUP BY ALL
"""

SALES_PER_CITY_AND_CATEGORY = f"""
    SELECT city, category, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(line_total), 0) AS revenue
    FROM ({ORDER_LINES}) JOIN item_catalog USING (item_id) GROUP BY ALL
"""

ORDERS_PER_LOCAL_HOUR = """
    SELECT city, clock::DATE AS local_date, hour(clock)::INT AS local_hour, count(*) AS order_count,
           coalesce(sum(order_amount), 0)::BIGINT AS amount
    FROM (SELECT *, event_time AT TIME ZONE 'Asia/Kolkata' AS clock FROM accepted_orders)
    WHERE clock IS NOT NULL GROUP BY ALL
"""

PAYMENT_SHARES = """
    SELECT city, platform, payment_method, count(*) AS order_count, coalesce(sum(order_amount), 0)::BIGINT AS amount,
           count(*) / sum(count(*)) OVER (PARTITION BY city, platform) AS share
    FROM accepted_orders GROUP BY city, platform, payment_method
"""

RECENT_ORDERS_PER_CITY = """
    SELECT city, count(order_id) AS total_orders FROM accepted_orders
    WHERE event_time >= (SELECT max(ingest_time) FROM accepted_orders) - INTERVAL 120 MINUTES GROUP BY ALL
"""

RECENT_ORDERS_PER_PAST_RUN = """
    WITH span AS (SELECT min(ingest_time) AS earliest, max(ingest_time) AS latest FROM accepted_orders),
    runs AS (
        SELECT earliest,
               unnest(generate_series(time_bucket(INTERVAL 5 MINUTES, earliest), latest, INTERVAL 5 MINUTES))
                   AS run_time
        FROM span
    )
    SELECT run_time, city, count(order_id) AS total_orders
    FROM runs JOIN accepted_orders ON ingest_time <= run_time AND event_time >= run_time - INTERVAL 120 MINUTES
    WHERE run_time >= earliest GROUP BY ALL
"""

MOST_ORDERED_ITEMS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank, item_id, category,
           count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM ({ORDER_LINES}) LEFT JOIN item_catalog USING (item_id)
    WHERE item_id IS NOT NULL GROUP BY item_id, category QUALIFY rank <= 20
"""

BEST_SELLERS_PER_CITY = f"""
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY units DESC, item_id)::INT AS rank, item_id, units,
           line_count
    FROM (SELECT city, item_id, coalesce(sum(quantity), 0)::BIGINT AS units, count(*) AS line_count
          FROM ({ORDER_LINES}) WHERE item_id IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 10
"""

TIER_SHARES = f"""
    SELECT CASE WHEN piece IS NULL OR NOT regexp_full_match(piece, '[0-9]{{1,9}}') THEN 'unnumbered'
                WHEN piece::INT <= 20 THEN 'popular' ELSE 'regular' END AS tier,
           count(*) AS line_count, count(DISTINCT item_id) AS distinct_items, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT item_id, string_split(item_id, '_')[2] AS piece FROM ({ORDER_LINES})) GROUP BY tier
"""

ZONE_ITEM_HEAVY_HITTERS = f"""
    SELECT city, zone, item_id, count(*) AS line_count, (sum(count(*)) OVER ())::BIGINT AS total_lines
    FROM ({ORDER_LINES}) WHERE city IS NOT NULL AND zone IS NOT NULL AND item_id IS NOT NULL
    GROUP BY city, zone, item_id QUALIFY line_count * 500 >= total_lines
"""

FREQUENT_ITEMSETS = """
    WITH RECURSIVE baskets AS MATERIALIZED (
        SELECT row_number() OVER () AS basket, list_distinct([line.item_id FOR line IN items_parsed]) AS items
        FROM accepted_orders
    ),
    size AS (SELECT count(*) AS all_baskets, greatest(5, ceil(count(*) / 100)) AS needed FROM baskets),
    members AS (SELECT basket, unnest(items) AS item FROM baskets),
    grown AS (
        SELECT basket, [item] AS item_ids FROM members
        UNION ALL
        SELECT basket, list_append(item_ids, item)
        FROM (SELECT * FROM grown QUALIFY count(*) OVER (PARTITION BY item_ids) >= (SELECT needed FROM size))
        JOIN members USING (basket) WHERE item > item_ids[-1]
    )
    SELECT item_ids, len(item_ids)::INT AS size, count(*) AS baskets,
           count(*) / (SELECT all_baskets FROM size) AS support
    FROM grown WHERE len(item_ids) > 1 GROUP BY item_ids HAVING count(*) >= (SELECT needed FROM size)
"""

CUSTOMER_SUMMARIES = f"""
    WITH favourites AS (
        SELECT user_id, item_id AS favourite_item FROM ({ORDER_LINES}) WHERE item_id IS NOT NULL
        GROUP BY user_id, item_id QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, item_id) = 1
    ),
    gaps AS (
        SELECT *,
               epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
        FROM accepted_orders WHERE user_id IS NOT NULL
    )
    SELECT user_id, count(*) AS order_count, coalesce(sum(order_amount), 0)::BIGINT AS amount,
           min(event_time) AS first_time, max(event_time) AS last_time, max(gap) / 1e6 AS longest_gap_seconds,
           favourite_item
    FROM gaps LEFT JOIN favourites USING (user_id) GROUP BY ALL
"""

EXACT_DAILY_AND_WEEKLY_CUSTOMERS = """
    WITH visits AS (
        SELECT DISTINCT city, (event_time AT TIME ZONE 'UTC')::DATE AS day, user_id FROM accepted_orders
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    ),
    days AS (SELECT city, day, count(*) AS daily_customers FROM visits GROUP BY ALL)
    SELECT days.*, count(DISTINCT user_id) AS weekly_customers
    FROM days JOIN visits ON visits.city IS NOT DISTINCT FROM days.city AND visits.day BETWEEN days.day - 6 AND days.day
    GROUP BY ALL
"""

SALES_WITH_SUBTOTALS = """
    SELECT CASE grouping(day, city, zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'city' WHEN 3 THEN 'day' ELSE 'all' END
               AS level,
           day, city, zone, count(*) AS order_count, count(DISTINCT user_id) AS customers,
           coalesce(sum(order_amount), 0)::BIGINT AS amount, avg(order_amount) AS mean_amount
    FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM accepted_orders)
    GROUP BY ROLLUP (day, city, zone) HAVING count(*) > 0
"""

STORE_DAILY_CLOSE = """
    SELECT store_id, (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS order_count,
           sum(lines)::DECIMAL(38,2) AS gross, coalesce(sum(discount_amount), 0)::DECIMAL(38,2) AS discount,
           coalesce(sum(total_amount), 0)::DECIMAL(38,2) AS total,
           count(*) FILTER (total_amount IS DISTINCT FROM lines - coalesce(discount_amount, 0)) AS mismatched
    FROM (SELECT *, coalesce(list_sum([line.quantity * line.price::DECIMAL(24,2) FOR line IN order_items]), 0) AS lines
          FROM store_orders)
    GROUP BY ALL
"""

ORDER_SERIES = """
    SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS time, count(*) AS order_count
    FROM accepted_orders WHERE event_time IS NOT NULL GROUP BY ALL
"""

FIRST_WINDOWS = f"""
    SELECT row_number() OVER (ORDER BY time)::INT AS position, time AS window_start,
           time + INTERVAL 5 MINUTES AS window_end, order_count
    FROM ({ORDER_SERIES}) ORDER BY time LIMIT 200
"""

LOADED_ORDER_SERIES = """
    SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS time, count(*) AS order_count,
           count(DISTINCT day)::INT AS load_count, max(day) AS last_load
    FROM (SELECT *, (ingest_time AT TIME ZONE 'UTC')::DATE AS day FROM accepted_orders)
    WHERE event_time IS NOT NULL GROUP BY ALL
"""

HOUR_BANDS = """
    SELECT start_hour, end_hour, count(event_time) AS order_count,
           order_count / nullif(sum(count(event_time)) OVER (), 0) AS share,
           share * 24 / (end_hour - start_hour) AS intensity
    FROM (VALUES (0, 7), (7, 10), (10, 12), (12, 14), (14, 16), (16, 19), (19, 22), (22, 24))
         bands(start_hour, end_hour)
    LEFT JOIN accepted_orders ON hour(event_time AT TIME ZONE 'UTC') BETWEEN start_hour AND end_hour - 1
    GROUP BY start_hour, end_hour
"""

LISTED_LINES = f"SELECT order_id, item_id, quantity, line_total FROM ({ORDER_LINES})"

LINES_PER_CATEGORY = f"""
    SELECT category, count(*) AS item_order_count FROM ({ORDER_LINES}) JOIN item_catalog USING (item_id) GROUP BY ALL
"""

ORDERS_WITH_TEXT_TIME = """
    SELECT * EXCLUDE (ingest_time) REPLACE ((event_time AT TIME ZONE 'UTC')::VARCHAR AS event_time) FROM accepted_orders
"""

ORDER_FEATURES = """
    WITH orders AS (
        SELECT *, row_number() OVER () AS n, list_distinct([line.item_id FOR line IN items_parsed]) AS items
        FROM accepted_orders
    ),
    customer AS (
        SELECT own.n, count(past.n) AS user_orders, coalesce(sum(past.order_amount), 0)::BIGINT AS user_amount,
               (epoch_us(own.ingest_time) - epoch_us(max(past.ingest_time))) / 1e6 AS idle_seconds,
               coalesce(list_unique(flatten(list(list_intersect(own.items, past.items)))), 0)::INT AS reordered_items
        FROM orders own LEFT JOIN orders past ON past.user_id = own.user_id AND past.ingest_time < own.ingest_time
        WHERE own.user_id IS NOT NULL GROUP BY own.n, own.ingest_time
    ),
    place AS (
        SELECT own.n, count(past.n) AS zone_orders_30min
        FROM orders own LEFT JOIN orders past ON past.city = own.city AND past.zone = own.zone
            AND past.ingest_time < own.ingest_time AND past.ingest_time >= own.ingest_time - INTERVAL 30 MINUTES
        WHERE own.city IS NOT NULL AND own.zone IS NOT NULL GROUP BY own.n
    )
    SELECT event_id, order_id, user_id, city, zone, ingest_time, user_orders, user_amount, idle_seconds,
           reordered_items, zone_orders_30min
    FROM orders LEFT JOIN customer USING (n) LEFT JOIN place USING (n)
"""
