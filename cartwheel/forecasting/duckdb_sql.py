"""DuckDB reference queries for the series and samples, used by tests to verify job output and fit models."""

from cartwheel.reports.duckdb_sql import ORDER_LINES, ORDER_SERIES

GAP_FILLED_SERIES = f"""
    WITH counts AS ({ORDER_SERIES})
    SELECT time, coalesce(counts.order_count, 0) AS order_count, counts.order_count IS NULL AS filled
    FROM (SELECT unnest(generate_series(min(time), max(time), INTERVAL 5 MINUTES)) AS time FROM counts)
    LEFT JOIN counts USING (time)
"""

NUMBERED_SAMPLES = f"""
    SELECT row_number() OVER by_time - 1 AS sample_index, time, lead(time, 6) OVER by_time AS target_time,
           list(order_count) OVER (by_time ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS x,
           list(order_count) OVER (by_time ROWS BETWEEN 6 FOLLOWING AND 8 FOLLOWING) AS y
    FROM ({ORDER_SERIES}) WINDOW by_time AS (ORDER BY time) QUALIFY len(y) = 3
"""

ZONE_COUNTS = """
    SELECT city, zone, time_bucket(INTERVAL 5 MINUTES, event_time) AS time, count(*) AS n, max(event_time) AS newest
    FROM accepted_orders WHERE event_time IS NOT NULL AND city IS NOT NULL AND zone IS NOT NULL GROUP BY ALL
"""

ZONE_SAMPLES = f"""
    WITH counts AS ({ZONE_COUNTS})
    SELECT city, zone, time, list(coalesce(n, 0)) OVER (by_time ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS x,
           list(coalesce(n, 0)) OVER (by_time ROWS BETWEEN 6 FOLLOWING AND 8 FOLLOWING) AS y
    FROM (SELECT city, zone, unnest(generate_series(min(time), max(time), INTERVAL 5 MINUTES)) AS time
          FROM counts GROUP BY city, zone)
    LEFT JOIN counts USING (city, zone, time)
    WINDOW by_time AS (PARTITION BY city, zone ORDER BY time) QUALIFY len(y) = 3
"""

ZONE_LATEST_WINDOWS = f"""
    WITH counts AS (
        SELECT *, max(time) OVER () AS last_time, (epoch(last_time) - epoch(time)) / 300 AS age FROM ({ZONE_COUNTS})
    ),
    zones AS (
        SELECT city, zone, last_time, map(list(age), list(n)) AS by_age, max(newest) AS last_order_time
        FROM counts GROUP BY ALL
    )
    SELECT city, zone, last_time, [coalesce(by_age[age], 0) FOR age IN [5, 4, 3, 2, 1, 0]] AS input_window,
           input_window[4:] AS last_actual, last_order_time
    FROM zones
"""

CATEGORY_UNIT_SERIES = f"""
    WITH sold AS (
        SELECT city, category, time_bucket(INTERVAL 5 MINUTES, event_time) AS time, sum(quantity) AS n
        FROM ({ORDER_LINES}) JOIN item_catalog USING (item_id)
        WHERE city IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    )
    SELECT city, category, time, coalesce(n, 0)::BIGINT AS units,
           coalesce(sum(n) OVER (PARTITION BY city, category ORDER BY time ROWS 5 PRECEDING), 0)::BIGINT AS units_30min
    FROM (SELECT city, category, unnest(generate_series(min(time), max(time), INTERVAL 5 MINUTES)) AS time
          FROM sold GROUP BY city, category)
    LEFT JOIN sold USING (city, category, time)
"""

DEMAND_ANOMALIES = """
    WITH counts AS (
        SELECT city, time_bucket(INTERVAL 5 MINUTES, event_time) AS time, count(*) AS n
        FROM accepted_orders WHERE event_time IS NOT NULL AND city IS NOT NULL GROUP BY ALL
    ),
    complete AS (SELECT time_bucket(INTERVAL 5 MINUTES, max(ingest_time)) - INTERVAL 5 MINUTES FROM accepted_orders),
    half_hours AS (
        SELECT city, time + INTERVAL 5 MINUTES AS window_end, sum(coalesce(n, 0)) OVER last_six AS order_count
        FROM (SELECT city, unnest(generate_series(min(time), (FROM complete), INTERVAL 5 MINUTES)) AS time
              FROM counts GROUP BY city)
        LEFT JOIN counts USING (city, time)
        WINDOW last_six AS (PARTITION BY city ORDER BY time ROWS 5 PRECEDING) QUALIFY count(*) OVER last_six = 6
    ),
    compared AS (
        SELECT *, median(order_count) OVER earlier AS usual_count,
               2 * sqrt(order_count + 0.375) - 2 * sqrt(usual_count + 0.375) AS score
        FROM half_hours
        WINDOW earlier AS (
            PARTITION BY city, epoch(window_end) % 86400 ORDER BY window_end ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        )
        QUALIFY count(*) OVER earlier >= 3
    )
    SELECT city, window_end, if(score > 0, 'surge', 'drop') AS kind, order_count::BIGINT AS order_count,
           usual_count, score
    FROM compared
    WHERE score >= 4 AND order_count >= 1.5 * usual_count OR score <= -4 AND 1.5 * order_count <= usual_count
"""

STOCK_LEVELS = f"""
    WITH planned AS (SELECT (max(ingest_time) AT TIME ZONE 'UTC')::DATE AS day FROM accepted_orders),
    opened AS (
        SELECT city, zone, (min(event_time) AT TIME ZONE 'UTC')::DATE AS opened FROM accepted_orders GROUP BY ALL
    ),
    daily AS (
        SELECT city, zone, item_id, category, (event_time AT TIME ZONE 'UTC')::DATE AS sold_on,
               sum(quantity)::DOUBLE AS units
        FROM ({ORDER_LINES}) JOIN item_catalog USING (item_id)
        WHERE city IS NOT NULL AND zone IS NOT NULL AND quantity > 0 GROUP BY ALL
    ),
    sums AS (
        SELECT city, zone, item_id, category, sum(units) AS units, sum(units * units) AS squares
        FROM daily WHERE sold_on < (FROM planned) GROUP BY ALL
    )
    SELECT city, zone, item_id, category, day, units / days AS daily_units,
           sqrt(greatest(squares / days - daily_units * daily_units, daily_units)) AS daily_deviation,
           ceil(daily_units + 1.645 * daily_deviation)::BIGINT AS stock_units
    FROM (SELECT *, (FROM planned) AS day, (FROM planned) - opened.opened AS days
          FROM sums JOIN opened USING (city, zone))
"""
