"""Registry of jobs that can be run by name, grouped by area.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output also take
``out_dir``, and streaming jobs take ``live``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartwheel.forecasting import (
    alerts,
    categories,
    local_models,
    recurrent,
    samples,
    shared_models,
    stock,
    stored_networks,
)
from cartwheel.fulfilment import progress, ride_time, staffing, zones
from cartwheel.plans import dead_letter_repair, medallion, order_lifecycle, till_feed
from cartwheel.quality import (
    audits,
    catalog,
    catalog_history,
    conform,
    duplicates,
    feeds,
    merge,
    quarantine,
    spellings,
)
from cartwheel.reports import (
    cities,
    customers,
    demand,
    features,
    items,
    recent_orders,
    sales,
    sql_access,
)
from cartwheel.streaming import (
    chains,
    first_copies,
    landing,
    lifecycle,
    live_totals,
    overdue,
    scoring,
    status,
    validation,
)

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "Whole flows": (
        medallion.medallion_end_to_end,
        medallion.messages_to_forecast,
        medallion.medallion_replay_rebuild,
        order_lifecycle.order_lifecycle_chain_stream,
        till_feed.till_orders_publish,
        dead_letter_repair.dead_letter_replay,
    ),
    "Landing messages": (
        landing.bronze_ingest_stream,
        landing.raw_orders_stream,
        landing.console_order_tail,
        landing.message_dead_letters,
        lifecycle.processed_orders_stream,
        lifecycle.delivered_orders_stream,
        lifecycle.delivery_queue_publish,
    ),
    "Building silver": (
        validation.silver_validation_stream,
        validation.validation_monitor_stream,
        first_copies.order_dedup_stream,
        quarantine.silver_quarantine,
        duplicates.order_events_dedup,
        merge.silver_merge_upsert,
        conform.cart_orders_nest,
        conform.store_orders_conform,
        catalog.catalog_dimension_publish,
    ),
    "Audits": (
        audits.data_quality_daily,
        audits.order_amount_reconciliation,
        audits.line_total_check,
        duplicates.order_id_collisions,
        spellings.name_spelling_variants,
        feeds.message_schema_drift,
        feeds.event_feed_lag,
        feeds.late_order_audit,
        catalog.unknown_catalog_items,
        catalog.catalog_price_check,
        catalog.catalog_change_impact,
    ),
    "Gold tables and reports": (
        cities.gold_city_line_counts,
        cities.gold_city_daily_append,
        cities.city_category_line_counts,
        cities.city_local_hour_orders,
        cities.payment_platform_mix,
        demand.gold_order_series_publish,
        demand.gold_series_preview,
        demand.order_series_upsert,
        demand.hour_band_profile,
        recent_orders.recent_city_orders_export,
        recent_orders.recent_city_orders_backfill,
        items.top_items,
        items.top_items_per_city,
        items.item_tier_share,
        items.heavy_zone_items_approx,
        items.frequent_item_sets,
        sales.sales_rollup,
        sales.order_amount_quantiles_approx,
        sales.store_daily_totals,
        catalog_history.catalog_history_sales,
        customers.customer_order_summary,
        features.order_feature_table,
        customers.distinct_customers_approx,
        sql_access.sql_order_lines,
        sql_access.sql_category_line_counts,
        sql_access.sql_contract_orders,
    ),
    "Live tables": (
        live_totals.order_series_stream,
        live_totals.recent_city_orders_stream,
        live_totals.category_sales_stream,
        chains.fulfilment_join_stream,
        overdue.overdue_orders_stream,
        status.order_status_stream,
        scoring.forecast_scoring_stream,
    ),
    "Fulfilment": (
        progress.fulfilment_times,
        progress.fulfilment_funnel,
        progress.orphan_fulfilment_events,
        zones.zone_delivery_percentiles,
        zones.zone_open_orders,
        zones.zone_time_breakdown,
        ride_time.delivery_time_model,
        staffing.rider_allocation_plan,
    ),
    "Forecasting": (
        samples.order_series_gap_filled,
        samples.demand_sequences,
        samples.zone_demand_sequences,
        samples.zone_latest_windows,
        shared_models.demand_forecast_report,
        shared_models.lag_forecaster_fit,
        shared_models.lag_forecaster_epochs,
        shared_models.forecast_holdout_error,
        local_models.zone_demand_forecast,
        local_models.forecast_daily_backtest,
        recurrent.recurrent_demand_report,
        recurrent.recurrent_forecaster_training,
        stored_networks.recurrent_forecast_scoring,
        categories.category_demand_series,
        categories.category_demand_forecast,
        alerts.city_demand_alerts,
        stock.zone_stock_plan,
        stock.zone_reorder_plan,
    ),
}


def get_job_summary(job: Job) -> str:
    return job.__doc__.partition("\n")[0]
