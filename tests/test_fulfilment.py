import math
from statistics import fmean

import pytest

from cartwheel.fulfilment import duckdb_sql as sql
from cartwheel.fulfilment import progress, ride_time, staffing, zones
from tests.support import (
    assert_matches_sql,
    at,
    make_delivery_event,
    order,
    make_packing_event,
    rows,
    sql_rows,
    values,
)

REFERENCE_SQL = {
    progress.fulfilment_times: sql.STAGE_TIMES,
    progress.fulfilment_funnel: sql.OUTCOME_FUNNEL,
    progress.orphan_fulfilment_events: sql.INVALID_EVENTS,
    zones.zone_delivery_percentiles: sql.DELIVERY_TIME_PERCENTILES,
    zones.zone_open_orders: sql.OPEN_ORDERS,
    zones.zone_time_breakdown: sql.TIME_BREAKDOWN,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, any_data, job):
    assert_matches_sql(job(spark, any_data), REFERENCE_SQL[job], any_data)


def test_every_held_out_ride_gets_a_finite_prediction(spark, any_data):
    predictions_df = ride_time.delivery_time_model(spark, any_data)
    held_out_sql = (
        f"SELECT order_id, actual_minutes FROM ({sql.LABELLED_RIDES}) WHERE held_out"
    )
    assert_matches_sql(
        predictions_df, held_out_sql, any_data, open_columns=("predicted_minutes",)
    )
    assert all(map(math.isfinite, values(predictions_df, "predicted_minutes")))


def test_ride_predictions_outperform_mean_baseline(spark, given_data):
    train_mean = fmean(
        ride["actual_minutes"]
        for ride in sql_rows(sql.LABELLED_RIDES, given_data)
        if not ride["held_out"]
    )
    pairs = values(
        ride_time.delivery_time_model(spark, given_data),
        "actual_minutes",
        "predicted_minutes",
    )
    mae = fmean(abs(actual - predicted) for actual, predicted in pairs)
    assert mae <= 0.8 * fmean(abs(actual - train_mean) for actual, _ in pairs)


def test_ride_model_requires_training_data_and_does_not_fit_held_out_rides(spark, data):
    data.add(
        accepted_orders=[order(order_id="new", event_time=at(5000), zone="unseen")],
        delivery_events=[
            make_delivery_event("new", at(5200), delivery_time_minutes=200)
        ],
    )
    assert ride_time.delivery_time_model(spark, data.path).isEmpty()
    data.add(accepted_orders=[order(order_id="old")])
    data.add(
        delivery_events=[make_delivery_event("old", None, delivery_time_minutes=10)]
    )
    assert values(ride_time.delivery_time_model(spark, data.path)) == [
        ("new", 200, pytest.approx(10))
    ]


def test_steady_state_staffing_reflects_order_rate_and_backlog(spark, data):
    completed_orders = [
        (f"{window}-{i}", 5 * window) for window in range(40) for i in range(10)
    ][:-50]
    data.add(
        accepted_orders=[
            order(order_id=order_id, event_time=at(minutes))
            for order_id, minutes in completed_orders
        ]
        + [
            order(event_time=at(5 * window))
            for window in range(35, 40)
            for _ in range(10)
        ]
        + [
            order(event_time=at(195), zone="just opened"),
            order(event_time=at(255), ingest_time=at(200)),
        ],
        processing_events=[
            make_packing_event(order_id, at(minutes + 2), processing_time_seconds=120)
            for order_id, minutes in completed_orders
        ],
        delivery_events=[
            make_delivery_event(order_id, at(minutes + 13), delivery_time_minutes=11)
            for order_id, minutes in completed_orders
        ],
    )
    plan_by_zone = {
        row["zone"]: row
        for row in rows(staffing.rider_allocation_plan(spark, data.path))
    }
    # The order whose event time is 55 minutes after its ingest time must not affect the plan.
    # Two orders per minute with 22-minute trips need 55 riders at 80% utilization; 26 of the 50 open orders are normal in-flight work.
    assert plan_by_zone["north"] == {
        "city": "A",
        "zone": "north",
        "plan_time": at(200),
        "forecast_orders": 30,
        "open_orders": 50,
        "unpacked_orders": 50,
        "ride_minutes": 11,
        "packing_seconds": 120,
        "riders": 55 + 24,
        "store_staff": 14,
    }
    assert (
        plan_by_zone["just opened"]["forecast_orders"],
        plan_by_zone["just opened"]["ride_minutes"],
    ) == (1, 11)


def test_every_zone_with_pending_orders_is_staffed(spark, any_data):
    for zone_plan in rows(staffing.rider_allocation_plan(spark, any_data)):
        assert None not in zone_plan.values()
        assert zone_plan["riders"] >= (zone_plan["open_orders"] > 0)
        assert zone_plan["store_staff"] >= (zone_plan["unpacked_orders"] > 0)
