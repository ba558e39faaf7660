import json
import time
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartwheel.functions.times import slot_to_datetime
from cartwheel.session import MAX_BYTES_PER_BATCH_KEY
from cartwheel.streaming import (
    chains,
    landing,
    lifecycle,
    live_totals,
    overdue,
    scoring,
)
from cartwheel.streaming import duckdb_sql as sql
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_delivery_event,
    make_message,
    order,
    make_packing_event,
    rows,
    sql_rows,
    values,
)

# Streams whose output depends on row arrival order have dedicated restart tests.
ORDER_SENSITIVE_JOBS = (
    landing.console_order_tail,
    live_totals.order_series_stream,
    overdue.overdue_orders_stream,
)


def assert_uniformly_distributed(delays: list[float], expected_range: range) -> None:
    assert set(delays) <= set(expected_range)
    bin_counts, _ = np.histogram(
        delays, bins=3, range=(expected_range.start, expected_range.stop)
    )
    assert bin_counts == pytest.approx([len(delays) / 3] * 3, rel=0.2)


def test_bronze_event_times_are_uniform_over_hour_after_arrival(spark, given_data):
    arrivals = {
        row["msg_offset"]: row["arrived_at"]
        for row in sql_rows("FROM order_messages", given_data)
    }
    events = values(
        landing.bronze_ingest_stream(spark, given_data), "msg_offset", "event_time"
    )
    assert_uniformly_distributed(
        [(ts - arrivals[offset]).total_seconds() / 60 for offset, ts in events],
        range(60),
    )


@pytest.mark.parametrize(
    ("job", "start", "end", "choices"),
    [
        (
            lifecycle.processed_orders_stream,
            "event_time",
            "order_processed_time",
            range(60, 120),
        ),
        (
            lifecycle.delivered_orders_stream,
            "order_processed_time",
            "delivered_time",
            range(600, 900),
        ),
    ],
)
def test_stage_delays_are_uniformly_distributed(
    spark, given_data, job, start, end, choices
):
    times = values(job(spark, given_data), start, end)
    assert all((start_ts is None) == (end_ts is None) for start_ts, end_ts in times)
    assert_uniformly_distributed(
        [(end_ts - start_ts).total_seconds() for start_ts, end_ts in times if start_ts],
        choices,
    )


def test_raw_orders_use_processing_time_as_ingest_time(spark, data):
    start_time = datetime.now(UTC).replace(microsecond=0)
    (ingest_time,) = values(
        landing.raw_orders_stream(spark, data.add(order_messages=[make_message(1)])),
        "ingest_time",
    )
    assert start_time <= ingest_time <= datetime.now(UTC)


def test_queue_and_processed_table_have_same_processed_time(spark, data, out_dir):
    malformed = make_message(2) | {"value": "{"}
    data.add(
        order_messages=[
            make_message(1, order_amount="5", event_time="2025-03-01T00:00:00.000001Z"),
            malformed,
        ]
    )
    published = dict(
        values(
            lifecycle.delivery_queue_publish(spark, data.path, out_dir),
            "msg_offset",
            "value",
        )
    )
    processed_df = spark.read.parquet(f"{out_dir}/store/processed")
    stored_times = dict(values(processed_df, "msg_offset", "order_processed_time"))
    payload = json.loads(published[1])
    assert datetime.fromisoformat(payload["order_processed_time"]) == stored_times[1]
    assert "order_amount" not in payload
    assert published[2] == "{}"


def test_open_window_counts_persist_across_restart(spark, data, out_dir):
    data.add(accepted_orders=[order(event_time=at(1)), order(event_time=at(15, -1))])
    assert live_totals.order_series_stream(spark, data.path, out_dir).isEmpty()
    data.add(accepted_orders=[order(event_time=at(2)), order(event_time=at(15))])
    assert values(live_totals.order_series_stream(spark, data.path, out_dir)) == [
        (at(0), 2)
    ]


def test_unmatched_events_are_joined_after_restart(spark, data, out_dir):
    data.add(
        accepted_orders=[order(order_id="a", event_time=at(-10))],
        delivery_events=[make_delivery_event("a", at(80))],
    )
    assert chains.fulfilment_join_stream(spark, data.path, out_dir).isEmpty()
    data.add(
        processing_events=[make_packing_event("a", at(20))],
        delivery_events=[make_delivery_event("a", at(80))],
    )
    assert values(chains.fulfilment_join_stream(spark, data.path, out_dir)) == [
        ("a", at(-10), at(20), at(80))
    ]


def test_very_late_events_are_joined_once_without_rewriting_files(spark, data, folder):
    def add_events_and_run(order_id: str, minutes: int) -> list[str]:
        data.add(
            accepted_orders=[order(order_id=order_id, event_time=at(minutes))],
            processing_events=[make_packing_event(order_id, at(minutes))],
            delivery_events=[make_delivery_event(order_id, at(minutes))],
        )
        return values(
            chains.fulfilment_join_stream(spark, data.path, folder.path), "order_id"
        )

    add_events_and_run("old", 0)
    add_events_and_run("new", 48 * 60)
    assert add_events_and_run("old", 0) == ["new", "old"]
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("*.parquet")
    }
    assert add_events_and_run("a month late", -30 * 1440) == [
        "a month late",
        "new",
        "old",
    ]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


def test_hot_key_without_complete_chain_avoids_join_explosion(spark, data):
    data.add(
        accepted_orders=[
            order(order_id="hot", event_time=at(0, micros)) for micros in range(40_000)
        ]
    )
    data.add(
        processing_events=[
            make_packing_event("hot", at(1, micros)) for micros in range(40_000)
        ]
    )
    start_time = time.monotonic()
    assert chains.fulfilment_join_stream(spark, data.path).isEmpty()
    assert time.monotonic() - start_time < 60


def test_hot_and_normal_keys_emit_each_chain_once_across_batches(spark, data, out_dir):
    """The hot key only exceeds the threshold in the second batch. Many timestamps fall on a join window boundary."""
    for hot_minutes, normal_id in (
        ((0, 30, 90), "first"),
        (range(-60, 10 * chains.HOT_KEY_THRESHOLD, 15), "second"),
    ):
        events = [("busy", at(minutes)) for minutes in hot_minutes] + [
            (normal_id, at(5)),
            (normal_id, at(35, 1)),
        ]
        data.add(
            accepted_orders=[
                order(order_id=order_id, event_time=event_time)
                for order_id, event_time in events
            ],
            processing_events=[make_packing_event(*event) for event in events],
            delivery_events=[make_delivery_event(*event) for event in events],
        )
        assert_matches_sql(
            chains.fulfilment_join_stream(spark, data.path, out_dir),
            sql.COMPLETED_CHAINS,
            data.path,
        )


def test_late_orders_for_closed_windows_are_counted_as_dropped(spark, data, folder):
    live_totals.order_series_stream(
        spark,
        data.add(accepted_orders=[order(), order(event_time=at(60))]),
        folder.path,
    )
    data.add(
        accepted_orders=[order(event_time=at(minutes)) for minutes in (1, 6, 7, 55)]
    )
    assert values(live_totals.order_series_stream(spark, data.path, folder.path)) == [
        (at(0), 1)
    ]
    assert values(live_totals.count_dropped_late_orders(folder / "live_series")) == [
        (at(0), 1),
        (at(5), 2),
    ]


def test_pending_orders_persist_across_restarts_and_alert_once(spark, data, out_dir):
    def run_until(event_time: datetime) -> list[str]:
        data.add(accepted_orders=[order(order_id="clock", event_time=event_time)])
        data.add(delivery_events=[make_delivery_event("clock", event_time)])
        return values(
            overdue.overdue_orders_stream(spark, data.path, out_dir), "order_id"
        )

    data.add(
        accepted_orders=[
            order(order_id=order_id)
            for order_id in ("just in time", "too late", "never")
        ]
    )
    assert run_until(at(27)) == []
    data.add(
        delivery_events=[
            make_delivery_event("just in time", at(17)),
            make_delivery_event("too late", at(17, 1)),
        ]
    )
    assert run_until(at(27, 1)) == ["never", "too late"]
    data.add(
        accepted_orders=[
            order(order_id="never"),
            order(order_id="came late", event_time=at(-3000)),
        ]
    )
    assert run_until(at(60)) == ["came late", "never", "too late"]


def expected_forecasts(
    training_series: tuple[int, list[int]], scoring_counts: list[int]
) -> list[dict]:
    first_slot, training_counts = training_series
    cutoff = max(0, (first_slot + len(training_counts) - 1) // 288 * 288 - first_slot)
    weights = brute_force.fit_least_squares(
        *brute_force.build_samples(training_counts[:cutoff])
    )
    windows = {
        i: scoring_counts[i - 5 : i + 1]
        for i in range(cutoff, len(scoring_counts))
        if scoring_counts[i]
    }
    return [
        {
            "time": slot_to_datetime(first_slot + i),
            "input_window": window,
            "predicted": ([1, *window] @ weights).tolist(),
        }
        for i, window in windows.items()
        if weights is not None
    ]


def test_scores_match_model_trained_on_previous_days(spark, any_data):
    series = brute_force.series(any_data).get((), (0, []))
    assert_same_rows(
        rows(scoring.forecast_scoring_stream(spark, any_data)),
        expected_forecasts(series, series[1]),
    )


def test_late_orders_update_scores_without_retraining(spark, data, out_dir):
    minutes = np.random.default_rng(3).integers(-300, 60, 200).tolist()
    data.add(accepted_orders=[order(event_time=at(minute)) for minute in minutes])
    training_series = brute_force.series(data.path)[()]
    scoring.forecast_scoring_stream(spark, data.path, out_dir)
    data.add(
        accepted_orders=[
            order(event_time=at(minute)) for minute in (-100, -3, 12, 1500)
        ]
    )
    expected = expected_forecasts(training_series, brute_force.series(data.path)[()][1])
    assert_same_rows(
        rows(scoring.forecast_scoring_stream(spark, data.path, out_dir)), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        landing.raw_orders_stream,
        lifecycle.processed_orders_stream,
        lifecycle.delivered_orders_stream,
    ],
)
def test_stream_skips_topic_history_when_since_is_set(spark, data, job):
    messages = [make_message(1), make_message(2) | {"arrived_at": at(0, 1)}]
    data.add(order_messages=messages, processed_messages=messages)
    assert values(job(spark, data.path, since=at()), "msg_offset") == [2]


def test_backlog_is_split_into_batches_unless_stream_uses_watermark(
    spark, data, out_dir
):
    for minutes in (60, 30, 0):
        data.add(
            order_messages=[make_message(minutes)],
            accepted_orders=[order(event_time=at(minutes))],
        )
    spark.conf.set(MAX_BYTES_PER_BATCH_KEY, "1")
    try:
        assert values(
            landing.bronze_ingest_stream(spark, data.path, out_dir), "msg_offset"
        ) == [0, 30, 60]
        assert values(live_totals.order_series_stream(spark, data.path), "time") == [
            at(0),
            at(30),
        ]
    finally:
        spark.conf.unset(MAX_BYTES_PER_BATCH_KEY)
    assert Path(out_dir, "bronze/progress/commits/2").exists()


def test_scoring_starts_once_there_is_enough_history(spark, data, out_dir):
    assert scoring.forecast_scoring_stream(
        spark, data.add(accepted_orders=[order()]), out_dir
    ).isEmpty()
    minutes = np.random.default_rng(3).integers(-300, 0, 200).tolist()
    data.add(accepted_orders=[order(event_time=at(minute)) for minute in minutes])
    assert values(
        scoring.forecast_scoring_stream(spark, data.path, out_dir), "time"
    ) == [at(0)]
