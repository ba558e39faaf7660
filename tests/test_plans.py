import pytest
from pyspark.errors import StreamingQueryException

from cartwheel.plans import dead_letter_repair, order_lifecycle, till_feed
from cartwheel.plans import duckdb_sql as sql
from cartwheel.sources.tables import read_table
from cartwheel.streaming.landing import message_dead_letters
from tests.support import assert_matches_sql, at, make_message, values

DUE_TIMES = ("order_processed_time", "delivered_time")


def test_every_message_is_written_to_delivered_table_exactly_once(
    spark, any_data, out_dir
):
    order_lifecycle.order_lifecycle_chain_stream(spark, any_data, out_dir)
    delivered_df = order_lifecycle.order_lifecycle_chain_stream(
        spark, any_data, out_dir
    )
    assert_matches_sql(
        delivered_df, sql.DELIVERED_PASSTHROUGH_FIELDS, any_data, DUE_TIMES
    )
    for placed_at, processed_at, delivered_at in values(
        delivered_df, "event_time", *DUE_TIMES
    ):
        if placed_at is None:
            assert processed_at is None and delivered_at is None
        else:
            assert (processed_at - placed_at).total_seconds() in range(60, 120)
            assert (delivered_at - processed_at).total_seconds() in range(600, 900)


def test_live_stream_failure_stops_all_chained_queries(
    spark, data, out_dir, stop_publishing
):
    stop_publishing("delivery_queue")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        order_lifecycle.order_lifecycle_chain_stream(
            spark, data.add(order_messages=[make_message(1)]), out_dir, live=True
        )
    assert spark.streams.active == []
    assert values(
        order_lifecycle.order_lifecycle_chain_stream(spark, data.path, out_dir),
        "msg_offset",
    ) == [1]


def test_pos_orders_round_trip_through_topic(spark, any_data):
    assert_matches_sql(
        till_feed.till_orders_publish(spark, any_data),
        sql.PUBLISHED_POS_ORDERS,
        any_data,
    )


def test_dead_letters_without_event_time_are_replayed_with_arrival_time(
    spark, any_data
):
    assert_matches_sql(
        dead_letter_repair.dead_letter_replay(spark, any_data),
        sql.REPAIRED_ORDERS,
        any_data,
    )


def test_replay_resumes_from_stored_dead_letters(spark, data, out_dir):
    message_dead_letters(
        spark,
        data.add(order_messages=[make_message(1, event_time="soon"), make_message(2)]),
        out_dir,
    )
    assert values(
        dead_letter_repair.dead_letter_replay(spark, data.path, out_dir), "msg_offset"
    ) == [1]
    data.add(order_messages=[make_message(3, event_time=None)])
    assert values(
        dead_letter_repair.dead_letter_replay(spark, data.path, out_dir), "msg_offset"
    ) == [1, 3]
