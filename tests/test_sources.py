from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, dayofmonth, lit, timestamp_seconds

from cartwheel.reports.sql_access import sql_order_lines
from cartwheel.session import materialize, get_checkpoint_dir
from cartwheel.sources import batch_tables
from cartwheel.sources.batch_tables import BatchTable, DatePartitionedTable, KeyedTable
from cartwheel.sources.tables import (
    read_table,
    create_small_dataframe,
    stream_table,
    table_folder,
)
from cartwheel.streaming.runner import stream_into_table
from tests.support import assert_same_rows, at, rows, values


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = BatchTable(folder, "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), 0)
    table.append(spark.range(5, 9), 0)
    assert values(table.read_batch(0)) == [0, 1]
    assert [path.name for path in Path(folder.path).iterdir()] == ["batch_id=0"]


def test_keyed_table_returns_latest_row_per_key_before_and_after_compaction(
    spark, folder
):
    schema = "key string, value int"
    table = KeyedTable(folder, schema, ["key"])
    batches = {
        2: [("a", 1), ("b", 1), (None, 1)],
        9: [("a", 2), ("c", 2)],
        10: [("a", None), (None, 3)],
    }
    for batch_id, changes in batches.items():
        table.append(create_small_dataframe(spark, changes, schema), batch_id)
    expected = [(None, 3), ("a", None), ("b", 1), ("c", 2)]
    assert values(table.read()) == expected

    table.compact()
    assert values(table.read()) == expected
    assert len(table.superseded_folders()) == 3
    table.append(create_small_dataframe(spark, [("b", 4)], schema), 11)
    assert dict(values(table.read())) == dict(expected) | {"b": 4}


def test_keyed_table_auto_compacts_when_deltas_exceed_base_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SIZE_CHECK", 1)
    table = KeyedTable(folder, "id bigint, version int", ["id"])
    live_folder_counts = []
    for batch_id, num_rows in enumerate((5000, 10, 6000)):
        table.upsert(
            spark.range(num_rows, numPartitions=1).withColumn("version", lit(batch_id)),
            batch_id,
        )
        live_folder_counts.append(len(table.live_folders()))
    assert live_folder_counts == [1, 2, 1]
    assert values(table.read().groupBy("version").count()) == [(2, 6000)]


def test_rejects_column_name_conflicting_with_partition_column(spark, folder):
    with pytest.raises(AnalysisException, match="batch_id"):
        BatchTable(folder, "batch_id bigint").append_next(
            spark.range(1).toDF("batch_id")
        )


def test_date_partitioned_table_stream_ignores_compaction(spark, folder):
    schema = "event_time timestamp, batch int"
    table = DatePartitionedTable(folder / "orders", schema)

    def append_compact_and_stream(batch_id: int) -> list[int]:
        table.append(
            create_small_dataframe(spark, [(at(), batch_id), (None, batch_id)], schema),
            batch_id,
        )
        table.compact()
        return values(
            stream_into_table(table.read_stream(), folder / "follower"), "batch"
        )

    assert append_compact_and_stream(0) == [0, 0]
    assert append_compact_and_stream(1) == [0, 0, 1, 1]
    assert values(table.read([None])) == [(None, 0), (None, 1)]
    assert table.read([date(1999, 1, 1)]).isEmpty()


def test_date_partitioned_table_is_readable_as_source_after_compaction(
    spark, awkward_data, folder
):
    orders_df = read_table(spark, awkward_data, "accepted_orders")
    table = DatePartitionedTable(
        table_folder(folder, "accepted_orders"), orders_df.schema
    )
    table.append_each(orders_df, dayofmonth("ingest_time"))
    table.compact()
    assert table.superseded_folders()
    assert_same_rows(
        rows(spark.read.parquet(table.folder.path).select(orders_df.columns)),
        rows(orders_df),
    )
    assert_same_rows(
        rows(read_table(spark, folder.path, "accepted_orders")), rows(orders_df)
    )
    last_day_df = read_table(
        spark, folder.path, "accepted_orders", since=date(2025, 3, 4)
    )
    assert_same_rows(
        rows(last_day_df), rows(orders_df.filter(col("event_time") >= at(3 * 1440)))
    )
    assert len(last_day_df.inputFiles()) == 1
    assert_same_rows(
        rows(sql_order_lines(spark, folder.path)),
        rows(sql_order_lines(spark, awkward_data)),
    )
    streamed_df = stream_into_table(
        stream_table(spark, folder.path, "accepted_orders"), folder / "copy"
    )
    assert_same_rows(rows(streamed_df), rows(orders_df))


def test_compaction_splits_by_size_without_increasing_file_count(
    spark, folder, monkeypatch
):
    table = BatchTable(folder, "id bigint")
    for batch_id in range(6):
        table.append(spark.range(1000, numPartitions=1), batch_id)
    (file_bytes,) = table.live_folders()[0].file_sizes()

    def compact_and_count_files(target_bytes: int) -> int:
        monkeypatch.setattr(batch_tables, "COMPACTED_FILE_BYTES", target_bytes)
        table.compact()
        return len(table.read().inputFiles())

    assert compact_and_count_files(file_bytes // 2) == 6
    assert compact_and_count_files(3 * file_bytes) == 2
    assert table.read().count() == 6000


def test_small_batch_writes_one_file_per_date_regardless_of_input_partitions(
    spark, folder
):
    events_df = spark.range(0, 960, 1, 32).select(
        timestamp_seconds(col("id") % 3 * 86_400).alias("event_time")
    )
    table = DatePartitionedTable(folder, events_df.schema)
    table.append(events_df, 0)
    assert list(table.file_counts().values()) == [1, 1, 1]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
