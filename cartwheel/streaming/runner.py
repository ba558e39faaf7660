"""Helpers for starting streaming queries and awaiting their termination.

Every query checkpoints to a folder and resumes from it on restart. With ``live`` it triggers every two seconds until
stopped; otherwise it processes the available data and terminates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwheel.session import default_settings, is_local_mode
from cartwheel.sources.batch_tables import KeyedTable
from cartwheel.sources.folders import Folder
from cartwheel.sources.tables import read_parquet_or_empty

TRIGGER_INTERVAL = "2 seconds"

# The settings below are defaults; values set on the session take precedence.
STREAM_SETTINGS = {
    # Without an isolated class loader, a stream can reuse code compiled by other queries.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep state on executor disks rather than on the heap, and upload only each micro-batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On local or mounted file systems, Spark's default checkpoint file manager spawns several processes per file rename.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start(writer: DataStreamWriter, checkpoint: Folder, live: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint.path)
    writer = (
        writer.trigger(processingTime=TRIGGER_INTERVAL)
        if live
        else writer.trigger(availableNow=True)
    )
    spark = checkpoint.spark
    settings = dict(STREAM_SETTINGS)
    if checkpoint.is_local():
        settings |= LOCAL_CHECKPOINT_SETTINGS
    if is_local_mode(spark):
        # AQE cannot coalesce stateful partitions, and each partition opens its own state store.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.start()


def start_parquet_sink(
    df: DataFrame, table: Folder, checkpoint: Folder, live: bool
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return start(
        df.writeStream.format("parquet").option("path", table.path), checkpoint, live
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: Folder,
    live: bool,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch of new or updated rows and its id. A restart may replay the last batch."""
    return start(
        df.writeStream.outputMode("update").foreachBatch(handler), checkpoint, live
    )


def stream_into_table(df: DataFrame, folder: Folder, live: bool = False) -> DataFrame:
    """Append a stream to the table under ``folder`` and return the table once the query terminates."""
    start_parquet_sink(
        df, folder / "table", folder / "progress", live
    ).awaitTermination()
    return read_parquet_or_empty(folder / "table", df.schema)


def stream_into_keyed_table(
    updates: DataFrame, keys: list[str], folder: Folder, live: bool = False
) -> DataFrame:
    """Upsert a streaming aggregate into a table with one row per key and return the table once the query terminates."""
    table = KeyedTable(folder / "table", updates.schema, keys)
    start_foreach_batch(
        updates, table.upsert, folder / "progress", live
    ).awaitTermination()
    return table.read()


def run_stream_pipeline(
    stages: Sequence[Callable[[], StreamingQuery]], live: bool
) -> None:
    """Run a chain of streaming queries, each reading the previous one's output, and propagate any failure.

    With ``live`` they run concurrently until one terminates, and then all are stopped. Otherwise they run sequentially.
    """
    queries = []
    try:
        for start_stage in stages:
            queries.append(start_stage())
            if not live:
                queries[-1].awaitTermination()
        while live and not any(query.awaitTermination(0.5) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()
