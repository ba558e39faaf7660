"""Spark session configuration and shared storage locations for job output."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartwheel.sources.folders import Folder

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams reuse a few hundred generated classes in every micro-batch; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Default limit on the bytes a file stream reads per micro-batch, and the config key that overrides it.
MAX_BYTES_PER_BATCH = 256 * 2**30
MAX_BYTES_PER_BATCH_KEY = "spark.cartwheel.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("cartwheel").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that splits a backlog into size-limited, individually checkpointed micro-batches."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(MAX_BYTES_PER_BATCH_KEY, str(MAX_BYTES_PER_BATCH)),
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach and which outlives them."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-"))
    return sc.getCheckpointDir()


def resolve_job_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> Folder:
    """Return the folder for a job's tables and checkpoints: under ``out_dir`` if given, else unique to this run."""
    if out_dir is not None:
        return Folder(spark, f"{out_dir}/{job_name}")
    return Folder(
        spark, f"{get_checkpoint_dir(spark)}/cartwheel/{job_name}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder shared by all executors. It is deleted when the application exits."""
    return (Folder(spark, get_checkpoint_dir(spark)) / "cartwheel").temporary_child(
        "step"
    )


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed once and survives executor loss.

    Unlike ``checkpoint()``, the table has size statistics and supports column pruning. Upstream shuffle files are
    cleaned up immediately.
    """
    spark = frame.sparkSession
    table = create_scratch_folder(spark) / "rows"
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        frame.write.parquet(table.path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(table.path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream started in the block retains them afterwards."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(frame: DataFrame | RDD) -> Iterator[None]:
    """Persist a DataFrame or RDD within the block. Lineage is preserved, so lost partitions can be recomputed."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()
