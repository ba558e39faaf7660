"""Idempotent Parquet sinks for streams and daily loads that may be interrupted and retried.

A table is a folder partitioned by ``batch_id``. Each batch is written to a hidden staging path and then renamed, so
writes are atomic and idempotent. Compaction and corrections to earlier rows both write a snapshot to
``_compacted/through=<n>``, which ``read`` uses instead of all batches up to n and which other Parquet readers ignore.
Published files are never modified or deleted, so readers, a single writer and compaction can run concurrently.

Like Spark's own streaming checkpoints, this requires a file system with atomic directory renames.
"""

import math
import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from cartwheel.functions.times import utc_date
from cartwheel.session import build_rate_limited_reader
from cartwheel.sources.folders import Folder

COMPACTED_FILE_BYTES = 128 * 2**20
MAX_CONCURRENT_COMPACTIONS = 16
BATCHES_PER_SIZE_CHECK = 100

_BATCH_PREFIX = "batch_id="
_THROUGH_PREFIX = "through="
_DATE_PREFIX = "event_date="
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchTable:
    """An append-only Parquet table partitioned by batch ID."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = schema
        self._compacted = folder / "_compacted"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows as one batch, unless that batch already exists."""
        # A retried batch must still be computed: a stateful stream only commits state when its rows are consumed.
        with self.folder.staging() as staged:
            rows.write.parquet(staged.path)
            staged.publish_as(self._batch_folder(batch_id))

    def append_each(self, rows: DataFrame, batch_id: Column) -> None:
        """Write multiple batches in a single pass over the rows."""
        with self.folder.staging() as staged:
            rows.select("*", batch_id.alias("batch_id")).write.partitionBy(
                "batch_id"
            ).parquet(staged.path)
            self.publish_batches(staged)

    def append_next(self, rows: DataFrame) -> None:
        """Write the rows under the next batch ID. Empty input leaves the table unchanged."""
        last_batch_id = self.last_batch()
        self.append_each(rows, lit(0 if last_batch_id is None else last_batch_id + 1))

    def publish_batches(self, staged: Folder) -> None:
        """Move staged batches into the table, oldest first."""
        for batch_id in staged.numbers(_BATCH_PREFIX):
            (staged / f"{_BATCH_PREFIX}{batch_id}").publish_as(
                self._batch_folder(batch_id)
            )

    def read(self) -> DataFrame:
        return self._rows_of(self.live_folders())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan([self._batch_folder(batch_id)])

    def read_stream(self) -> DataFrame:
        """Stream each batch once as it is published. Compaction does not affect the stream."""
        self.folder.create()
        return (
            build_rate_limited_reader(self.folder.spark)
            .schema(self.schema)
            .parquet(f"{self.folder}/{_BATCH_PREFIX}*")
        )

    def compact(self) -> None:
        """Coalesce small files, without a shuffle, if the table has more files than its size requires."""
        live_folders = self.live_folders()
        sizes = [size for folder in live_folders for size in folder.file_sizes()]
        target_file_count = math.ceil(sum(sizes) / COMPACTED_FILE_BYTES)
        if len(sizes) > target_file_count and live_folders[-1].name.startswith(
            _BATCH_PREFIX
        ):
            with self.folder.staging() as staged:
                self._rows_of(live_folders).coalesce(target_file_count).write.parquet(
                    staged.path
                )
                staged.publish_as(
                    self._compacted
                    / f"{_THROUGH_PREFIX}{_parse_batch_id(live_folders[-1])}"
                )

    def revise(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        added: DataFrame,
        batch_id: int,
    ) -> None:
        """Publish the rows retained by ``filter_fn``, plus ``added``, as a snapshot through a new ``batch_id``."""
        with self.folder.staging() as staged:
            filter_fn(self.read()).unionByName(added).write.parquet(staged.path)
            staged.publish_as(self._compacted / f"{_THROUGH_PREFIX}{batch_id}")

    def last_batch(self) -> int | None:
        return max(map(_parse_batch_id, self.live_folders()), default=None)

    def live_folders(self) -> list[Folder]:
        """Return the latest snapshot folder and all subsequent batch folders, oldest first."""
        return self._folders()[1]

    def superseded_folders(self) -> list[Folder]:
        """Return the folders superseded by compaction. Only streams and plain Parquet readers still read them."""
        return self._folders()[0]

    def _folders(self) -> tuple[list[Folder], list[Folder]]:
        snapshots = [
            self._compacted / f"{_THROUGH_PREFIX}{batch_id}"
            for batch_id in self._compacted.numbers(_THROUGH_PREFIX)
        ]
        sorted_folders = sorted(
            [*map(self._batch_folder, self.folder.numbers(_BATCH_PREFIX)), *snapshots],
            key=_parse_batch_id,
        )
        first_live_index = sorted_folders.index(snapshots[-1]) if snapshots else 0
        return sorted_folders[:first_live_index], sorted_folders[first_live_index:]

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"

    def _rows_of(self, folders: list[Folder]) -> DataFrame:
        return self._scan(folders)

    def _scan(self, folders: list[Folder], **options: str) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema).options(**options)
        return reader.parquet(*[folder.path for folder in folders])


class KeyedTable(BatchTable):
    """A merge-on-read table. Each batch holds inserts and updates, and reads return the latest row for each key.

    The cost of an upsert depends on the number of changed rows, not the table size. Key matching is null-safe.
    """

    def __init__(self, folder: Folder, schema: StructType | str, keys: list[str]):
        super().__init__(folder, schema)
        self.keys = keys

    @classmethod
    def open(cls, folder: Folder, keys: list[str]) -> Self:
        """Open an existing table, inferring the schema from its files. A job may still be writing to it."""
        live_folders = BatchTable(folder, StructType()).live_folders()
        if not live_folders:
            raise FileNotFoundError(f"{folder} holds no batch yet.")
        return cls(
            folder, folder.spark.read.parquet(live_folders[-1].path).schema, keys
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch, compacting periodically once the deltas reach the base size to limit write amplification."""
        self.append(changes, batch_id)
        if (batch_id + 1) % BATCHES_PER_SIZE_CHECK == 0:
            base_size, *delta_sizes = (
                sum(folder.file_sizes()) for folder in self.live_folders()
            )
            if sum(delta_sizes) >= base_size:
                self.compact()

    def _rows_of(self, folders: list[Folder]) -> DataFrame:
        """Merge deltas into the base (first) folder. Only deltas are deduplicated; the large base is anti-joined."""
        base = self._scan(folders[:1])
        if len(folders) < 2:
            return base
        deltas = self._scan(folders[1:], basePath=self.folder.path)
        if len(folders) > 2:
            values = struct(*[name for name in base.columns if name not in self.keys])
            latest_per_key = deltas.groupBy(*self.keys).agg(
                max_by(values, "batch_id").alias("newest")
            )
            deltas = latest_per_key.select(*self.keys, "newest.*")
        join_condition = reduce(
            operator.and_, (base[key].eqNullSafe(deltas[key]) for key in self.keys)
        )
        return base.join(deltas, join_condition, "left_anti").union(
            deltas.select(base.columns)
        )


class DatePartitionedTable:
    """An append-only table partitioned by the UTC date of event_time, with one ``BatchTable`` per date.

    A partition can be read or compacted without listing the others. Rows with a null event_time have the date None.
    Each batch is rebalanced by date, so its file count depends on its size rather than the number of upstream tasks.
    """

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = schema

    @staticmethod
    def is_at(folder: Folder) -> bool:
        """Return whether the folder has the layout of a ``DatePartitionedTable``."""
        partition_values = folder.suffixes(_DATE_PREFIX)
        return bool(
            partition_values
            and BatchTable(
                folder / f"{_DATE_PREFIX}{partition_values[0]}", StructType()
            ).live_folders()
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch. Retrying after a partial write adds only the missing date partitions."""
        self.append_each(rows, lit(batch_id))

    def append_each(self, rows: DataFrame, batch_id: Column) -> None:
        """Write multiple batches in a single pass over the rows."""
        with self.folder.staging() as staged:
            output_df = rows.select(
                "*",
                utc_date("event_time").alias("event_date"),
                batch_id.alias("batch_id"),
            )
            output_df.hint("rebalance", "event_date").write.partitionBy(
                "event_date", "batch_id"
            ).parquet(staged.path)
            for name in staged.names():
                BatchTable(self.folder / name, self.schema).publish_batches(
                    staged / name
                )

    def dates(self, since: date | None = None) -> list[date | None]:
        """Return all partition dates, or only those on or after ``since``."""
        all_dates = [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in self.folder.suffixes(_DATE_PREFIX)
        ]
        return (
            [day for day in all_dates if day and day >= since] if since else all_dates
        )

    def read(self, dates: Iterable[date | None] | None = None) -> DataFrame:
        """Read the given date partitions (all by default)."""
        paths = [
            folder.path
            for partition in self.parts(dates).values()
            for folder in partition.live_folders()
        ]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def read_stream(self) -> DataFrame:
        self.folder.create()
        return (
            build_rate_limited_reader(self.folder.spark)
            .schema(self.schema)
            .parquet(f"{self.folder}/{_DATE_PREFIX}*/{_BATCH_PREFIX}*")
        )

    def compact(self, dates: Iterable[date | None] | None = None) -> None:
        """Compact the given date partitions (all by default), each in a separate Spark job."""
        compact_partition = inheritable_thread_target(self.folder.spark)(
            BatchTable.compact
        )
        with ThreadPoolExecutor(MAX_CONCURRENT_COMPACTIONS) as pool:
            list(pool.map(compact_partition, self.parts(dates).values()))

    def revise(
        self,
        dates: Iterable[date | None],
        filter_fn: Callable[[DataFrame], DataFrame],
        added: DataFrame,
        batch_id: int,
    ) -> None:
        """Apply ``BatchTable.revise`` to each given partition, passing the ``added`` rows for that date."""
        for day, partition in self.parts(dates).items():
            partition.revise(
                filter_fn,
                added.filter(utc_date("event_time").eqNullSafe(day)),
                batch_id,
            )

    def file_counts(
        self, dates: Iterable[date | None] | None = None
    ) -> dict[date | None, int]:
        """Return the number of data files that ``read`` scans for each date."""
        return {
            day: sum(len(folder.names()) for folder in partition.live_folders())
            for day, partition in self.parts(dates).items()
        }

    def superseded_folders(self) -> list[Folder]:
        return [
            folder
            for partition in self.parts().values()
            for folder in partition.superseded_folders()
        ]

    def parts(
        self, dates: Iterable[date | None] | None = None
    ) -> dict[date | None, BatchTable]:
        dates = self.dates() if dates is None else dates
        return {
            day: BatchTable(
                self.folder / f"{_DATE_PREFIX}{day or _NULL_PARTITION}", self.schema
            )
            for day in dates
        }


def _parse_batch_id(folder: Folder) -> int:
    return int(folder.name.partition("=")[2])
