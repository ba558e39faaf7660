"""Audit replicas of a WARC collection with Merkle trees.

Leaves hash the raw bytes of each record. The levels above are 64 KiB ranges, 16 MiB ranges, files, file buckets and
the root. Ranges are defined by byte offset rather than record count, so corruption that destroys a record boundary
affects only its own branch.
"""

import hashlib
from collections.abc import Generator, Iterator, Mapping
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from cartwheel.llm.batches import flat_map_rows
from cartwheel.llm.warc import Frame, iter_frames, list_archives, open_file, read_range
from cartwheel.operators.joins import lookup_join
from cartwheel.session import materialize

ROOT, BUCKET, FILE, WIDE_RANGE, NARROW_RANGE, RECORD = range(6)
RANGE_BYTES = {WIDE_RANGE: 2**24, NARROW_RANGE: 2**16}
# Number of leading hex digits of the file name hash used as the bucket key.
BUCKET_DIGITS = 3

_NODE_SCHEMA = (
    "depth int, node string, parent string, digest binary, "
    "file string, offset bigint, length bigint, url string, readable boolean"
)


def build_merkle_tree(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Build a Merkle tree of a WARC directory, with one row per ``node`` holding its ``depth``, ``parent`` and SHA-256.

    Every byte is read and belongs to exactly one leaf, including bytes outside valid records. Empty files are skipped,
    and a directory with no files produces no nodes. Save the tree to audit the directory against this snapshot later.
    """
    files = materialize(
        flat_map_rows(list_archives(spark, warc_dir), _iter_file_nodes, _NODE_SCHEMA),
        "depth",
    )
    buckets = materialize(
        _build_parent_nodes(files.filter(col("depth") == FILE), BUCKET)
    )
    return files.unionByName(
        buckets.union(_build_parent_nodes(buckets, ROOT)), allowMissingColumns=True
    )


def audit_replicas(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mismatched ``replica``, ``file`` and ``offset``, or no rows if all replicas agree.

    Trees are compared top-down, descending only into nodes that differ. The trusted version of a record is the
    readable one held by the most replicas, with ties broken by replica order. ``problem`` is ``unreadable``,
    ``changed`` (a different valid record), ``missing`` or ``unexpected``. ``length`` and ``url`` describe the trusted
    record, and ``repair_from`` names a replica that has it. Corruption common to all replicas is not reported.
    """
    indexed_trees = (
        tree.withColumn("replica", lit(index))
        for index, tree in enumerate(trees.values())
    )
    nodes = reduce(lambda acc, df: acc.unionByName(df), indexed_trees)
    versions = collect_list(
        struct("replica", "digest", "length", "url", "readable")
    ).alias("held")
    is_mismatch = (size("held") < len(trees)) | (
        size(array_distinct("held.digest")) > 1
    )
    mismatches = None
    for depth in range(ROOT, RECORD + 1):
        level = nodes.filter(col("depth") == depth)
        if mismatches is not None:
            level = lookup_join(
                level, mismatches.select(col("node").alias("parent")), ["parent"]
            )
        mismatches = materialize(
            level.groupBy("node", "file", "offset").agg(versions).filter(is_mismatch)
        )
        if depth == ROOT and mismatches.isEmpty():
            break
    return _find_mismatches(mismatches, list(trees))


def _find_mismatches(records: DataFrame, replicas: list[str]) -> DataFrame:
    def get_version(index: int) -> Column:
        return get(F.filter("held", lambda version: version["replica"] == index), 0)

    def rank_version(version: Column, index: Column) -> Column:
        votes = size(
            F.filter(
                "versions", lambda other: other["digest"].eqNullSafe(version["digest"])
            )
        )
        return struct(
            version["readable"].eqNullSafe(False),
            -votes,
            version.isNull(),
            index.alias("number"),
        )

    actual = col("own")
    trusted = col("trusted")
    replica_names = lit(replicas)
    problem = (
        when(actual.isNull(), "missing")
        .when(~actual["readable"], "unreadable")
        .when(trusted.isNull(), "unexpected")
        .otherwise("changed")
    )
    return (
        records.withColumn("versions", array(*map(get_version, range(len(replicas)))))
        .withColumn("best", array_min(transform("versions", rank_version))["number"])
        .withColumn("trusted", get("versions", "best"))
        .select("*", posexplode("versions").alias("number", "own"))
        .filter(~actual["digest"].eqNullSafe(trusted["digest"]) | ~actual["readable"])
        .select(
            get(replica_names, "number").alias("replica"),
            "file",
            "offset",
            coalesce(trusted["length"], actual["length"]).alias("length"),
            problem.alias("problem"),
            coalesce(trusted["url"], actual["url"]).alias("url"),
            when(trusted["readable"], get(replica_names, "best")).alias("repair_from"),
        )
    )


def _build_parent_nodes(children: DataFrame, depth: int) -> DataFrame:
    """Aggregate child digests into their parent nodes. The root's node id is the empty string."""
    listing = array_join(
        sort_array(collect_list(concat_ws(" ", "node", F.hex("digest")))), "\n"
    )
    parents = children.groupBy(col("parent").alias("name")).agg(
        unhex(sha2(listing, 256)).alias("digest")
    )
    return parents.select(
        lit(depth).alias("depth"),
        col("name").alias("node"),
        lit("").alias("parent"),
        "digest",
    )


def _iter_file_nodes(path: str, name: str) -> Iterator[tuple]:
    """Yield a file's subtree in a single post-order pass, keeping one running digest per level."""

    def hash_leaf(frame: Frame, parent: str) -> Generator[tuple, None, bytes]:
        digest = hashlib.sha256(bytes([RECORD]))
        for chunk in read_range(file, frame.offset, frame.length):
            digest.update(chunk)
        metadata = (
            name,
            frame.offset,
            frame.length,
            (frame.headers or {}).get("warc-target-uri"),
            bool(frame.headers),
        )
        yield RECORD, f"{name}@{frame.offset}", parent, digest.digest(), *metadata
        return digest.digest()

    def hash_branch(
        depth: int, node: str, parent: str, frames: Iterator[Frame]
    ) -> Generator[tuple, None, bytes]:
        digest = hashlib.sha256(bytes([depth]))
        width = RANGE_BYTES.get(depth + 1, 1)
        for start, group in groupby(
            frames, lambda frame: frame.offset // width * width
        ):
            child = (
                hash_leaf(next(group), node)
                if depth + 1 == RECORD
                else hash_branch(depth + 1, f"{name}@{start}", node, group)
            )
            digest.update(start.to_bytes(8) + (yield from child))
        yield depth, node, parent, digest.digest(), None, None, None, None, None
        return digest.digest()

    with open_file(path) as file:
        bucket = hashlib.sha256(name.encode()).hexdigest()[:BUCKET_DIGITS]
        yield from hash_branch(FILE, name, bucket, iter_frames(file, name))
