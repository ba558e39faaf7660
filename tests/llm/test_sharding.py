from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartwheel.llm import queries
from cartwheel.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import make_corpus, make_edge_case_rows, write_documents
from tests.support import rows, values


def assert_balanced_and_contiguous(assignments: list[dict], num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    positions = permutation.forward(range(size))
    assert (
        sorted(positions) == list(range(size)) == list(permutation.backward(positions))
    )


def test_permutation_shuffles_without_lookup_table():
    first, second = (
        FeistelPermutation(10_000, seed).forward(range(10_000)) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([np.arange(10_000), first, second, np.roll(first, 1)])
            - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(10**15)
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**15 - 1]))
    ) == [0, 10**15 - 1]
    with pytest.raises(ValueError, match="below 5"):
        FeistelPermutation(5).forward([5])


def test_shard_and_slot_derive_from_row_number_regardless_of_partitioning(spark):
    docs = make_corpus(spark, [(i * 7 - 100, f"text {i}") for i in range(200)])
    positions = FeistelPermutation(200, seed=5).forward(range(200))
    expected = [
        (i * 7 - 100, i, position % 6, position // 6)
        for i, position in enumerate(positions)
    ]
    for df in (docs, docs.repartition(7)):
        assert (
            values(
                assign_shards(df, 6, seed=5), "doc_id", "row_number", "shard", "slot"
            )
            == expected
        )


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    docs = make_corpus(
        spark, make_edge_case_rows() + [(5, "again")] * 100, clashing=True
    )
    sharded = assign_shards(docs, 4)
    assert_balanced_and_contiguous(rows(sharded), 4)
    assert values(sharded.drop("shard", "slot", "row_number")) == values(
        docs.drop("shard", "slot")
    )
    assert rows(assign_shards(make_corpus(spark, []), 4)) == []


def test_written_shards_are_sorted_by_slot(spark, out_dir):
    write_shards(
        assign_shards(make_corpus(spark, [(doc_id, "t") for doc_id in range(50)]), 2),
        out_dir,
    )
    for shard in range(2):
        files = sorted(Path(out_dir, f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(25))


def test_manifest_includes_sizes_and_checksums(spark, tmp_path):
    manifest = queries.document_shards(
        spark, write_documents(tmp_path, [(1, "123456789"), (2, None), (3, "é")])
    )
    assert values(manifest, "doc_id", "size", "text_crc32") == [
        (1, 17, 0xCBF43926),
        (2, 8, 0),
        (3, 10, 0x0E048D3E),
    ]
    assert_balanced_and_contiguous(rows(manifest), 24)
