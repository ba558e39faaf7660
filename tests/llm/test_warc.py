"""WARC read, write and fixity tests using synthetic pages and deliberately corrupted archives."""

import gzip
import io
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from cartwheel.llm import fixity
from cartwheel.llm.fixity import audit_replicas, build_merkle_tree
from cartwheel.llm.warc import iter_frames, read_records, write_archives
from cartwheel.sources.tables import create_small_dataframe
from tests.support import START, rows, values


def make_pages(spark, pages):
    return create_small_dataframe(spark, pages, "url string, html string").coalesce(1)


def make_warc_record(url: str, content: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(content)}\r\n\r\n"
    )
    return header.encode() + content + b"\r\n\r\n"


def build_replica_tree(spark, replica_dir: Path, **files: bytes):
    replica_dir.mkdir()
    for name, content in files.items():
        (replica_dir / f"{name}.warc").write_bytes(content)
    return build_merkle_tree(spark, str(replica_dir))


def test_pages_round_trip_through_archives(spark, tmp_path):
    pages = [
        ("http://a.example/", "é 語"),
        ("http://a.example/", "é 語"),
        ("http://b.example/", "x" * 3_000_000),
    ]
    pages += [
        (
            "http://c.example/",
            make_warc_record("http://inner.example/", b"no").decode(),
        ),
        ("http://d.example/", ""),
    ]
    edge_case_df = make_pages(
        spark, [*pages, (None, None), ("http://e.example/\r\nX: é", "e")]
    ).withColumn("file", lit(1))
    archive_dir = str(tmp_path / "with space%20")
    manifest = values(write_archives(edge_case_df, archive_dir, START, file_bytes=500))
    files = sorted(
        (file.name, file.stat().st_size) for file in Path(archive_dir).iterdir()
    )
    assert [(name, size) for name, _, size in manifest] == files
    assert len(manifest) > 1 and gzip.decompress(
        Path(archive_dir, manifest[0][0]).read_bytes()
    ).startswith(b"WARC/1.1\r\n")
    expected = [
        *pages,
        ("about:blank", ""),
        ("http://e.example/%0D%0AX:%20%C3%A9", "e"),
    ]
    assert values(read_records(spark, archive_dir), "url", "content") == sorted(
        (url, html.encode()) for url, html in expected
    )
    with pytest.raises(FileExistsError):
        write_archives(edge_case_df, archive_dir, START)


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_single_byte_corruption_preserves_frame_boundaries(name):
    records = [make_warc_record(f"http://{i}.example/", b"content") for i in range(3)]
    records = (
        [gzip.compress(record, mtime=0) for record in records]
        if name.endswith(".gz")
        else records
    )
    for offset in range(len(records[0]), len(records[0]) + len(records[1])):
        archive_bytes = bytearray(b"".join(records))
        archive_bytes[offset] ^= 0xFF
        frames = list(iter_frames(io.BytesIO(archive_bytes), name))
        assert (
            [frame.length for frame in frames] == list(map(len, records))
            and frames[0].headers
            and frames[2].headers
        )


def test_audit_locates_corrupt_record_by_traversing_only_its_merkle_branch(
    spark, tmp_path
):
    pages = [
        (f"http://{i}.example/", random.Random(i).randbytes(2000).hex())
        for i in range(300)
    ]
    write_archives(
        make_pages(spark, pages), str(tmp_path / "good"), START, file_bytes=200_000
    )
    shutil.copytree(tmp_path / "good", tmp_path / "bad")
    intact_tree = build_merkle_tree(spark, str(tmp_path / "good"))
    assert (
        rows(
            audit_replicas(
                {
                    "good": intact_tree,
                    "copy": build_merkle_tree(spark, str(tmp_path / "bad")),
                }
            )
        )
        == []
    )

    ((file, offset, length),) = values(
        intact_tree.filter("url = 'http://150.example/'"), "file", "offset", "length"
    )
    archive_bytes = bytearray((tmp_path / "bad" / file).read_bytes())
    archive_bytes[offset + length // 2] ^= 0xFF
    (tmp_path / "bad" / file).write_bytes(archive_bytes)
    corrupt_tree = build_merkle_tree(spark, str(tmp_path / "bad"))
    assert values(corrupt_tree.subtract(intact_tree), "depth") == list(range(6))

    is_other_file_record = (col("depth") == fixity.RECORD) & (col("file") != file)
    tampered_tree = corrupt_tree.withColumn(
        "digest", when(is_other_file_record, lit(b"")).otherwise(col("digest"))
    )
    assert values(audit_replicas({"bad": tampered_tree, "good": intact_tree})) == [
        ("bad", file, offset, length, "unreadable", "http://150.example/", "good")
    ]


def test_majority_vote_identifies_changed_missing_and_unexpected_records(
    spark, tmp_path
):
    first = make_warc_record("u1", b"first")
    second = make_warc_record("u2", b"second")
    forged = make_warc_record("u2", b"forged")
    trees = {
        "x": build_replica_tree(
            spark, tmp_path / "x", a=first + forged, b=first, c=first, empty=b""
        ),
        "y": build_replica_tree(
            spark, tmp_path / "y", a=first + second, b=first + second
        ),
        "z": build_replica_tree(
            spark, tmp_path / "z", a=first + second, b=first + second[:-9]
        ),
    }
    assert values(audit_replicas(trees).drop("length")) == [
        ("x", "a.warc", len(first), "changed", "u2", "y"),
        ("x", "b.warc", len(first), "missing", "u2", "y"),
        ("x", "c.warc", 0, "unexpected", "u1", None),
        ("z", "b.warc", len(first), "unreadable", "u2", "y"),
    ]


def test_audit_reports_all_records_missing_from_empty_archive(spark, tmp_path):
    assert (
        rows(write_archives(make_pages(spark, []), str(tmp_path / "none"), START)) == []
    )
    empty_tree = build_merkle_tree(spark, str(tmp_path / "none"))
    single_record_tree = build_replica_tree(
        spark, tmp_path / "one", a=make_warc_record("u", b"")
    )
    assert values(
        audit_replicas({"none": empty_tree, "one": single_record_tree}),
        "replica",
        "problem",
        "url",
    ) == [("none", "missing", "u")]
