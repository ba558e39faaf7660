import pytest
from pyspark.sql.functions import lit, xxhash64

from cartwheel.llm.fingerprints import (
    Sketcher,
    containment,
    containment_in_corpus,
    build_corpus_sketch,
    jaccard_similarity,
    with_fingerprints,
)
from cartwheel.sources.tables import create_small_dataframe
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text
from tests.support import rows, values

SKETCHER = Sketcher()


def sketch_pairs(spark, *pairs):
    texts = create_small_dataframe(spark, pairs, "a string, b string")
    return texts.select(
        SKETCHER.sketch("a").alias("a"), SKETCHER.sketch("b").alias("b")
    )


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    words = generate_text(1, 400).split()
    shingles = create_small_dataframe(
        spark, [(words[i : i + 5],) for i in range(396)], "words array<string>"
    )
    hashes = [
        value % 2**64 // 2 for value in values(shingles.select(xxhash64("words")))
    ]
    (row,) = rows(
        with_fingerprints(make_corpus(spark, [(1, "\n ".join(words).upper())]))
    )
    assert row["sketch"] == sorted(value for value in hashes if value < 2**63 / 8)
    assert row["fingerprint"] == "5/8:" + "".join(
        f"{value:016X}" for value in row["sketch"]
    )


def test_detects_containment_between_texts_of_very_different_lengths(spark):
    page = generate_text(1, 1000)
    other = generate_text(2, 1000)
    book = f"{generate_text(3, 30_000)} {page}"
    metrics = (
        containment("a", "b").alias("part"),
        containment("b", "a").alias("whole"),
        jaccard_similarity("a", "b"),
    )
    contained, partial = (
        sketch_pairs(spark, (page, book), (f"{page} {other}", book))
        .select(*metrics)
        .collect()
    )
    assert contained == (
        1.0,
        pytest.approx(1 / 31, abs=0.01),
        pytest.approx(1 / 31, abs=0.01),
    )
    assert partial.part == pytest.approx(0.5, abs=0.1)


def test_merged_sketch_equals_sketch_of_shingle_union(spark):
    for size in (6, 7, 8, 300):
        words = generate_text(size, size).split()
        halves = sketch_pairs(
            spark, (" ".join(words[: size // 2 + 2]), " ".join(words[size // 2 - 2 :]))
        )
        merged, expected = halves.select(
            SKETCHER.merge("a", "b"), SKETCHER.sketch(lit(" ".join(words)))
        ).first()
        assert merged == expected


def test_similarity_and_containment_of_empty_and_short_texts(spark):
    pairs = sketch_pairs(
        spark, (None, " "), ("", "word"), ("one", "two"), ("One", "one")
    )
    assert pairs.select(
        jaccard_similarity("a", "b"), containment("a", "b")
    ).collect() == [(1, 1), (0, 1), (0, 0), (1, 1)]


def test_sketches_edge_case_rows_without_python_udfs(spark, capsys):
    result = with_fingerprints(
        make_corpus(spark, make_edge_case_rows(), clashing=True).repartition(2)
    )
    assert [
        bool(row["sketch"]) == bool((row["text"] or "").strip()) for row in rows(result)
    ] == [True] * len(make_edge_case_rows())
    result.explain()
    assert "Python" not in capsys.readouterr().out
    assert rows(with_fingerprints(make_corpus(spark, []))) == []


def test_containment_against_corpus_sketch(spark):
    corpus_sketch = build_corpus_sketch(
        make_corpus(
            spark, [(1, generate_text(1, 800)), (2, generate_text(2, 800)), (3, None)]
        )
    )
    new_documents = [
        (1, generate_text(2, 200)),
        (2, f"{generate_text(1, 800)} {generate_text(7, 800)}"),
        (3, generate_text(8, 50)),
        (None, None),
        (None, None),
    ]
    result = values(
        containment_in_corpus(
            make_corpus(spark, new_documents, clashing=True), corpus_sketch
        )
    )
    assert result == [(None, 1.0), (1, 1.0), (2, pytest.approx(0.5, abs=0.1)), (3, 0.0)]
