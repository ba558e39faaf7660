import hashlib
import random
import re

import pytest

from cartwheel.llm import queries
from cartwheel.llm.decontamination import (
    AUTOMATON_CHARACTERS,
    drop_contaminated,
    find_contamination,
)
from cartwheel.sources.tables import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows, values

# A synthetic benchmark question and its answer.
QUESTION = "Which planet of the outer system has 27 moons named after plays? Uranus"


def make_benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(
    documents: list[tuple], items: list[tuple], window_size: int
) -> list[tuple]:
    windows = {}
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - window_size + 1, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + window_size]), set()).add(item_id)
    results, lengths = [], set(map(len, windows))
    for doc_id, text in documents:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for i, length in (
            (i, length) for length in lengths for i in range(len(words) - length + 1)
        ):
            if item_ids := windows.get(tuple(words[i : i + length])):
                hit_positions.update(range(i, i + length))
                matched_ids.update(item_ids)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def test_span_offsets_refer_to_original_text(spark):
    quoted = "WHICH planet -- of the\nouter system has 27 moons, named after plays"
    text = f"Été 😀: {quoted}? Nobody knows."
    (row,) = rows(
        find_contamination(
            make_corpus(spark, [(1, text)]), make_benchmark(spark, [(7, QUESTION)])
        )
    )
    (span,) = row["hit_spans"]
    assert (
        text[span["start"] : span["end"]],
        span["first_word"],
        span["end_word"],
    ) == (quoted, 2, 14)
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (16, 12, ["7"])


def test_ignores_nine_word_overlaps_and_partial_word_matches(spark):
    words = QUESTION.split()
    clean = [
        (1, " ".join(words[:9])),
        (2, "S" + " ".join(words[:10])),
        (3, " ".join(words[:10]) + "é"),
        *make_edge_case_rows(),
    ]
    docs = make_corpus(
        spark, [*clean, (4, f"{generate_text(1, 30_000)} {QUESTION}")], clashing=True
    )
    decontaminated = drop_contaminated(docs, make_benchmark(spark, [(7, QUESTION)]))
    assert values(decontaminated) == values(make_corpus(spark, clean, clashing=True))


def test_matches_window_at_any_offset_in_benchmark_item(spark):
    words = generate_text(1, 37).split()
    documents = [
        (size, " ".join(words[i : i + size])) for size in (9, 10) for i in range(28)
    ]
    result = find_contamination(
        make_corpus(spark, documents), make_benchmark(spark, [(7, " ".join(words))])
    )
    assert sorted(values(result, "doc_id", "n_hit")) == [(9, 0)] * 28 + [(10, 10)] * 28


@pytest.mark.parametrize(
    ("window_words", "automaton_characters"),
    [*((size, AUTOMATON_CHARACTERS) for size in (1, 4, 5)), (4, 100)],
)
def test_scan_matches_brute_force_with_one_or_more_automata(
    spark, window_words, automaton_characters
):
    rng = random.Random(1)

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "B,", "é", "ab", "1"], k=rng.randint(min_words, max_words)
            )
        )

    items = [(item_id, random_text(2, 9)) for item_id in range(12)]
    items += [
        (None, "one"),
        (10, "ab ab"),
        (10, "ab ab"),
        (20, None),
        (21, "?!"),
        (22, "語"),
    ]
    documents = [
        (doc_id, random_text(0, 40)) for doc_id in range(80)
    ] + make_edge_case_rows()
    docs = make_corpus(spark, documents, clashing=True)
    result = find_contamination(
        docs, make_benchmark(spark, items), window_words, automaton_characters
    )
    expected = brute_force_contamination(documents, items, window_words)
    assert sorted(
        values(result, "doc_id", "n_words", "n_hit", "item_ids"), key=repr
    ) == sorted(expected, key=repr)


def test_empty_tables(spark):
    result = find_contamination(
        make_corpus(spark, [(1, "two words")]), make_benchmark(spark, [])
    )
    assert values(result) == [(1, "two words", 2, 0, [], [])]
    assert (
        rows(
            find_contamination(
                make_corpus(spark, []), make_benchmark(spark, [(7, QUESTION)])
            )
        )
        == []
    )


def test_contamination_report_matches_brute_force(spark, given_data):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(given_data, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(given_data, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(
            documents, items, 10
        )
    ]
    assert values(
        queries.benchmark_contamination(spark, given_data).drop("hit_spans")
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
