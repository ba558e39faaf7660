import random
import re

from pyspark.sql.functions import col

from cartwheel.llm import queries
from cartwheel.llm.repeats import PARAGRAPH_BREAK, DedupUnits, remove_repeats
from cartwheel.operators import joins
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows, values


def split_words(text: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", text.lower()))


def test_line_deduplication_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    rng, lines = random.Random(1), [
        generate_text(seed, seed % 12) for seed in range(60)
    ]
    lines += [f"  😀 {line.upper().replace(' ', ',  ')}!\r" for line in lines[:30]]
    documents = [(i, "\n".join(rng.choices(lines, k=i % 9))) for i in range(50)]
    seen, expected = set(), []
    for doc_id, text in documents:
        expected_text = ""
        for line in re.findall(r"[^\n]*\n?", text):
            expected_text += (
                line if not split_words(line) or split_words(line) not in seen else ""
            )
            seen.add(split_words(line))
        expected.append((doc_id, expected_text))
    deduplicated = remove_repeats(
        make_corpus(spark, documents[::-1]), DedupUnits(passage_words=None)
    )
    assert values(deduplicated, "doc_id", "text") == expected


def test_removes_short_duplicates_but_keeps_lines_without_words(spark):
    docs = make_corpus(
        spark,
        [
            (1, "All rights reserved.\n--\nHi"),
            (2, "Own\nall rights reserved\n--\n"),
            (3, "Hi"),
        ],
    )
    assert values(remove_repeats(docs)) == [
        (1, "All rights reserved.\n--\nHi", []),
        (2, "Own\n--\n", [{"start": 4, "end": 24, "source_id": 1}]),
        (3, "", [{"start": 0, "end": 2, "source_id": 1}]),
    ]


def test_keeps_paragraph_in_top_ranked_document_and_records_source_id(spark):
    shared = "one two three\nfour five six"
    docs = make_corpus(
        spark,
        [(1, f"é\n\n{shared}\n \nend"), (2, shared.replace("\n", " ")), (None, shared)],
    )
    assert values(
        remove_repeats(docs, DedupUnits(PARAGRAPH_BREAK), rank=-col("doc_id"))
    ) == [
        (None, "", [{"start": 0, "end": 27, "source_id": 2}]),
        (1, "é\n\nend", [{"start": 3, "end": 33, "source_id": 2}]),
        (2, "one two three four five six", []),
    ]


def test_removes_duplicate_fifty_word_passages_within_lines(spark):
    documents = [
        (
            100 * copy + seed,
            f"{generate_text(1000 * copy + seed, seed)} {generate_text(seed, 50)} {generate_text(5000 * copy + seed, 30)}",
        )
        for seed in range(40)
        for copy in (1, 2)
    ]
    deduplicated = values(remove_repeats(make_corpus(spark, documents)))
    for (doc_id, original), (_, text, spans) in zip(
        sorted(documents), deduplicated, strict=True
    ):
        if doc_id < 200:
            assert (text, spans) == (original, [])
        else:
            (span,) = spans
            removed_text = original[span["start"] : span["end"]]
            assert (
                removed_text == generate_text(doc_id - 200, 50)
                and span["source_id"] == doc_id - 100
            )
            assert text == original.replace(removed_text, "")


def test_passage_deduplication_matches_brute_force(spark, monkeypatch):
    """The excerpts overlap, so the first document containing the middle of a passage often lacks its ends."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    rng = random.Random(2)
    source_words = generate_text(1, 3000).split()
    documents = [
        (-period, " ".join([generate_text(100 + period, period)] * (200 // period)))
        for period in (60, 23, 7, 2)
    ]
    for doc_id in range(40):
        excerpts = [
            source_words[i : i + rng.randint(35, 110)]
            for i in rng.sample(range(3000), 3)
        ]
        documents.append(
            (
                doc_id,
                " 😀 ".join(rng.choice([" ", ",  "]).join(words) for words in excerpts),
            )
        )
    deduplicated = values(remove_repeats(make_corpus(spark, documents[::-1])))
    seen = {}
    for (doc_id, original), (_, text, spans) in zip(
        documents, deduplicated, strict=True
    ):
        words, source_ids = list(re.finditer(r"\w+", original)), {}
        for passage in zip(*(words[i:] for i in range(50))):
            start, end = passage[0].start(), passage[-1].end()
            source_id, source_end = seen.setdefault(
                tuple(word[0] for word in passage), (doc_id, end)
            )
            for i in range(
                max(start, source_end) if source_id == doc_id else start, end
            ):
                source_ids[i] = min(source_id, source_ids.get(i, source_id))
        assert text == "".join(
            char for i, char in enumerate(original) if i not in source_ids
        )
        assert all(
            span["source_id"]
            == min(map(source_ids.get, range(span["start"], span["end"])))
            for span in spans
        )


def test_self_repeating_text_keeps_first_passage(spark):
    assert values(
        remove_repeats(make_corpus(spark, [(1, " ".join(["la"] * 500))])), "text"
    ) == [" ".join(["la"] * 50)]


def test_line_is_not_a_duplicate_of_its_own_full_length_ngram(spark):
    text = "".join(f"{generate_text(seed, 31)}.\n" for seed in range(60))
    assert values(remove_repeats(make_corpus(spark, [(1, text)])), "text") == [text]


def test_deduplicates_edge_case_rows_and_handles_empty_input(spark):
    docs = make_corpus(spark, make_edge_case_rows(), clashing=True)
    expected = make_corpus(
        spark,
        [
            (doc_id, "" if text == "ONE" else text)
            for doc_id, text in make_edge_case_rows()
        ],
        clashing=True,
    )
    assert values(remove_repeats(docs).drop("removed_spans")) == values(
        expected.drop("removed_spans")
    )
    assert rows(remove_repeats(make_corpus(spark, []))) == []


def test_removes_only_previously_seen_text(spark, given_data):
    rows_by_id = {
        row["doc_id"]: row
        for row in rows(queries.documents_without_repeats(spark, given_data))
    }
    seen_hashes, vocabulary = set(), set()
    for document in sorted(
        read_parquet_rows(given_data, "documents"),
        key=lambda document: document["doc_id"],
    ):
        row, words = rows_by_id.pop(document["doc_id"]), split_words(document["text"])
        passage_hashes = {hash(words[i : i + 50]) for i in range(len(words) - 49)}
        assert row["has_repeats"] or not passage_hashes & seen_hashes
        assert len(row["text"]) + row["removed_chars"] == len(document["text"])
        vocabulary.update(split_words(row["text"]))
        assert vocabulary.issuperset(words)
        seen_hashes |= passage_hashes
    assert not rows_by_id
