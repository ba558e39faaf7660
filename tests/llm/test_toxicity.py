import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cartwheel.llm import jaccard_join, queries, toxicity
from cartwheel.llm.toxicity import (
    Dictionaries,
    _build_training_examples,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from cartwheel.llm.words import Alphabet, Words
from cartwheel.operators import joins
from cartwheel.session import materialize
from cartwheel.sources.tables import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows, values

# Synthetic insults, plus a synthetic polite word that appears only in non-toxic texts.
INSULTS = ["grobnik", "zugwort", "blarghast", "snivq"]
POLITE_WORD = "kindwell"


def generate_text_with_words(seed: int, extra_words: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for _ in range(3):
        words.insert(rng.randrange(100), rng.choice(extra_words))
    return " ".join(words)


def make_labels(spark, labels):
    return create_small_dataframe(spark, labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with many near-duplicates of one toxic text and null, duplicate and conflicting labels."""
    documents = [
        (
            doc_id,
            generate_text_with_words(doc_id, INSULTS if doc_id < 60 else [POLITE_WORD]),
        )
        for doc_id in range(300)
    ]
    documents += [
        (doc_id, mutate_text(generate_text_with_words(777, INSULTS), doc_id, 1))
        for doc_id in range(-80, 0)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id, _ in documents]
    labels += [
        (None, 1),
        (70, None),
        (70, 0),
        (0, 0),
        (9001, 1),
        (9002, 0),
        (9008, 0),
        (12345, 1),
    ]
    return train_toxicity_model(
        make_corpus(spark, documents + make_edge_case_rows(), clashing=True),
        make_labels(spark, labels),
    )


def test_each_dictionary_compresses_the_words_of_its_own_class(model):
    texts = pa.array(
        [
            f"{generate_text(1, 20)} {word} {generate_text(2, 5)}"
            for word in ("GROBNIK!", POLITE_WORD, "neither")
        ]
    )
    dictionaries = Dictionaries(model.dictionaries.toxic, model.dictionaries.ordinary)
    assert np.sign(dictionaries.gains(Words(texts, Alphabet()))[0]).tolist() == [
        1,
        -1,
        0,
    ]


def test_unrelated_dictionaries_give_no_compression_gain():
    unrelated_dictionaries = Dictionaries(
        toxic=random.Random(1).randbytes(1600), ordinary=b""
    )
    assert not unrelated_dictionaries.gains(
        Words(pa.array([generate_text(1, 100_000)]), Alphabet())
    )[0].any()


def test_drops_unseen_toxic_texts_and_keeps_clean_texts(spark, model):
    documents = [
        (
            seed,
            (
                generate_text_with_words(seed, INSULTS)
                if seed % 2
                else generate_text(seed, 100)
            ),
        )
        for seed in range(1000, 1060)
    ]
    documents.append((2000, generate_text(777, 100)))
    docs_df = make_corpus(spark, documents, clashing=True)
    assert values(drop_toxic(docs_df, model, 0.3)) == values(
        docs_df.filter("doc_id % 2 = 0")
    )


def test_learns_stems_from_word_variants_but_not_from_repetition(spark):
    variant_groups = [
        "grobnik grobnel grobnast",
        "grobna grobnor grobnul",
        "grobnix grobnesh grobnim",
    ]
    toxic_texts = [
        f"{generate_text(seed, 60)} {variants} {'filler ' * 200}"
        for seed, variants in enumerate(variant_groups)
    ]
    documents = list(
        enumerate([*toxic_texts, *(generate_text(seed, 60) for seed in range(10, 30))])
    )
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in documents]
    )
    dictionaries = train_toxicity_model(
        make_corpus(spark, documents), labels_df
    ).dictionaries
    texts = pa.array(
        [
            f"{generate_text(50, 20)} {word} {generate_text(51, 5)}"
            for word in ("grobnatch", "filler")
        ]
    )
    assert np.sign(dictionaries.gains(Words(texts, Alphabet()))[0]).tolist() == [1, 0]


def test_training_examples_keep_partial_overlaps_and_drop_near_duplicates(spark):
    overlapping_texts = [
        f"{generate_text(1, 60)} {generate_text(seed, 40)}" for seed in range(100, 140)
    ]
    documents = list(
        enumerate(
            [
                *overlapping_texts,
                *(mutate_text(generate_text(2, 200), seed, 1) for seed in range(5)),
            ]
        )
    )
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id in (0, 43))) for doc_id, _ in documents]
    )
    assert values(
        _build_training_examples(make_corpus(spark, documents), labels_df), "text"
    ) == sorted([*overlapping_texts, documents[43][1]])


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_deduplicated_example_is_toxic_if_any_exact_duplicate_is_toxic(
    spark, monkeypatch, broadcast_bytes
):
    """Cover null and duplicate IDs, duplicate rows, and null, empty or whitespace-only texts."""
    for module in (joins, jaccard_join):
        monkeypatch.setattr(module, "BROADCAST_BYTES", broadcast_bytes)
    conflicting_text, clean_text, other_text = (
        generate_text(seed, 50) for seed in range(3)
    )
    documents = [
        *enumerate(
            [
                conflicting_text,
                conflicting_text,
                conflicting_text,
                clean_text,
                clean_text,
                None,
                "",
                " \x0b",
                " \x0b",
                "\xa0",
                "\xa0",
            ]
        )
    ]
    documents += [
        (3, clean_text),
        (3, other_text),
        (5, None),
        (None, generate_text(4, 50)),
    ]
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id in (1, 2, 6, None))) for doc_id, _ in documents]
    )
    actual = values(
        _build_training_examples(make_corpus(spark, documents), labels_df).selectExpr(
            "text", "slot % 2"
        )
    )
    assert actual == sorted(
        [
            (conflicting_text, 1),
            (clean_text, 0),
            (other_text, 0),
            ("", 1),
            (" \x0b", 0),
            ("\xa0", 0),
        ]
    )


def test_partially_deduplicates_texts_before_join_without_shuffling_them(
    spark, monkeypatch, capsys
):
    materialized_dfs = []

    def explain_and_materialize(df):
        df.explain("formatted")
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(toxicity, "materialize", explain_and_materialize)
    docs_df = make_corpus(
        spark, [(doc_id, generate_text(1, 50)) for doc_id in range(100)]
    ).coalesce(1)
    _build_training_examples(
        docs_df, make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    )
    assert values(materialized_dfs[-1], "toxic") == [0, 1]
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert [re.findall(r"(\w+)#", columns) for columns in shuffle_inputs] == [
        ["doc_id", "max"]
    ]


def test_locates_toxic_span_at_end_of_long_text(spark, model):
    text = f"😀 {generate_text(1, 32_000)} Zugwort, grobnik."
    (spans,) = values(
        score_toxicity(make_corpus(spark, [(1, text)]), model), "toxic_spans"
    )
    assert text[spans[-1]["start"] : spans[-1]["end"]] == "Zugwort, grobnik"


def test_edge_case_rows_score_low_and_empty_input_returns_no_rows(spark, model):
    scored_rows = rows(
        score_toxicity(make_corpus(spark, make_edge_case_rows(), clashing=True), model)
    )
    assert [0 <= row["score"] < 0.3 for row in scored_rows] == [True] * len(
        make_edge_case_rows()
    )
    assert rows(score_toxicity(make_corpus(spark, []), model)) == []


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_score_is_constant_without_labels_for_both_classes(spark, marks):
    docs_df = make_corpus(
        spark,
        [
            (1, generate_text_with_words(1, INSULTS)),
            (2, generate_text(2, 50)),
            (3, None),
        ],
    )
    (score,) = set(
        values(
            score_toxicity(
                docs_df, train_toxicity_model(docs_df, make_labels(spark, marks))
            ),
            "score",
        )
    )
    assert 0 < score < 0.3


def test_held_out_precision_and_recall_exceed_90_percent(spark, given_data):
    data_dir = given_data.replace("sf0.01", "sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(data_dir, "labels")
    }
    held_out_rows = [
        row
        for row in rows(queries.document_toxicity(spark, data_dir))
        if row["held_out"]
    ]
    outcomes = [
        (labels_by_id[row["doc_id"]], row["predicted"])
        for row in held_out_rows
        if row["doc_id"] in labels_by_id
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.9 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives > 0.9 * (true_positives + outcomes.count((0, 1)))
