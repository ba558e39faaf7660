from itertools import pairwise, product

import numpy as np
import pytest

from cartwheel.llm import language_id, queries
from cartwheel.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from cartwheel.sources.tables import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows, values

# Synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ka lo mi ren tu vas",
    "bb": "sch eit ung pfe zwo ach",
    "cy": "да не то ру жи ль",
    "zh": "語 水 山 人",
}


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    labelled += [(None, "aa"), ("", "empty"), ("words without a language", None)]
    return train_language_model(
        create_small_dataframe(spark, labelled, "text string, lang string")
    )


def test_viterbi_matches_brute_force():
    bounds = np.array([0, 0, 1, 7, 7, 11, 18])
    scores = np.random.default_rng(1).normal(size=(3, 18)) * 2

    def score_path(path, start):
        return sum(
            scores[state, start + i] for i, state in enumerate(path)
        ) - 1.5 * np.count_nonzero(np.diff(path))

    decoded = viterbi_decode(scores, bounds, 1.5)
    for start, stop in pairwise(bounds):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=stop - start)
        )
        assert score_path(decoded[start:stop], start) == pytest.approx(best_score)


def test_spans_split_at_language_boundaries(spark, model):
    segment_specs = [("aa", 40), ("bb", 15), ("cy", 1), ("zh", 3), ("aa", 10)]
    segments = [
        generate_text(50 + n_words, n_words, SYLLABLES[lang])
        for lang, n_words in segment_specs
    ]
    text = "😀 " + ". ".join(segments)
    (row,) = rows(identify_languages(make_corpus(spark, [(1, text)]), model))
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["lang_spans"]
    ] == [(lang, segment) for (lang, _), segment in zip(segment_specs, segments)]
    lengths = [len(segment.replace(" ", "")) for segment in segments]
    assert (row["lang_pred"], row["score"]) == (
        "aa",
        pytest.approx((lengths[0] + lengths[-1]) / sum(lengths)),
    )


@pytest.mark.parametrize(
    ("penalty", "languages"), [(10.0, ["aa"]), (1.0, ["aa", "bb", "aa"])]
)
def test_switch_penalty_controls_single_word_spans(spark, model, penalty, languages):
    text = f"{generate_text(1, 9, SYLLABLES['aa'])} scheitung {generate_text(2, 9, SYLLABLES['aa'])}"
    assert values(
        identify_languages(make_corpus(spark, [(1, text)]), model, penalty),
        "lang_spans.lang",
    ) == [languages]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    result = identify_languages(
        make_corpus(spark, [(1, "щфц"), (2, "龍"), (3, "ქართ")]), model
    )
    *known_scripts, (_, predicted_lang, score) = values(
        result, "doc_id", "lang_pred", "score"
    )
    assert known_scripts == [(1, "cy", 1.0), (2, "zh", 1.0)]
    assert predicted_lang in SYLLABLES and score == pytest.approx(
        1 / len(SYLLABLES), abs=0.1
    )


def test_classifies_edge_case_rows_and_preserves_input_columns(spark, model):
    predictions = rows(
        identify_languages(
            make_corpus(spark, [*make_edge_case_rows(), (1, "\u0301")], clashing=True),
            model,
        )
    )
    assert len(predictions) == len(make_edge_case_rows()) + 1
    for row in predictions:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert (
            0 < row["score"] <= 1
            if has_letter
            else (row["score"], row["lang_spans"]) == (0, [])
        )
        assert row["a.b"] == "theirs"


def test_language_is_undetermined_without_training_data(spark, model):
    empty_model = train_language_model(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    assert values(
        identify_languages(make_corpus(spark, [(1, "word")]), empty_model), "lang_pred"
    ) == ["und"]
    assert rows(identify_languages(make_corpus(spark, []), model)) == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            create_small_dataframe(
                spark, [("a", "aa"), ("b", "bb")], "text string, lang string"
            )
        )


def test_accuracy_on_held_out_documents(spark, given_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(given_data, "documents")
    }
    predictions = rows(queries.document_languages(spark, given_data))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(is_correct) / len(predictions) < 0.3
    )
    assert np.mean(is_correct) > 0.98
