"""The insults and the credential in these documents are synthetic test data."""

from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from cartwheel.llm.corpus import read_corpus_table
from cartwheel.session import materialize
from tests.llm.support import (
    mutate_text,
    make_edge_case_rows,
    generate_text,
    write_parquet_table,
    write_documents,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import QUESTION
from tests.llm.test_toxicity import INSULTS, generate_text_with_words
from tests.support import rows, values


def write_pipeline_inputs(
    directory: Path,
    documents: list[tuple],
    labels: dict[int, int],
    questions: list[str],
) -> str:
    write_parquet_table(
        directory,
        "labels",
        doc_id=pa.array(labels, pa.int64()),
        toxic=pa.array(labels.values(), pa.int32()),
    )
    write_parquet_table(
        directory,
        "benchmark",
        item_id=pa.arange(0, len(questions)),
        text=pa.array(questions, pa.string()),
    )
    return write_documents(directory, documents)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    *edge_cases, uppercase_duplicate = dict.fromkeys(make_edge_case_rows())
    clean = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(200)] + edge_cases
    toxic = [
        (doc_id, generate_text_with_words(doc_id, INSULTS))
        for doc_id in range(200, 260)
    ]
    duplicates = [
        (300, generate_text(5, 100)),
        (301, mutate_text(generate_text(6, 100), 1, 1)),
        (9008, generate_text(9008, 12)),
        (None, generate_text(7, 100)),
    ]
    duplicates.append(uppercase_duplicate)
    contaminated = [(400, f"{generate_text(400, 30)} {QUESTION}")]
    unredacted, redacted = (
        [(500, f"{generate_text(500, 30)} password: {value}")]
        for value in ("hunter2222222", "[SECRET]")
    )
    labels = {doc_id: int(doc_id >= 200) for doc_id in range(250)}
    data_dir = write_pipeline_inputs(
        tmp_path,
        clean + toxic + duplicates + contaminated + unredacted,
        labels,
        [QUESTION],
    )

    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    input_dtypes, (*filters, (_, pack)) = docs.dtypes, corpus_pipeline.STAGES
    remaining_by_stage = [
        duplicates + contaminated + unredacted,
        contaminated + unredacted,
        unredacted,
        redacted,
    ]
    for (_, stage), remaining in zip(filters, remaining_by_stage, strict=True):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        assert sorted(values(docs, "doc_id", "text"), key=repr) == sorted(
            clean + remaining, key=repr
        )
    assert values(docs.filter("doc_id = 500"), "n_chars") == [len(redacted[0][1])]
    assert values(pack(spark, docs, data_dir).filter("start = 0"), "doc_id") == values(
        docs, "doc_id"
    )


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_pipeline_inputs(tmp_path, [], {}, [])))
        == []
    )
