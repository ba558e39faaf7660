import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwheel.llm import queries
from cartwheel.llm.cells import partition_into_cells
from cartwheel.llm.packing import assemble_sequences, fill_tiers, pack_documents
from cartwheel.llm.tokenizing import TextEncoder
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows, values

BY_WORD, BY_BYTE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0.,!'sSéÿßÀΣİ́語1",
    "word",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[BY_WORD, BY_BYTE], ids=["by word", "by byte"])
def tokenizers(request):
    return TextEncoder(request.param.read_text()), Tokenizer.from_file(
        str(request.param)
    )


def group_by_sequence(pieces: list[dict]) -> list[list[dict]]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in sequence), initial=0)
        assert (
            offsets == [piece["offset"] for piece in sequence]
            and end <= sequence[0]["tier"]
        )
    return list(sequences.values())


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(tokenizers, texts):
    encoder, tokenizer = tokenizers
    ids, counts = encoder.encode(pa.array(texts), 2)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_long_sequences_are_filled_from_shorter_tiers():
    assert fill_tiers([19, 6, 2, 4, 3, 3], [4, 8]) == {
        8: [[(8, 0, 8)], [(8, 0, 0)], [(6, 1, 0), (2, 2, 0)]],
        4: [
            [(4, 3, 0)],
            [(3, 5, 0), (1, 0, 16)],
            [(3, 4, 0), (1, 0, 17)],
            [(1, 0, 18)],
        ],
    }


def test_documents_within_max_length_are_rarely_split():
    rng = random.Random(1)
    lengths = [min(4096, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(5000)]
    tiers = fill_tiers(lengths, [1024, 2048, 4096]).values()
    piece_counts = Counter(
        piece.document
        for sequences in tiers
        for sequence in sequences
        for piece in sequence
    )
    assert (
        len(piece_counts) == 5000
        and sum(count > 1 for count in piece_counts.values()) < 500
    )


def test_every_token_is_packed_exactly_once(spark, given_data):
    tokenizer = Tokenizer.from_file(str(BY_WORD))
    pieces = rows(queries.packed_pieces(spark, given_data))
    by_document = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        by_document[piece["doc_id"]].append(piece)
    for document in read_parquet_rows(given_data, "documents"):
        ids = np.array(
            [*tokenizer.encode(document["text"], add_special_tokens=False).ids, 2],
            "<u4",
        )
        offset = 0
        for piece in by_document.pop(document["doc_id"]):
            checksum = zlib.crc32(ids[offset : offset + piece["length"]])
            assert (piece["start"], piece["ids_crc32"], piece["doc_tokens"]) == (
                offset,
                checksum,
                len(ids),
            )
            offset += piece["length"]
        assert offset == len(ids)
    assert not by_document
    assert (
        sum(
            sum(piece["length"] for piece in seq) < seq[0]["tier"]
            for seq in group_by_sequence(pieces)
        )
        <= 1
    )

    costs = defaultdict(Counter)
    for piece in pieces:
        costs[piece["step_id"], piece["tier"]][piece["device"]] += piece["length"] ** 2
    assert len(costs) == len({piece["step_id"] for piece in pieces})
    full_steps = [step for step in costs.values() if len(step) == 8]
    assert sum(step.total() for step in full_steps) > 0.9 * sum(
        8 * max(step.values()) for step in full_steps
    )


def test_packing_edge_case_rows_is_independent_of_partitioning(spark):
    documents = [*make_edge_case_rows(), *((i, generate_text(i, i)) for i in range(60))]
    docs = make_corpus(spark, documents, clashing=True)
    tokenizer = Tokenizer.from_file(str(BY_WORD))
    pieces, repacked = (
        pack_documents(df, BY_WORD, 2, (64, 256), 2, 100_000)
        for df in (docs, docs.repartition(5))
    )
    assert values(pieces) == values(repacked)
    sequences = rows(assemble_sequences(pieces, pad_id=70_000))
    assert len(sequences) == len(group_by_sequence(rows(pieces)))
    token_counts = Counter()
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence["token_ids"], "<u4").tolist(), sum(
            sequence["piece_lengths"]
        )
        assert ids[n_tokens:] == [70_000] * (sequence["tier"] - n_tokens)
        token_counts.update(ids[:n_tokens])
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in documents
    )
    assert token_counts == Counter(
        token_id for ids in encoded for token_id in [*ids, 2]
    )
    assert rows(pack_documents(make_corpus(spark, []), BY_WORD, 2)) == []


def test_heavily_duplicated_row_does_not_skew_cells(spark):
    cells = partition_into_cells(
        make_corpus(
            spark,
            [(1, "x" * 744)] * 1000 + [(doc_id, "y" * 744) for doc_id in range(1000)],
        ),
        100_000,
    )
    sizes = values(cells.rows.groupBy("cell").count(), "count")
    assert cells.count == len(sizes) == 20 and sum(sizes) == 2000 and max(sizes) < 140
