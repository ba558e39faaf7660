"""Synthetic documents for testing the corpus operators."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartwheel.sources.tables import create_small_dataframe

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row document cell count salt salts group found rank number position score sketch secrets start end slot shard "
    "n_hit removed_spans set_id lang_pred toxic stays copies lot a.b"
).split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ka lo mi ren tu vas po nel di shu gor fe",
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null or duplicate ids, duplicate rows, and null, empty, very long or unusual Unicode text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (9004, "12345 !?"),
        (9005, "Ünḯcode 語 😀 nul\x00 no break İstanbul ΟΔΟΣ   \x1c end"),
        (9006, generate_text(9006, 30_000)),
        (9007, "x" * 20_000),
        (9008, generate_text(9008, 12)),
        (9008, generate_text(9008, 12)),
        (9008, generate_text(9009, 12)),
        (None, generate_text(9010, 12)),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, "ONE"),
    ]


def make_corpus(
    spark: SparkSession, documents: list[tuple], clashing: bool = False
) -> DataFrame:
    docs = create_small_dataframe(
        spark, documents, "doc_id bigint, text string"
    ).coalesce(3)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS]
    )


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_parquet_table(
    data_dir: Path, table_name: str, **columns: pa.Array | list
) -> str:
    pq.write_table(pa.table(columns), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, documents: list[tuple]) -> str:
    doc_id = pa.array([doc_id for doc_id, _ in documents], pa.int64())
    text = pa.array([text for _, text in documents], pa.string())
    n_chars = pa.array(
        [text and len(text) or None for _, text in documents], pa.int64()
    )
    nulls = pa.nulls(len(documents), pa.string())
    return write_parquet_table(
        data_dir,
        "documents",
        doc_id=doc_id,
        text=text,
        lang=nulls,
        source=nulls,
        n_chars=n_chars,
    )
