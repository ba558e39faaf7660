"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, then near duplicates, then benchmark-contaminated documents. The remaining documents have
their secrets redacted and are tokenized and packed. Each stage is materialized as Parquet in the shared folder before
the next reads it, so losing an executor only reruns that executor's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from cartwheel.llm import queries
from cartwheel.llm.corpus import read_corpus_table
from cartwheel.llm.decontamination import drop_contaminated
from cartwheel.llm.jaccard_join import JaccardJoin
from cartwheel.llm.secret_scan import SecretScanner, learn_identifiers, redact_secrets
from cartwheel.llm.toxicity import drop_toxic
from cartwheel.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(
        docs, queries.build_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles, keeping the smallest id."""
    return JaccardJoin(docs, shingle_words=5, percent=80).deduplicated()


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    masked = redact_secrets(docs, SecretScanner(learn_identifiers(docs)))
    return masked.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence and training step."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
