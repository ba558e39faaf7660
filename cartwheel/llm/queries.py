"""Jobs that apply each operator, with its production settings, to the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from cartwheel.llm.corpus import is_holdout, read_corpus_table
from cartwheel.llm.decontamination import find_contamination
from cartwheel.llm.jaccard_join import JaccardJoin
from cartwheel.llm.language_id import identify_languages, train_language_model
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.repeats import remove_repeats
from cartwheel.llm.secret_scan import SecretScanner, find_secrets, learn_identifiers
from cartwheel.llm.sharding import assign_shards
from cartwheel.llm.spans import total_span_length
from cartwheel.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.3
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents, then predict the language and language spans of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_holdout()))
    )
    return predictions.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kind and offsets of the secrets in each document, without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(docs, SecretScanner(learn_identifiers(docs))).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_findings(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
        size(filter_by_kind("novel")).cast("bigint").alias("n_novel"),
        array_max("secrets.novelty").alias("max_novelty"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% Jaccard similarity on three-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    ).components()


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages across documents, keeping the first occurrence, and report the removed spans."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (size("removed_spans") > 0).alias("has_repeats"),
        size("removed_spans").cast("bigint").alias("n_removed"),
        total_span_length("removed_spans").alias("removed_chars"),
        "removed_spans",
        "text",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 24 shards of equal row count and return a manifest of size, checksum, shard and slot."""
    text = coalesce("text", lit(""))
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(manifest, NUM_SHARDS, order=manifest.columns).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 4,096 tokens and return a manifest with a checksum per piece."""
    return pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the labels and score every document."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        build_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted, "toxic_spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by a word 10-gram from a benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``data_dir``, excluding the held-out labels so they can be used for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout())
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with token ids and their CRC32. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return pack_documents(docs, tokenizer_file, EOS_TOKEN_ID).select(
        *(
            "doc_id",
            "start",
            "length",
            crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("tier", "step_id", "device", "token_ids"),
    )
