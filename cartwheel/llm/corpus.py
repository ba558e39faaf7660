"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cartwheel.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def document_key() -> Column:
    """Return a non-null composite key of document id and text hash.

    The key distinguishes documents even when ids are null or reused. Duplicate rows have the same key.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key as ``document`` and nest all columns in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def is_holdout() -> Column:
    """Return true for the 25% of documents held out from training. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
