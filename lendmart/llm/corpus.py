"""Helpers for reading corpus tables and normalizing the input to every operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.scratch import store
from lendmart.operators.joins import lookup_join

WHITE_SPACE = r"[\x20\x09-\x0D]"

_ROW_OVERHEAD_BYTES = 64


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null `key_col`, and keep the row with the greatest `order_col` per key.

    Only the keys are shuffled unless there are duplicates.
    """
    df = df.filter(F.col(key_col).isNotNull())
    if df.select(key_col).groupBy(key_col).count().filter("count > 1").isEmpty():
        return df
    packed_df = df.select(key_col, order_col, F.struct("*").alias("row"))
    return (
        packed_df.groupBy(key_col)
        .agg(F.max_by("row", F.struct(order_col)).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with non-null `doc_id` and `text` columns."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return deduplicate_by_key(texts, "doc_id", "text")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_docs`, preserving all columns."""
    excluded_ids = store(excluded_docs.select("doc_id"))
    return lookup_join(
        deduplicate_by_key(docs, "doc_id", "text"),
        excluded_ids,
        ["doc_id"],
        "left_anti",
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so that empty texts count."""
    row_bytes = F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    return texts.agg(F.sum(row_bytes)).first()[0] or 0


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in `fold`, assigned by the CRC32 of `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join a deterministic sample of at most `max_rows` labels to their texts."""
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return texts.join(F.broadcast(sampled_labels), "doc_id")
