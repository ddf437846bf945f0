"""Exact deduplication by content-defined chunking, using only Spark SQL functions.

Each text is split at content-defined boundaries, and each distinct chunk is assigned an ID. A
document is represented by its ordered sequence of chunk IDs (the `recipe` column), so documents are
equal if and only if their sequences are. Only chunks with a repeated digest are compared, and whole
documents are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.folders import ScratchFolder
from lendmart.llm.corpus import WHITE_SPACE, select_texts, exclude_documents
from lendmart.llm.scratch import store
from lendmart.operators.joins import lookup_join

# After 256 characters, a chunk ends where three characters repeat at an offset of eight, which
# occurs in any writing system. Otherwise it ends at 4,096 characters.
CHUNK_PATTERN = r"(?s).{256,4085}?(...).{5}\1|.{1,4096}"


def find_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per document with `keep_id` (the group's longest document, ties broken by lowest
    ID), `group_size`, `kept` (whether this is that document) and `text_sha256` of the compared text.
    Null, empty and blank texts form one group. Other edge cases follow the package's conventions.
    """
    with ScratchFolder(docs.sparkSession, "chunks") as scratch:
        chunks = store(split_into_chunks(select_texts(docs)), scratch)
        sequences = store(_build_chunk_sequences(_assign_chunk_ids(chunks, scratch)))
    canonical_id = F.min(F.struct(-F.col("characters"), "doc_id"))["doc_id"]
    groups = sequences.groupBy("recipe").agg(
        canonical_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    docs_with_groups = lookup_join(
        sequences, store(groups.filter("group_size > 1")), ["recipe"], "left"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return docs_with_groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `find_copies` marks as `kept`, preserving all columns."""
    return exclude_documents(docs, find_copies(docs).filter(~F.col("kept")))


def split_into_chunks(texts: DataFrame) -> DataFrame:
    """Return one row per `chunk`, with `position` and `digest`. A blank text yields one null chunk."""
    normalized_texts = texts.select(
        "doc_id",
        F.length("text").alias("characters"),
        F.regexp_replace("text", WHITE_SPACE, "").alias("bare"),
    )
    exploded_chunks = F.posexplode_outer(
        F.regexp_extract_all("bare", F.lit(CHUNK_PATTERN), 0)
    )
    chunks = normalized_texts.withColumn("text_sha256", F.sha2("bare", 256)).select(
        "doc_id",
        "characters",
        "text_sha256",
        exploded_chunks.alias("position", "chunk"),
    )
    return chunks.withColumn("digest", _digest(F.col("chunk")))


def _digest(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _assign_chunk_ids(chunks: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Add an `identifier` column: the digest, plus a variant number in case of a hash collision."""
    repeated_digests = (
        chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = lookup_join(
        chunks, store(repeated_digests, scratch), ["digest"], "left_semi"
    )
    chunks_by_digest = candidates.groupBy("digest").agg(
        F.sort_array(F.collect_set("chunk")).alias("all")
    )
    collisions = chunks_by_digest.filter(F.size("all") > 1).select(
        "digest", F.posexplode("all").alias("variant", "chunk")
    )
    collisions = store(collisions, scratch)
    if collisions.isEmpty():
        return chunks.withColumn("identifier", F.hex("digest"))
    with_variants = lookup_join(chunks, collisions, ["digest", "chunk"], "left")
    return with_variants.withColumn(
        "identifier", F.concat_ws(".", F.hex("digest"), "variant")
    )


def _build_chunk_sequences(chunks: DataFrame) -> DataFrame:
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "identifier")))[
        "identifier"
    ]
    return chunks.groupBy("doc_id", "characters", "text_sha256").agg(
        F.array_join(ordered_ids, " ").alias("recipe")
    )
