"""Entry points that run each operator with production settings on a folder of corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.corpus import in_fold, read_table
from lendmart.llm.exact_dedup import find_copies
from lendmart.llm.jaccard_join import near_duplicate_groups
from lendmart.llm.line_dedup import dedup_lines
from lendmart.llm.lm_scoring import score_documents
from lendmart.llm.mixing import (
    DomainClassifier,
    fit_domain_classifier,
    fit_sampling_rates,
)
from lendmart.llm.neighbours import nearest_neighbours
from lendmart.llm.packing import pack_sequences, explode_segments
from lendmart.llm.suffix_dedup import remove_repeats
from lendmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Target fraction of training tokens for each domain.
TARGET_MIX = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.11, "low_quality": 0.05}

# The fold held out from training, as (fold, number of folds).
TOXICITY_HELD_OUT = (2, 4)
LANGUAGE_MODEL_HELD_OUT = (1, 5)


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return stats and a hash of the rest."""
    return remove_repeats(read_table(spark, folder, "documents"), length=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the held-out fold."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*TOXICITY_HELD_OUT))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out fold."""
    scores = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    held_out = in_fold(*TOXICITY_HELD_OUT).alias("held_out")
    n_matches = F.size("matches").alias("n_matches")
    return scores.select("doc_id", held_out, "score", "predicted", n_matches)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near-duplicates (80% similarity) of an earlier line."""
    return dedup_lines(read_table(spark, folder, "documents"), percent=80)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position."""
    return explode_segments(
        pack_sequences(read_table(spark, folder, "documents"), length=2048, end_id=1)
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), words=3, percent=90
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under language models trained on four of five folds."""
    documents = read_table(spark, folder, "documents")
    return score_documents(documents, in_fold(*LANGUAGE_MODEL_HELD_OUT))


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def domain_classifier(spark: SparkSession, folder: str) -> DomainClassifier:
    """Train the domain classifier, labelling by language at quality 1 and `low_quality` at 0."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, "low_quality"
    )
    labels = labels.join(documents.select("doc_id", "lang"), "doc_id").withColumn(
        "domain", domain
    )
    return fit_domain_classifier(documents, labels, list(TARGET_MIX))


def mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates for a corpus-sized epoch that matches `TARGET_MIX`."""
    documents = read_table(spark, folder, "documents")
    return fit_sampling_rates(documents, domain_classifier(spark, folder), TARGET_MIX)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are exact duplicates, ignoring whitespace differences."""
    return find_copies(read_table(spark, folder, "documents"))
