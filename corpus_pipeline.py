"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the corpus tables.
Intermediate results are written to Parquet, so losing an executor recomputes at most one stage.

    spark-submit corpus_pipeline.py /data/corpus /data/sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lendmart.llm.corpus import read_table
from lendmart.llm.exact_dedup import drop_exact_duplicates
from lendmart.llm.jaccard_join import drop_near_duplicates
from lendmart.llm.mixing import fit_sampling_rates, resample
from lendmart.llm.packing import pack_sequences
from lendmart.llm.queries import TARGET_MIX, domain_classifier, toxicity_model
from lendmart.llm.scratch import store
from lendmart.llm.toxicity import drop_toxic
from lendmart.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences. Null and blank texts collapse to one."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs, words=5, percent=80)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the largest sample that fits the target domain mix. Empty texts are sampled as usual.

    Sampling is without replacement, because repeating documents would undo the deduplication.
    """
    classifier = domain_classifier(spark, sf_dir)
    return resample(
        docs,
        fit_sampling_rates(docs, classifier, TARGET_MIX, budget=None, max_rate=1.0),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into token id sequences. A null or empty text yields only its end token."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. See `lendmart.llm` for edge-case rows and empty tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
