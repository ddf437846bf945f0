"""Tests for the edge-case handling shared by all document operators."""

import pytest
from pyspark.sql import functions as F

from lendmart.llm.exact_dedup import find_copies
from lendmart.llm.jaccard_join import near_duplicate_groups
from lendmart.llm.line_dedup import dedup_lines
from lendmart.llm.lm_scoring import LanguageModelConfig, score_documents
from lendmart.llm.mixing import fit_domain_classifier, fit_sampling_rates
from lendmart.llm.packing import pack_sequences, explode_segments
from lendmart.llm.suffix_dedup import remove_repeats
from lendmart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import collect_by_id, make_documents, make_edge_case_documents


def toxicity(docs):
    model = fit_toxicity(
        docs, docs.select("doc_id", (F.col("doc_id") == 1).alias("toxic"))
    )
    return score_toxicity(docs, model).withColumn("n_matches", F.size("matches"))


def mixing(docs):
    classifier = fit_domain_classifier(
        docs, docs.select("doc_id", F.lit("web").alias("domain")), ["web"]
    )
    return fit_sampling_rates(docs, classifier, {"web": 1})


def scoring(docs):
    return score_documents(
        docs, F.col("doc_id") == 2, settings=LanguageModelConfig(phases=1)
    )


def packing(docs):
    return explode_segments(pack_sequences(docs))


# Maps each operator to an output column and its expected values for the texts "b c d", null, "" and "b c d".
EXPECTED = {
    remove_repeats: ("n_bytes", [5, 0, 0, 5]),
    toxicity: ("n_matches", [0, 0, 0, 0]),
    dedup_lines: ("text", ["b c d", "", "", ""]),
    packing: ("length", [4, 1, 1, 4]),
    near_duplicate_groups: ("component_id", [1, 2, 3, 1]),
    scoring: ("n_tokens", [4, 1, 1, 4]),
    mixing: ("n_tokens", [3, 0, 0, 3]),
    find_copies: ("keep_id", [1, 2, 2, 1]),
}


@pytest.mark.parametrize("operator", EXPECTED)
def test_handles_nulls_duplicate_ids_and_column_name_collisions(spark, operator):
    column, expected = EXPECTED[operator]
    rows = collect_by_id(operator(make_edge_case_documents(spark)))
    assert {i: row[column] for i, row in rows.items()} == dict(enumerate(expected, 1))


@pytest.mark.parametrize("operator", EXPECTED)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
