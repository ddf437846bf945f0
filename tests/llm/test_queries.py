"""Integration tests for the queries and the pipeline, run on the sample corpus."""

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from lendmart.llm import queries
from lendmart.llm.corpus import read_table
from lendmart.llm.scratch import store
from lendmart.plain_sql import load_statement
from tests.llm.support import collect_by_id, make_edge_case_documents


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.jaccard_join, queries.neighbours]
)
def test_queries_match_reference_sql(spark, sample_landing, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_landing}/{table}.parquet").create_view(table)
    expected = connection.sql(load_statement(query.__name__))
    actual = query(spark, sample_landing)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == [
        pytest.approx(row, abs=1e-12) for row in sorted(expected.fetchall())
    ]


def test_toxicity_accuracy_on_held_out_labels(spark, sample_landing):
    labels_df = read_table(spark, sample_landing, "labels")
    scores_df = queries.toxicity(spark, sample_landing)
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.95


def test_each_filter_stage_drops_rows_and_remaining_documents_are_packed(
    spark, sample_landing
):
    docs = read_table(spark, sample_landing, "documents")
    rows_before = collect_by_id(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, sample_landing))
        rows_after = collect_by_id(docs)
        assert 0.6 * len(rows_before) < len(rows_after) < len(rows_before)
        assert all(row == rows_before[doc_id] for doc_id, row in rows_after.items())
        rows_before = rows_after
    sequences = corpus_pipeline.run(spark, sample_landing).collect()
    assert {segment.doc_id for row in sequences for segment in row.pieces} == set(
        rows_before
    )


@pytest.mark.parametrize(
    "name, kept",
    [("toxicity", {1, 2, 3, 4}), ("exact_dedup", {1, 2}), ("jaccard_join", {1, 2, 3})],
)
def test_filters_handle_edge_case_and_empty_inputs(spark, sample_landing, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_edge_case_documents(spark)
    result_df = stage(spark, docs, sample_landing)
    rows = collect_by_id(result_df)
    assert (result_df.dtypes, set(rows), rows[1].text) == (docs.dtypes, kept, "b c d")
    assert stage(spark, docs.limit(0), sample_landing).collect() == []


def test_mixing_and_packing_handle_edge_case_and_empty_inputs(spark, sample_landing):
    docs = make_edge_case_documents(spark)
    mixed_df = corpus_pipeline.mix_domains(spark, docs, sample_landing)
    assert mixed_df.dtypes == docs.dtypes and set(collect_by_id(mixed_df)) <= {
        1,
        2,
        3,
        4,
    }
    (sequence,) = corpus_pipeline.pack(spark, docs, sample_landing).collect()
    assert sequence.n_tokens == 10
    for stage in (corpus_pipeline.mix_domains, corpus_pipeline.pack):
        assert stage(spark, docs.limit(0), sample_landing).collect() == []
