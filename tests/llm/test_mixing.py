import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from lendmart.llm.mixing import fit_domain_classifier, fit_sampling_rates, resample
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents

ALPHABETS = {"web": "abcdef", "books": "ghijkl", "code": "mnop{}"}
LABEL_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents, the true domains of the first 600, and a classifier trained on the first 300."""
    rng = random.Random(0)

    def generate_text(domain: str, num_words: int) -> str:
        return " ".join(
            "".join(rng.choices(ALPHABETS[domain], k=4)) for _ in range(num_words)
        )

    true_domains = rng.choices(list(ALPHABETS), [7, 2, 1], k=600)
    texts = [generate_text(domain, rng.randrange(10, 100)) for domain in true_domains]
    texts += [
        f"{generate_text('web', 30)} {generate_text('books', 30)}",
        generate_text("web", 20_000),
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        *enumerate(true_domains[:300]),
        (None, "web"),
        (301, None),
        (302, "other"),
        (0, true_domains[0]),
    ]
    docs = make_documents(spark, texts)
    return (
        docs,
        true_domains,
        fit_domain_classifier(
            docs, spark.createDataFrame(labels, LABEL_SCHEMA), list(ALPHABETS)
        ),
    )


def compute_token_shares(rows, weight_col: str = "rate") -> np.ndarray:
    totals = sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )
    return totals / sum(row.n_tokens for row in rows)


def test_expected_token_shares_match_targets(corpus):
    docs, true_domains, classifier = corpus
    rates_df = fit_sampling_rates(
        docs, classifier, {"web": 2, "books": 1, "code": 1}, max_rate=10
    )
    rows = collect_by_id(rates_df)
    assert [rows[i].domain for i in range(300, 600)] == true_domains[300:]
    assert min(rows[600].posteriors[:2]) > 0.05
    assert compute_token_shares(rows.values()) == pytest.approx(
        [0.5, 0.25, 0.25], abs=1e-3
    )
    assert all(
        0 <= row.rate <= 10 and abs(row.copies - row.rate) < 1 for row in rows.values()
    )
    assert sum(row.copies - row.rate for row in rows.values()) == pytest.approx(
        0, abs=40
    )
    sample_counts = Counter(row.doc_id for row in resample(docs, rates_df).collect())
    assert sample_counts == {i: row.copies for i, row in rows.items() if row.copies}


def test_infeasible_target_saturates_at_max_rate(corpus):
    docs, _, classifier = corpus
    rows = fit_sampling_rates(
        docs, classifier, {"web": 1, "code": 1}, budget=0.8, max_rate=1
    ).collect()
    assert compute_token_shares(rows)[:2] == pytest.approx([0.4, 0], abs=0.03)
    assert all(row.rate == 1 for row in rows if row.posteriors[2] > 0.9)


def test_pipeline_keeps_all_documents_when_corpus_matches_target_mix(
    spark, corpus, monkeypatch
):
    docs, _, classifier = corpus
    rows = fit_sampling_rates(docs, classifier, {"web": 1}, max_steps=0).collect()
    monkeypatch.setattr(
        corpus_pipeline, "TARGET_MIX", dict(zip(ALPHABETS, compute_token_shares(rows)))
    )
    monkeypatch.setattr(corpus_pipeline, "domain_classifier", lambda *_: classifier)
    assert corpus_pipeline.mix_domains(spark, docs, "").count() == len(rows)


def test_scarcest_domain_is_fully_sampled_without_budget(corpus):
    docs, _, classifier = corpus
    rates_df = fit_sampling_rates(
        docs, classifier, {"web": 2, "books": 1, "code": 1}, None, max_rate=1
    )
    rows = rates_df.collect()
    token_shares = compute_token_shares(rows)
    assert token_shares / token_shares.sum() == pytest.approx(
        [0.5, 0.25, 0.25], abs=2e-3
    )
    scarcest_domain_rates = [row.rate for row in rows if row.posteriors[2] > 0.9]
    assert min(scarcest_domain_rates) > 0.98 and max(row.rate for row in rows) <= 1


def test_missing_domain_does_not_produce_empty_sample(corpus):
    docs, true_domains, classifier = corpus
    web_docs = docs.filter(
        docs.doc_id.isin(
            [i for i, domain in enumerate(true_domains) if domain == "web"]
        )
    )
    rows = fit_sampling_rates(
        web_docs, classifier, {"web": 1, "code": 1}, None, max_rate=1
    ).collect()
    assert [row.copies for row in rows] == [1] * true_domains.count("web")


def test_sampling_rates_are_uniform_without_labels(spark):
    docs = make_documents(spark, ["a b", None, "c"])
    classifier = fit_domain_classifier(
        docs, spark.createDataFrame([], LABEL_SCHEMA), ["web", "code"]
    )
    rows = fit_sampling_rates(
        docs, classifier, {"web": 3, "code": 1}, budget=0.5
    ).collect()
    assert [row.rate for row in rows] == pytest.approx([0.5] * 3)


def test_rejects_unknown_target_domain(corpus):
    docs, _, classifier = corpus
    with pytest.raises(ValueError, match="Targets"):
        fit_sampling_rates(docs, classifier, {"news": 1})
