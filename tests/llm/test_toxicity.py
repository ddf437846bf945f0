"""Tests for toxicity scoring. All insults and threats are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm import abuse_grammar as grammar
from lendmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import collect_by_id, make_documents

LABEL_SCHEMA = "doc_id long, toxic int"
CASCADE = grammar.build_cascade()
COMPOSED = grammar.build_abuse_grammar()


@given(st.lists(st.integers(grammar.PLAIN, grammar.QUOTE), min_size=1))
@settings(deadline=None)
def test_composed_transducer_matches_cascade(symbols):
    outputs, weights = symbols, np.ones(len(symbols))
    for transducer in CASCADE:
        outputs, factors = zip(*transducer.run(outputs))
        weights *= factors
    assert list(COMPOSED.run(symbols)) == list(
        zip(outputs, map(pytest.approx, weights))
    )


def test_scoring_uses_clause_context_rather_than_keywords(spark):
    expected = {
        "You are a complete IDIOT!": (1, ["aimed_insult"]),
        "You’re stupid": (1, ["aimed_insult"]),
        "I will kill you.": (1, ["threat"]),
        "Not today. You moron": (1, ["aimed_insult"]),
        "Pathetic, worthless scum": (1, ["insult"] * 3),
        "fine words " * 50_000 + "I will hurt you": (1, ["threat"]),
        "You are not an idiot.": (0, ["aimed_insult"]),
        "I would never hurt you": (0, ["threat"]),
        "The witness said you are a moron.": (0, ["aimed_insult"]),
        "The note read “I will kill you”.": (0, ["threat"]),
        "Kill the old process first. You can then restart.": (0, []),
        "Take out the trash.\n" * 5: (0, ["insult"]),
        "An oxymoron": (0, []),
        "": (0, []),
        None: (0, []),
    }
    rows = collect_by_id(score_toxicity(make_documents(spark, list(expected))))
    actual = [
        (rows[i].predicted, [match.kind for match in rows[i].matches])
        for i in sorted(rows)
    ]
    assert actual == list(expected.values())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )


def test_learns_new_insults_and_generalizes_to_unseen_variants(spark):
    rng = random.Random(0)
    benign_words = ["".join(rng.choices("bcdefg", k=6)) for _ in range(800)]
    texts = []
    for doc_id in range(800):
        words = rng.choices(benign_words, k=rng.randrange(10, 200))
        for _ in range(2 + len(words) // 60 if doc_id % 5 == 0 else 0):
            insult = rng.choice(["zub", "quärz" + "".join(rng.choices("xyz", k=5))])
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    labels += [(None, 1), (501, None), (0, 0), (5, 1), (9999, 1)]
    docs = make_documents(spark, texts)
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), sample_rows=400
    )
    rows = collect_by_id(score_toxicity(docs, model))
    assert [i for i in range(500, 800) if rows[i].predicted] == list(range(500, 800, 5))


def test_learns_every_term_in_large_lexicon(spark):
    """Every second word is an insult, and no two words share a stem."""
    words = ["".join(stem) + "ovark" for stem in product("bcdfgjklmnpqvz", repeat=3)]
    docs = make_documents(spark, [f"you are a {word}" for word in words * 4])
    labels = [(doc_id, doc_id % 2) for doc_id in range(3 * len(words))]
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    rows = collect_by_id(score_toxicity(docs, model))
    assert sum(rows[i].predicted != i % 2 for i in range(len(labels), len(rows))) == 0


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1)]])
def test_empty_or_single_class_labels_return_default_model(spark, labels):
    docs = make_documents(spark, ["some words", None])
    assert (
        fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        == ToxicityModel()
    )
