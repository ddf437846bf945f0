"""Resampling a corpus to target domain weights using soft domain assignments.

A classifier fitted on a labelled table gives each document a posterior distribution over domains.
A sampled document contributes tokens to each domain in proportion to its posteriors. Projected
gradient descent finds nonnegative sampling rates that minimize the squared error between the
expected token totals and the targets.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix64,
    split_batches,
)
from lendmart.llm.corpus import sample_labelled_texts, deduplicate_by_key, select_texts
from lendmart.llm.scratch import store
from lendmart.llm.words import is_white_space, word_start_mask

SAMPLE_ROWS = 20_000
NUM_FEATURES = 512

_CLASSIFIER_STEPS = 150
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on hashed byte-bigram frequencies."""

    domains: Sequence[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        return _softmax(features.astype(float) @ self.weights + self.bias)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
) -> DomainClassifier:
    """Fit a classifier on at most `sample_rows` rows of `labels`, which has `doc_id` and `domain`.

    Null and unlisted domains are ignored. If a document has several labels, the lexicographically
    smallest is used. A domain with no training examples is never predicted; with no examples at
    all, every domain is equally likely.
    """
    labels = (
        labels.select("doc_id", "domain")
        .filter(F.col("domain").isin(list(domains)))
        .dropna()
    )
    labels = labels.groupBy("doc_id").agg(F.min("domain").alias("domain"))
    texts = select_texts(docs)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = _extract_features(*flatten_bytes(batch["text"])).astype(
                np.float16
            )
            packed = to_binary_array(
                features.ravel(), np.arange(len(batch) + 1) * NUM_FEATURES
            )
            yield batch.select(["doc_id", "domain"]).append_column("features", packed)

    sample = sample_labelled_texts(
        texts, labels.join(texts, "doc_id", "left_semi"), sample_rows
    )
    sample = sample.mapInArrow(featurize, "doc_id long, domain string, features binary")
    sample = sample.toArrow().sort_by("doc_id")
    if not len(sample):
        return DomainClassifier(
            domains, np.zeros((NUM_FEATURES, len(domains))), np.zeros(len(domains))
        )
    one_hot_labels = sample["domain"].to_numpy()[:, None] == np.array(domains, object)
    features = (
        flatten_bytes(sample["features"])[0].view(np.float16).reshape(-1, NUM_FEATURES)
    )
    return DomainClassifier(domains, *_fit_softmax_regression(features, one_hot_labels))


def fit_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> DataFrame:
    """Fit per-document sampling rates so that the expected domain mix matches `targets`.

    Returns one row per document with `n_tokens` (its word count), `posteriors`, the most likely
    `domain`, the sampling `rate` and the sampled number of `copies`.

    The mix aims for `budget` times the input token count, split by the weights in `targets`, with
    rates capped at `max_rate`. Optimization starts from uniform rates and converges when every
    domain total is within `tolerance` of its target, relative to the budget. For infeasible
    targets, it stops once the totals plateau. A null or empty text has no tokens but still gets a
    rate from its posteriors. Ties go to the first domain. Other edge cases follow the package's
    conventions.

    If `budget` is None, the mix is as large as its scarcest domain allows at `max_rate`. A domain
    that is not predicted for any document imposes no limit, and the others keep their proportions.
    """
    weights = np.array(
        [targets.get(domain, 0.0) for domain in classifier.domains], float
    )
    if (
        set(targets) - set(classifier.domains)
        or (weights < 0).any()
        or not weights.sum() > 0
    ):
        raise ValueError(
            "Targets must be nonnegative weights of the classifier's domains"
        )
    if (budget is not None and budget <= 0) or max_rate <= 0:
        raise ValueError("budget and max_rate must be positive")
    predictions = store(_predict_posteriors(select_texts(docs), classifier))
    if budget is None:
        target_mix = max_rate * _max_feasible_mix(predictions, weights / weights.sum())
        budget = target_mix.sum()
    else:
        target_mix = budget * weights / weights.sum()
    history = _DescentHistory(min(budget, max_rate), max_rate)
    history = _optimize_rates(
        predictions, target_mix, history, tolerance * budget, max_steps
    )

    def add_domain_and_rate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = _matrix(batch["posteriors"])
            predicted_domains = pa.array(classifier.domains).take(
                posteriors.argmax(axis=1)
            )
            batch = batch.append_column("domain", predicted_domains)
            yield batch.append_column("rate", pa.array(history.rates(posteriors)[0]))

    with_rates = predictions.mapInArrow(
        add_domain_and_rate, f"{predictions.schema.toDDL()}, domain string, rate double"
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    return with_rates.withColumn(
        "copies", F.floor("rate") + (uniform_draw < F.col("rate") % 1).cast("long")
    )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document, with all its columns, by its `copies` from `fit_sampling_rates`."""
    unique_docs = deduplicate_by_key(docs, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    sampled_docs = unique_docs.join(
        rates.filter("copies > 0").select("doc_id", "copies"), "doc_id"
    )
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _max_feasible_mix(predictions: DataFrame, targets: np.ndarray) -> np.ndarray:
    """Return each domain's tokens, as a fraction of the input, with the scarcest sampled in full.

    Documents also contribute tokens to domains other than their predicted one, so the rates that
    meet the targets are found by solving a linear system, then scaled so that the highest is 1.
    """
    predicted_domain = F.array_position("posteriors", F.array_max("posteriors")) - 1
    exploded = predictions.select(
        predicted_domain.alias("likeliest"), "n_tokens", F.posexplode("posteriors")
    )
    token_totals = exploded.groupBy("likeliest", "pos").agg(
        F.sum(F.col("n_tokens") * F.col("col"))
    )
    token_matrix = np.zeros((len(targets), len(targets)))
    for predicted_index, domain_index, tokens in token_totals.collect():
        token_matrix[predicted_index, domain_index] = tokens
    is_predicted = token_matrix.any(axis=1)
    if not targets[is_predicted].any():
        return targets
    token_matrix = token_matrix[is_predicted] / token_matrix.sum()
    rates = np.linalg.lstsq(token_matrix[:, is_predicted].T, targets[is_predicted])[
        0
    ].clip(0)
    return np.where(is_predicted, targets, rates @ token_matrix) / rates.max()


@dataclass(frozen=True)
class _DescentHistory:
    """The gradient steps taken so far.

    Rates are recomputed from each document's posteriors, so no per-document state is stored.
    """

    start: float
    max_rate: float
    steps: tuple[tuple[np.ndarray, float], ...] = ()

    def rates(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay the steps and return the rates and the lookahead point for the next gradient."""
        rates = lookahead = np.full(len(posteriors), float(self.start))
        for direction, momentum in self.steps:
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ direction, 0, self.max_rate)
            lookahead = rates + momentum * (rates - prev_rates)
        return rates, lookahead


def _optimize_rates(
    predictions: DataFrame,
    targets: np.ndarray,
    history: _DescentHistory,
    tolerance: float,
    max_steps: int,
) -> _DescentHistory:
    """Run accelerated projected gradient descent (Beck and Teboulle, 2009), one Spark pass per step.

    Each squared residual is divided by its domain's share of the input, and each document's
    gradient by its token count. Since posteriors sum to 1, a step size of 1 is then always stable.
    """
    totals = _expected_domain_tokens(predictions, history, len(targets))
    if not (input_tokens := totals[0].sum() / history.start):
        return history
    domain_shares = np.maximum(totals[0] / totals[0].sum(), tolerance)
    has_tokens = totals[0] > 0
    prev_residual = np.full(len(targets), np.inf)
    steps_since_restart = 0
    for _ in range(max_steps):
        residual, lookahead_residual = (totals / input_tokens - targets) * has_tokens
        if (
            min(np.abs(residual).max(), 100 * np.abs(residual - prev_residual).max())
            <= tolerance
        ):
            break
        loss_decreased = (residual**2 / domain_shares).sum() < (
            prev_residual**2 / domain_shares
        ).sum()
        prev_residual = residual
        steps_since_restart = steps_since_restart + 1 if loss_decreased else 1
        step = (
            lookahead_residual / domain_shares,
            (steps_since_restart - 1) / (steps_since_restart + 2),
        )
        history = _DescentHistory(
            history.start, history.max_rate, (*history.steps, step)
        )
        totals = _expected_domain_tokens(predictions, history, len(targets))
    return history


def _expected_domain_tokens(
    predictions: DataFrame, history: _DescentHistory, num_domains: int
) -> np.ndarray:
    """Return the expected tokens per domain at the current rates and at the lookahead point."""

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = _matrix(batch["posteriors"])
            totals = (
                np.stack(history.rates(posteriors))
                * batch["n_tokens"].to_numpy()
                @ posteriors
            )
            yield pa.record_batch(
                {"cell": np.arange(totals.size), "tokens": totals.ravel()}
            )

    totals = np.zeros(2 * num_domains)
    aggregated = (
        predictions.mapInArrow(compute_partial_totals, "cell long, tokens double")
        .groupBy("cell")
        .sum("tokens")
    )
    for index, tokens in aggregated.collect():
        totals[index] = tokens
    return totals.reshape(2, num_domains)


def _predict_posteriors(texts: DataFrame, classifier: DomainClassifier) -> DataFrame:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            word_starts = np.flatnonzero(
                word_start_mask(offsets, ~is_white_space(data))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(np.searchsorted(word_starts, offsets)),
                    "posteriors": _matrix_to_list_array(
                        classifier.posteriors(_extract_features(data, offsets))
                    ),
                }
            )

    return texts.mapInArrow(
        classify, "doc_id long, n_tokens long, posteriors array<double>"
    )


def _extract_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed byte bigrams."""
    bucket_lookup = (mix64(np.arange(1 << 16)) % np.uint64(NUM_FEATURES)).astype(
        np.uint16
    )
    bigram_buckets = bucket_lookup[data[:-1].astype(np.uint16) << 8 | data[1:]]
    counts = np.zeros((len(offsets) - 1, NUM_FEATURES), np.float32)
    for row, start, end in zip(counts, offsets, offsets[1:]):
        row[:] = np.bincount(
            bigram_buckets[start : max(start, end - 1)], minlength=NUM_FEATURES
        )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_softmax_regression(
    features: np.ndarray, one_hot_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by accelerated gradient descent, preconditioned by a fixed Hessian bound (Böhning, 1992)."""
    inputs = np.column_stack([features, np.ones(len(features), np.float32)])
    logit_mask = np.where(one_hot_labels.any(axis=0), 0, -np.inf).astype(np.float32)
    hessian_bound = inputs.T @ inputs / (2 * len(inputs)) + _L2_PENALTY * np.eye(
        inputs.shape[1]
    )
    preconditioner = np.linalg.inv(hessian_bound).astype(np.float32)
    weights = lookahead = np.zeros(
        (inputs.shape[1], one_hot_labels.shape[1]), np.float32
    )
    for step in range(_CLASSIFIER_STEPS):
        errors = _softmax(inputs @ lookahead + logit_mask) - one_hot_labels
        gradient = inputs.T @ errors / len(inputs) + _L2_PENALTY * lookahead
        prev_weights = weights
        weights = lookahead - preconditioner @ gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], weights[-1] + logit_mask


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
