"""Document toxicity scoring based on a grammar that matches abusive clauses.

Labels are used to learn additional insult terms, in any language, and to calibrate the score. Spark
counts every word in the labelled documents to generate candidate terms; term selection and
calibration are fitted on a bounded sample.
"""

import heapq
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm import abuse_grammar as grammar
from lendmart.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_run_ids,
    split_batches,
)
from lendmart.llm.corpus import sample_labelled_texts, select_texts, exclude_documents
from lendmart.llm.words import TokenizedTexts, split_words
from lendmart.operators.joins import lookup_join

THRESHOLD = 0.3
SAMPLE_ROWS = 50_000
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Untargeted insults are weighted by density: their weight halves in a text of this many words.
DILUTION_WORDS = 200

_CLAUSE_DELIMITERS = ".!?;\n"
_CLAUSE_END = -1
# Typographic punctuation and the ASCII characters it is normalized to.
_PUNCTUATION_TO_ASCII = {
    "’": "'",
    "“": '"',
    "”": '"',
    "—": " ",
    "…": ".",
    "\u00a0": " ",
}

_LEAST_SUPPORT = 3
_LEAST_PRECISION = 0.6
_LEAST_GAIN = 1.5
_AMPLE_EVIDENCE, _FAINT_EVIDENCE = 2.5, 0.05

_MATCH_TYPE = pa.struct(
    {
        "position": pa.int64(),
        "kind": pa.string(),
        "word": pa.string(),
        "weight": pa.float64(),
    }
)
_MATCHES_SCHEMA = "doc_id long, matches array<struct<position long, kind string, word string, weight double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult terms (`stem*` is a prefix match) and logistic calibration coefficients."""

    terms: frozenset[str] = frozenset()
    intercept: float = -1.5
    slope: float = 3.0


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each document's `score` (0 to 1), `predicted` (1 if >= `threshold`) and `matches`.

    Each match has the `position` of its last word, its `kind`, that `word` and a `weight`. Duplicate
    clauses within a document count once. Null and empty texts have no matches and get the lowest
    score. Other edge cases follow the package's conventions.
    """
    evidence = F.aggregate(
        F.col("matches.weight"), F.lit(_FAINT_EVIDENCE), lambda acc, x: acc + x
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * F.log(evidence)))
    scored = _find_matches(select_texts(docs), model.terms).withColumn("score", score)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", "score", predicted.alias("predicted"), "matches")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, model, threshold).filter("predicted = 1")
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Fit a model from labels with `doc_id` and `toxic` columns.

    Matches for at most `sample_rows` documents are collected to the driver. Null labels are ignored,
    and a document with multiple labels is toxic if any of them is. Unless both classes are present,
    returns the default model, which uses only the built-in grammar.
    """
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    labels = labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    texts = select_texts(docs)
    sample = sample_labelled_texts(texts, labels, sample_rows)
    candidate_terms = _find_candidate_terms(
        lookup_join(texts, labels, ["doc_id"]), sample
    )
    sample = (
        _find_matches(sample, candidate_terms)
        .join(labels, "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = sample["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    terms, evidence = _select_terms(
        candidate_terms, sample["matches"].combine_chunks(), is_toxic
    )
    return ToxicityModel(frozenset(terms), *_calibrate(evidence, is_toxic))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, quotation marks and clause delimiters."""
    texts = pc.utf8_lower(texts)
    if pc.any(pc.match_substring_regex(texts, "|".join(_PUNCTUATION_TO_ASCII))).as_py():
        for char, replacement in _PUNCTUATION_TO_ASCII.items():
            texts = pc.replace_substring(texts, char, replacement)
    data, offsets = flatten_bytes(texts)
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    is_inner_apostrophe = np.zeros(len(data) + 1, bool)
    is_inner_apostrophe[1:-2] = in_word[:-2] & (data[1:-1] == ord("'")) & in_word[2:]
    is_inner_apostrophe[offsets] = is_inner_apostrophe[offsets - 1] = False
    is_standalone = np.logical_or.reduce(
        [data == ord(char) for char in _CLAUSE_DELIMITERS + '"']
    )
    return split_words(data, offsets, in_word | is_inner_apostrophe[:-1], is_standalone)


def _classify_words(vocabulary: pa.Array, terms: Collection[str]) -> np.ndarray:
    def is_in(words: pa.Array, value_set: Collection[str]) -> np.ndarray:
        return pc.is_in(words, pa.array(list(value_set), pa.string())).to_numpy(
            zero_copy_only=False
        )

    classes = np.full(len(vocabulary), grammar.PLAIN, np.int8)
    classes[is_in(vocabulary, terms)] = grammar.SLUR
    for length in STEM_LENGTHS:
        stems = [term[:-1] for term in terms if term[length:] == "*"]
        classes[is_in(pc.utf8_slice_codeunits(vocabulary, 0, length), stems)] = (
            grammar.SLUR
        )
    for symbol, words in grammar.WORD_CLASSES.items():
        classes[is_in(vocabulary, words.split())] = symbol
    classes[is_in(vocabulary, _CLAUSE_DELIMITERS)] = _CLAUSE_END
    return classes


def _find_matches(texts: DataFrame, terms: Collection[str]) -> DataFrame:
    """Run the grammar on clauses containing an insult or a harm verb; no others can match."""
    automaton = grammar.build_abuse_grammar()

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            symbols = _classify_words(tokens.vocabulary, terms)[tokens.codes]
            matches_by_doc = [[] for _ in range(len(batch))]
            doc_offsets = lengths_to_offsets(tokens.per_text)
            for doc_idx, clause in _candidate_clauses(tokens, symbols):
                outputs = automaton.run(symbols[clause].tolist())
                for token_idx, (output, weight) in enumerate(outputs, clause.start):
                    if output == grammar.INSULT:
                        weight /= 1 + tokens.per_text[doc_idx] / DILUTION_WORDS
                    if kind := grammar.MATCH_KINDS.get(output):
                        word = tokens.vocabulary[tokens.codes[token_idx]].as_py()
                        matches_by_doc[doc_idx].append(
                            (token_idx - doc_offsets[doc_idx], kind, word, weight)
                        )
            matches = pa.array(matches_by_doc, pa.list_(_MATCH_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    return texts.mapInArrow(match_batches, _MATCHES_SCHEMA)


def _candidate_clauses(
    tokens: TokenizedTexts, symbols: np.ndarray
) -> list[tuple[int, slice]]:
    doc_offsets = lengths_to_offsets(tokens.per_text)
    boundaries = np.sort(
        np.concatenate([doc_offsets, np.flatnonzero(symbols == _CLAUSE_END) + 1])
    )
    trigger_positions = np.flatnonzero(
        (symbols == grammar.SLUR) | (symbols == grammar.HARM)
    )
    distinct_clauses = {}
    for boundary_idx in np.unique(
        np.searchsorted(boundaries, trigger_positions, "right")
    ):
        start = boundaries[boundary_idx - 1]
        end = boundaries[boundary_idx]
        clause = slice(start, end - (symbols[end - 1] == _CLAUSE_END))
        doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
        distinct_clauses.setdefault(
            (doc_idx, tokens.codes[clause].tobytes()), (doc_idx, clause)
        )
    return list(distinct_clauses.values())


def _find_candidate_terms(labelled: DataFrame, sample: DataFrame) -> frozenset[str]:
    """Return the sample's words and stems that meet minimum precision and support on all labels.

    Terms are selected by their matches in the sample, so a term absent from it is never selected.
    """
    is_precise = F.col("toxic") >= _LEAST_PRECISION * (F.col("toxic") + F.col("clean"))
    predictive_terms = _count_terms(labelled).filter(
        is_precise & (F.col("toxic") >= _LEAST_SUPPORT)
    )
    candidate_terms = predictive_terms.join(_count_terms(sample), "term", "left_semi")
    return frozenset(candidate_terms.select("term").toArrow()["term"].to_pylist())


def _count_terms(labelled: DataFrame) -> DataFrame:
    """Count `toxic` and `clean` documents per word. A stem's counts are summed over its words."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            pairs = np.sort(lengths_to_run_ids(tokens.per_text) << 32 | tokens.codes)
            doc_idx, codes = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
            sums = {"toxic": is_toxic, "clean": ~is_toxic}
            sums = {
                name: np.bincount(codes, values).astype(float)
                for name, values in sums.items()
            }
            yield pa.record_batch({"term": tokens.vocabulary, **sums})

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = labelled.mapInArrow(
        count_batches, "term string, toxic double, clean double"
    )
    counts = counts.groupBy("term").agg(*sums)
    stems = [
        F.when(
            F.length("term") >= length,
            F.concat(F.left("term", F.lit(length)), F.lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    terms = counts.withColumn(
        "term", F.explode(F.array_compact(F.array("term", *stems)))
    )
    return terms.groupBy("term").agg(*sums)


def _select_terms(
    candidate_terms: frozenset[str], matches: pa.ListArray, is_toxic: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Greedily select the terms with the highest marginal gain on toxic documents lacking evidence.

    A benign word that co-occurs with real insults adds no gain over those insults. Returns the
    selected terms and each document's evidence under them.
    """
    doc_idx, weights = lengths_to_run_ids(
        matches.value_lengths().to_numpy()
    ), matches.flatten().field("weight")
    words, weights = (
        matches.flatten().field("word").dictionary_encode(),
        weights.to_numpy(),
    )
    codes = words.indices.to_numpy()
    vocabulary = words.dictionary.to_pylist()
    matches_by_word = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
    )
    matches_by_term = {}
    for word, match_idx in zip(vocabulary, matches_by_word):
        stems = [f"{word[:length]}*" for length in STEM_LENGTHS if len(word) >= length]
        for term in candidate_terms.intersection([word, *stems]):
            matches_by_term[term] = np.concatenate(
                [matches_by_term.get(term, match_idx[:0]), match_idx]
            )

    is_covered = np.isin(vocabulary, " ".join(grammar.WORD_CLASSES.values()).split())[
        codes
    ]
    evidence = np.bincount(doc_idx, weights * is_covered, len(is_toxic)).astype(float)

    def marginal_gain(term: str) -> float:
        new_matches = matches_by_term[term][~is_covered[matches_by_term[term]]]
        docs, inverse = np.unique(doc_idx[new_matches], return_inverse=True)
        added_evidence = np.bincount(inverse, weights[new_matches])
        capped_evidence = np.minimum(
            added_evidence, np.maximum(_AMPLE_EVIDENCE - evidence[docs], 0)
        )
        return np.where(
            is_toxic[docs],
            np.minimum(capped_evidence, 1),
            -np.minimum(added_evidence, 1),
        ).sum()

    selected_terms = []
    heap = sorted((-marginal_gain(term), term) for term in matches_by_term)
    while heap and -heap[0][0] >= _LEAST_GAIN:
        priority, best_term = heapq.heappop(heap)
        # Lazy greedy: gains only decrease, so a top term whose gain has not dropped is still best.
        if (current_gain := marginal_gain(best_term)) < -priority:
            heapq.heappush(heap, (-current_gain, best_term))
            continue
        selected_terms.append(best_term)
        is_covered[matches_by_term[best_term]] = True
        evidence = np.bincount(doc_idx, weights * is_covered, len(is_toxic))
    return selected_terms, evidence


def _calibrate(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a non-decreasing logistic curve by damped Newton steps, regularized to the defaults."""
    features = np.column_stack(
        [np.ones(len(evidence)), np.log(evidence + _FAINT_EVIDENCE)]
    )
    prior = np.array([ToxicityModel.intercept, ToxicityModel.slope])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (probabilities - is_toxic) + coefficients - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
