"""Sparse logistic classifiers over text shape features and hashed word and stem features.

Spark counts every term in the labelled sample and keeps those most associated with a label.
Each model then runs forward selection: starting from the shape features, every round adds all
terms that are significant given the current model. Adding terms in batches lets synonyms enter
together instead of masking each other.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersentry.llm import batches
from ordersentry.llm.batches import (
    Words,
    run_start_mask,
    slice_by_bytes,
    normalise_words,
    lengths_to_offsets,
    split_words,
)
from ordersentry.llm.frames import or_empty, stored
from ordersentry.sources.storage import scratch_scope

STEM_LENGTHS = (4, 5, 6, 7)
SCREENED_TERMS = 1000
MAX_TERMS = 300

_FEATURE_SCHEMA = "shape array<double>, terms array<long>, strengths array<double>"
_SLICE_BYTES = 2 << 20
_L2_PENALTY = 0.1
_TYPICAL_WORDS = 500
# Minimum likelihood-ratio statistic to select a term; about 1 in 100,000 reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 20.0
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:?'\"()-",
)


class _SparseTermMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    strengths: np.ndarray


@dataclass(frozen=True)
class TextClassifier:
    """A multi-label classifier with one logistic model per label.

    Attributes:
        terms: Sorted hashes of the candidate words and stems.
        shape_range: Minimum and maximum of each shape feature in the training sample.
            Out-of-range values, such as those of much longer texts, are clipped when scoring.
        shape_weights: Coefficients of the shape features and intercept, one row per label.
        term_weights: Coefficients of the term features, one row per label.
    """

    labels: tuple[str, ...]
    terms: np.ndarray
    shape_range: np.ndarray
    shape_weights: np.ndarray
    term_weights: np.ndarray

    def log_odds(self, text: Column) -> Column:
        """Return a struct of per-label log-odds for the whole text. Null is treated as empty."""
        schema = ", ".join(f"{name} double" for name in self.labels)
        return _apply_text_udf(self._scores, schema, text)

    def _scores(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        rows, terms, strengths = _term_features(
            words, self.terms[self.term_weights.any(axis=0)]
        )
        weighted = strengths * self.term_weights[:, np.searchsorted(self.terms, terms)]
        term_scores = np.stack(
            [np.bincount(rows, weights, len(texts)) for weights in weighted]
        )
        shape_scores = (
            self.shape_weights @ _shape_features(texts, words).clip(*self.shape_range).T
        )
        return pa.StructArray.from_arrays(list(shape_scores + term_scores), self.labels)


def fit_classifier(examples: DataFrame, labels: Sequence[str]) -> TextClassifier:
    """Fit on a sample of bounded size, with ``text`` and a 0, 1 or null column per label."""
    # Deduplicate by fingerprint, which exact duplicates and most near-duplicates share.
    hashed = examples.withColumn(
        "fingerprint", _apply_text_udf(_minhash_fingerprints, "long")
    )
    first_rows = hashed.groupBy("fingerprint").agg(
        F.min(F.struct("text", *labels)).alias("first")
    )
    with scratch_scope():
        deduplicated = stored(first_rows.select("fingerprint", "first.*"))
        terms = _screen_terms(deduplicated, labels)
        feature_col = _apply_text_udf(
            lambda texts: _extract_features(texts, terms), _FEATURE_SCHEMA
        )
        features = deduplicated.withColumn("found", feature_col)
        table = (
            features.select("fingerprint", *labels, "found.*")
            .toArrow()
            .sort_by("fingerprint")
        )

    width = _shape_features(pa.array([""]), split_words(pa.array([""]))).shape[1]
    shapes, hashes, strengths = (
        pc.list_flatten(col).to_numpy() for col in table.columns[-3:]
    )
    shapes, rows = (
        shapes.reshape(-1, width),
        pc.list_parent_indices(table["terms"]).to_numpy(),
    )
    term_matrix = _SparseTermMatrix(rows, np.searchsorted(terms, hashes), strengths)
    weights = [
        _fit_label_weights(shapes, term_matrix, len(terms), table[name].to_numpy())
        for name in labels
    ]
    shape_range = (
        np.quantile(shapes, [0, 1], axis=0) if len(shapes) else np.zeros((2, width))
    )
    return TextClassifier(
        tuple(labels), terms, shape_range, *map(np.array, zip(*weights))
    )


def _apply_text_udf(
    batch_fn: Callable, schema: str, text: str | Column = "text"
) -> Column:
    @F.arrow_udf(schema)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(chunk) for chunk in slice_by_bytes(texts, _SLICE_BYTES)]
        )

    return process_batch(F.make_valid_utf8(or_empty(text)))


def _minhash_fingerprints(texts: pa.Array) -> pa.Array:
    """Return each text's minimum hash over the full text and its word 5-grams."""
    min_hashes = batches.hash_strings(texts)
    np.minimum.at(min_hashes, *_hash_ngrams(split_words(texts), 5))
    return pa.array(min_hashes.view(np.int64))


def _extract_features(
    texts: pa.Array, allowed_terms: np.ndarray | None = None
) -> pa.StructArray:
    words = split_words(texts)
    rows, *fields = _term_features(words, allowed_terms)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
        np.int32
    )
    term_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
    shapes = pa.array(list(_shape_features(texts, words)))
    return pa.StructArray.from_arrays(
        [shapes, *term_arrays], ["shape", "terms", "strengths"]
    )


def _screen_terms(examples: DataFrame, labels: Sequence[str]) -> np.ndarray:
    """Return the union of the top terms per label, ranked by scaled deviation from its mean."""
    means = examples.agg(*(F.avg(name) for name in labels)).first()
    score_exprs = (
        (F.abs(F.sum(F.col(name) - (mean or 0.0))) / F.sqrt(F.count(name) + 1)).alias(
            name
        )
        for name, mean in zip(labels, means)
    )
    term = F.explode(
        _apply_text_udf(_extract_features, _FEATURE_SCHEMA)["terms"]
    ).alias("term")
    by_term = examples.select(*labels, term).groupBy("term")
    scored = stored(
        by_term.agg(F.count("*").alias("texts"), *score_exprs).filter("texts > 1")
    )
    # Round so that ties, and therefore the selected terms, do not depend on summation order.
    top_terms = (
        scored.orderBy(-F.round(name, 9), "term").limit(SCREENED_TERMS)
        for name in labels
    )
    return np.unique(
        np.concatenate([df.toArrow()["term"].to_numpy() for df in top_terms])
    )


def _hash_ngrams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram of ``width`` words."""
    rows = words.rows
    hashes = batches.window_hashes(words.hashes(), width)
    same_row = rows[: len(hashes)] == rows[width - 1 :]
    return rows[width - 1 :][same_row], hashes[same_row]


def _shape_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute byte class ratios, length, word length, repetition and an intercept per text."""
    data, offsets = batches.flatten_bytes(texts)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    class_by_byte = np.full(256, n_classes - 1)
    for class_id, members in enumerate(_BYTE_CLASSES):
        class_by_byte[list(members)] = class_id
    bins = np.repeat(n_classes * np.arange(len(texts)), sizes) + class_by_byte[data]
    ratios = np.bincount(bins, minlength=n_classes * len(texts)).reshape(
        -1, n_classes
    ).T / (sizes + 1)

    def word_fraction(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts)) / (words.counts + 1)

    repeats = [
        word_fraction(
            words.rows[~run_start_mask(words.ids) & ~run_start_mask(words.rows)]
        )
    ]
    for width in (1, 3):
        rows, hashes = _hash_ngrams(words, width)
        keys = np.sort(rows << 40 | (hashes >> np.uint64(24)).astype(int))
        repeats.append(word_fraction(keys[~run_start_mask(keys)] >> 40))
    lengths = [np.log1p(words.counts) / 5, np.log((sizes + 1) / (words.counts + 1))]
    length_norm = 1 / np.sqrt(words.counts + 1)
    intercept = np.ones(len(texts))
    return np.column_stack(
        [*ratios, *np.sqrt(ratios), *repeats, *lengths, length_norm, intercept]
    )


def _term_features(
    words: Words, allowed_terms: np.ndarray | None = None
) -> _SparseTermMatrix:
    """Hash each text's words and stems, weighted by length-normalised sublinear term frequency."""
    words = normalise_words(words)
    stems = (
        pc.utf8_slice_codeunits(words.vocabulary, 0, length) for length in STEM_LENGTHS
    )
    hash_columns = map(batches.hash_strings, [words.vocabulary, *stems])
    hashes = np.column_stack(list(hash_columns)).view(np.int64)
    mask = (
        np.ones(hashes.shape, bool)
        if allowed_terms is None
        else np.isin(hashes, allowed_terms)
    )
    mask[:, 1:] &= hashes[:, 1:] != hashes[:, :1]
    word_idx, form_idx = np.nonzero(mask[words.ids])
    rows = words.rows[word_idx]
    terms = hashes[words.ids[word_idx], form_idx]
    order = np.lexsort([terms, rows])
    run_starts = np.flatnonzero(
        run_start_mask(rows[order]) | run_start_mask(terms[order])
    )
    term_counts = np.diff(run_starts, append=len(order))
    rows = rows[order[run_starts]]
    strengths = np.sqrt(term_counts / (1 + words.counts[rows] / _TYPICAL_WORDS))
    return _SparseTermMatrix(rows, terms[order[run_starts]], strengths)


def _fit_label_weights(
    shapes: np.ndarray, term_matrix: _SparseTermMatrix, n_terms: int, label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one label's shape and term weights by forward selection. NaN marks unlabelled rows."""
    rows, columns, strengths = term_matrix
    is_labelled = ~np.isnan(label)
    y_true = np.nan_to_num(label)
    std = shapes.std(axis=0) if len(shapes) else np.zeros(shapes.shape[1])
    scale = np.maximum(std, 0.05)
    design, weights, selected = shapes / scale, np.zeros(shapes.shape[1]), []
    while True:
        weights = _fit_logistic(design[is_labelled], y_true[is_labelled], weights)
        probability = _sigmoid(design @ weights)
        observed, expected, totals = (
            np.bincount(columns, (is_labelled * values)[rows], n_terms) + 1e-9
            for values in (y_true, probability, 1)
        )
        class_counts = [
            (observed, expected),
            (totals - observed + 1e-9, totals - expected + 1e-9),
        ]
        gains = 2 * sum(obs * np.log(obs / exp) for obs, exp in class_counts)
        gains[selected] = 0
        candidates = np.argsort(-gains, kind="stable")[: MAX_TERMS - len(selected)]
        added = candidates[gains[candidates] >= _SIGNIFICANCE_THRESHOLD].tolist()
        if not added:
            break
        selected += added
        entry_indices = (np.flatnonzero(columns == term) for term in added)
        new_columns = (
            np.bincount(rows[idx], strengths[idx], len(design)) for idx in entry_indices
        )
        design, weights = np.column_stack([design, *new_columns]), np.pad(
            weights, (0, len(added))
        )
    term_weights = np.bincount(np.array(selected, int), weights[len(scale) :], n_terms)
    return weights[: len(scale)] / scale, term_weights.astype(float)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _fit_logistic(
    design: np.ndarray, y_true: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, warm-started from ``weights``."""

    def loss(coef: np.ndarray) -> float:
        margin = design @ coef
        return (
            np.logaddexp(0, margin) - y_true * margin
        ).sum() + _L2_PENALTY * coef @ coef / 2

    while True:
        probability = _sigmoid(design @ weights)
        gradient = design.T @ (y_true - probability) - _L2_PENALTY * weights
        hessian = (design.T * (probability * (1 - probability))) @ design
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-4:
            return weights
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
