"""A linear-chain conditional random field that labels each word with a language.

A word's features are its prefixes, suffixes and inner character n-grams, and the word itself as
a lexicon entry, all hashed into one weight table. Forward-backward is vectorised across texts and
advances one word position at a time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordersentry.llm.batches import (
    Words,
    hash_strings,
    slice_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
    window_hashes,
)

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 4

_HASH_BATCH_SIZE = 1 << 14
_PADDING_FEATURE = 0
_LEARNING_RATE = 0.15
_SEQUENCES_PER_STEP = 128
_MIN_SCORE = -30.0


def word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated feature indices of all words, and each word's start offset."""
    features = map(_hashed_features, slice_by_bytes(vocabulary, _HASH_BATCH_SIZE))
    feature_counts = MAX_NGRAM_LENGTH * (pc.utf8_length(vocabulary).to_numpy() + 1)
    return np.concatenate([np.empty(0, np.int32), *features]), lengths_to_offsets(
        feature_counts
    )


def _hashed_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's features. Words are space-padded, so n-grams with a space are affixes."""
    padded = (
        " "
        + " ".join(vocabulary.to_numpy(zero_copy_only=False))
        + " " * MAX_NGRAM_LENGTH
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    starts = np.flatnonzero(code_points == ord(" "))[: len(vocabulary) + 1]
    max_lengths = np.repeat(starts[1:], np.diff(starts)) - np.arange(starts[-1]) + 1
    hashes = np.empty((starts[-1], MAX_NGRAM_LENGTH), np.uint64)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        ngram_hashes = window_hashes(code_points, length)[: starts[-1]]
        hashes[:, length - 1] = np.where(
            length <= max_lengths, ngram_hashes, _PADDING_FEATURE
        )
    # The lexicon feature replaces the space unigram before each word.
    hashes[starts[:-1], 0] = hash_strings(vocabulary)
    features = mix_hashes(hashes.ravel()) >> np.uint64(64 - FEATURE_BITS)
    return features.astype(np.int32)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's marginal label probabilities and the expected transition counts.

    ``scores`` has a row per word and a column per label, for sequences of the given lengths.
    """
    # Words are laid out by position, longest sequence first, so every step reads one slice.
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    position = concat_ranges(np.zeros_like(lengths), lengths)
    offsets = lengths_to_offsets(np.bincount(position))
    packed_index = offsets[position] + np.repeat(rank, lengths)
    emissions = np.empty(scores.shape)
    emissions[packed_index] = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_SCORE)
    )
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(exp_transitions), 1))

    forward = emissions.copy()
    backward = np.ones_like(emissions)
    bounds = offsets.tolist()
    steps = list(zip(bounds, bounds[1:], bounds[2:]))
    for prev_start, start, end in steps:
        current = forward[start:end]
        current *= forward[prev_start : prev_start + end - start].dot(exp_transitions)
        current /= current.dot(ones)
    for prev_start, start, end in reversed(steps):
        message = emissions[start:end]
        message *= backward[start:end]
        message /= message.dot(ones)
        backward[prev_start : prev_start + end - start] = message.dot(exp_transitions.T)

    non_initial = np.flatnonzero(position)
    left = forward[packed_index[non_initial - 1]]
    right = emissions[packed_index[non_initial]]
    expected_counts = (
        (left / (left @ exp_transitions * right).dot(ones)).T @ right * exp_transitions
    )
    forward *= backward
    forward /= forward.dot(ones)
    return forward[packed_index], expected_counts


@dataclass(frozen=True)
class WordTagger:
    """A CRF tagger with per-language feature weights and language transition weights."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's language probabilities, conditioned on its whole text."""
        features, offsets = word_features(words.vocabulary)
        scores = self._scores(features, offsets)[words.ids]
        return forward_backward(scores, words.counts, self.transitions)[0]

    def _scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.add.reduceat(row[features], offsets[:-1]) for row in self.weights], 1
        )

    @classmethod
    def fit(
        cls, languages: tuple[str, ...], words: Words, labels: np.ndarray, epochs: int
    ) -> "WordTagger":
        """Maximise the likelihood of the word ``labels`` of shuffled sequences, with AdaGrad."""
        num_labels = len(languages)
        weights = np.zeros((num_labels, 1 << FEATURE_BITS), np.float32)
        model = cls(languages, weights, np.zeros((num_labels, num_labels)))
        # Non-zero initial accumulators keep a feature that was seen once from taking a full step.
        weight_accumulator = np.ones_like(model.weights)
        transition_accumulator = np.ones((num_labels, num_labels))
        features, offsets = word_features(words.vocabulary)
        starts = lengths_to_offsets(words.counts)
        for batch_start in [*range(0, len(words.counts), _SEQUENCES_PER_STEP)] * epochs:
            lengths = words.counts[batch_start : batch_start + _SEQUENCES_PER_STEP]
            span = slice(starts[batch_start], starts[batch_start + len(lengths)])
            word_ids = words.ids[span]
            targets = np.eye(num_labels)[labels[span]]
            feature_counts = offsets[word_ids + 1] - offsets[word_ids]
            active_features = features[concat_ranges(offsets[word_ids], feature_counts)]
            scores = model._scores(active_features, lengths_to_offsets(feature_counts))
            marginals, expected = forward_backward(scores, lengths, model.transitions)

            residuals = np.repeat(targets - marginals, feature_counts, axis=0).T
            gradient = np.stack(
                [
                    np.bincount(active_features, row, 1 << FEATURE_BITS)
                    for row in residuals
                ]
            )
            gradient[:, _PADDING_FEATURE] = 0
            _adagrad_step(model.weights, weight_accumulator, gradient)
            non_initial = np.flatnonzero(concat_ranges(np.zeros_like(lengths), lengths))
            observed = targets[non_initial - 1].T @ targets[non_initial]
            _adagrad_step(
                model.transitions, transition_accumulator, observed - expected, pace=4
            )
        return model


def _adagrad_step(
    weights: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray, pace: float = 1
) -> None:
    accumulator += gradient**2
    weights += pace * _LEARNING_RATE * gradient / np.sqrt(accumulator)
