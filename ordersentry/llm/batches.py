"""Vectorised text-processing helpers for Arrow batches."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BATCH = 2048


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, flattened in row order."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry, dropping words whose replacement is empty."""
        encoded = replacements.dictionary_encode()
        non_empty = (pc.binary_length(replacements).to_numpy() > 0)[self.ids]
        counts = np.bincount(self.rows[non_empty], minlength=len(self.counts))
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids[non_empty]], counts
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenise texts on ASCII whitespace. Texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    counts = tokens.value_lengths().to_numpy().astype(int)
    words = Words(encoded.dictionary, encoded.indices.to_numpy().copy(), counts)
    has_empty = pc.min(pc.binary_length(words.vocabulary)).as_py() == 0
    return words.respelled(words.vocabulary) if has_empty else words


def normalise_words(words: Words) -> Words:
    """Lowercase words, keeping only letters and combining marks. Drop words with no letters."""
    lowercased = pc.utf8_lower(words.vocabulary)
    non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(non_alpha), r"^\PL+|[^\pL\pM]+", ""
    )
    return words.respelled(pc.replace_with_mask(lowercased, non_alpha, cleaned))


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing (position, byte) hashes. Fast for short strings."""
    data, offsets = flatten_bytes(words)
    sums = np.zeros(len(words), np.uint64)
    lengths = np.diff(offsets)
    for start in range(0, len(words), _WORDS_PER_BATCH):
        chunk = slice(start, start + _WORDS_PER_BATCH)
        bounds = offsets[start:][: _WORDS_PER_BATCH + 1]
        positions = np.arange(bounds[0] + 1, bounds[-1] + 1) - np.repeat(
            bounds[:-1], lengths[chunk]
        )
        terms = mix_hashes(
            mix_hashes((positions << 8 | data[bounds[0] : bounds[-1]]).view(np.uint64))
        )
        sums[chunk] = np.diff(
            np.append(np.uint64(0), np.cumsum(terms))[bounds - bounds[0]]
        )
    return mix_hashes(sums)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def compress_bytes(data: bytes | pa.Buffer, level: int = 1) -> bytes:
    """Compress data with Zstandard and prefix it with its uncompressed length."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", level).compress(
        data, asbytes=True
    )


def decompress_bytes(payload: bytes) -> pa.Buffer:
    """Decompress the output of ``compress_bytes``."""
    return pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), "zstd")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``target_bytes`` each, to bound memory use."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = [*np.flatnonzero(run_start_mask(starts // target_bytes)), len(texts)]
    return (texts[start:end] for start, end in zip(bounds, bounds[1:]))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a cheap bijective mixing function to 64-bit integers."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining overlapping halves."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""
    return sliding_reduce(
        values.astype(np.uint64, copy=False), width, lambda a, b: mix_hashes(a) + b
    )
