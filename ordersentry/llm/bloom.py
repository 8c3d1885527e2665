"""Bloom filters and exact filter cascades, built and probed with DataFrame operations only."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersentry.llm.frames import stored
from ordersentry.sources.storage import scratch_scope

# A filter is embedded in every task's plan, so cap its size at this many 64-bit words.
MAX_WORDS = 1 << 19
_MAX_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: false positives are possible, false negatives are not.

    All bits of a key share one 64-bit word, so a probe needs one lookup and the query plan needs
    only one copy of the bit array.
    """

    words: Column
    size: int
    probes: int
    seed: int

    @classmethod
    def of(cls, keys_df: DataFrame, bits_per_key: int, seed: int = 0) -> "BloomFilter":
        """Build a filter from a single-column DataFrame.

        The false positive rate rises once the size is capped at ``MAX_WORDS``.
        """
        n_keys = max(keys_df.count(), 1)
        n_words = min(math.ceil(n_keys * bits_per_key / 64), MAX_WORDS)
        n_hashes = max(
            1, min(round(32 * n_words / n_keys), bits_per_key // 2, _MAX_PROBES)
        )
        index, mask = _word_and_mask(F.col("key"), n_words, n_hashes, seed)
        words_df = keys_df.toDF("key").groupBy(index).agg(F.bit_or(mask))
        words_by_index = dict(
            zip(*(column.to_pylist() for column in words_df.toArrow().columns))
        )
        # One string reaches the JVM far faster than a literal per word, and is constant-folded.
        words_csv = ",".join(
            str(words_by_index.get(index, 0)) for index in range(n_words)
        )
        return cls(
            F.split(F.lit(words_csv), ",").cast("array<bigint>"),
            n_words,
            n_hashes,
            seed,
        )

    def might_contain(self, key: Column) -> Column:
        index, mask = _word_and_mask(key, self.size, self.probes, self.seed)
        return F.bitwise_not(F.get(self.words, index)).bitwiseAND(mask) == 0


def _word_and_mask(
    key: Column, n_words: int, n_hashes: int, seed: int
) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask within that word."""
    word_hash, bit_hash = (F.xxhash64(F.lit(2 * seed + salt), key) for salt in range(2))
    shifts = (
        F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(n_hashes)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return F.pmod(word_hash, n_words).cast("int"), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade for exact membership in a known universe (Larisch et al., 2017).

    The first level encodes the member keys, the second the non-members that are false positives of
    the first, the third the members that are false positives of the second, and so on until a level
    has no false positives. A key is a member if it passes an odd number of levels.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members_df: DataFrame, universe_df: DataFrame, bits_per_key: int = 12
    ) -> "Cascade":
        """Build a cascade from two DataFrames, each with a single non-null ``key`` column.

        ``universe_df`` is scanned once. Only its distinct keys that pass the first level are
        shuffled, to separate false positives from members.
        """
        with scratch_scope():
            encoded_df = stored(members_df.distinct())
            levels = [BloomFilter.of(encoded_df, bits_per_key)]
            matched_df = universe_df.filter(
                levels[0].might_contain(F.col("key"))
            ).distinct()
            false_positives_df = stored(matched_df.subtract(encoded_df))
            while not false_positives_df.isEmpty():
                levels.append(
                    BloomFilter.of(false_positives_df, bits_per_key, seed=len(levels))
                )
                matched_df = encoded_df.filter(levels[-1].might_contain(F.col("key")))
                encoded_df, false_positives_df = false_positives_df, stored(matched_df)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership: exact for members and universe keys, rare false positives otherwise."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
