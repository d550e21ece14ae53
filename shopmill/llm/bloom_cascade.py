"""Exact membership tests using a Bloom filter cascade built and evaluated with Spark expressions.

Based on Larisch et al., "CRLite" (2017). The first level holds the member keys, the second holds
the first level's false positives from the universe, the third holds the members that match the
second, and so on until no false positives remain. A key is a member if it matches an odd number
of consecutive levels, starting from the first. The result is exact for every key in the universe,
and the cascade's size grows only logarithmically with the size of the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.session import ScratchTables

# Each level is sent to tasks as part of the query plan. This limit fits about ten million members.
MAX_LEVEL_BYTES = 2**26

_MIN_WORDS = 4
_LATER_LEVEL_ERROR_RATE = 2**-6


@dataclass(frozen=True)
class BloomFilter:
    """A bit array of 64-bit ``words``, probed by ``hashes`` hash functions seeded with ``seed``."""

    seed: int
    hashes: int
    words: tuple[int, ...] = field(repr=False)

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, error_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column, sized for ``num_keys`` values."""
        num_hashes = max(1, round(-math.log2(error_rate)))
        num_words = max(_MIN_WORDS, math.ceil(num_keys * num_hashes / math.log(2) / 64))
        if 8 * num_words > MAX_LEVEL_BYTES:
            raise ValueError(
                f"{num_keys} keys need {8 * num_words} bytes; split the list."
            )
        bit_indices = F.array(
            *[
                _bit_index(F.col("key"), seed, hash_index, num_words)
                for hash_index in range(num_hashes)
            ]
        )
        words_df = (
            keys.select(F.explode(bit_indices).alias("place"))
            .groupBy(F.shiftright("place", 6))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")))
        )
        words = [0] * num_words
        for index, word in words_df.toLocalIterator():
            words[index] = word
        return cls(seed, num_hashes, tuple(words))

    def might_contain(self, key: Column) -> Column:
        # The optimizer constant-folds this into one array literal, regardless of its length.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(hash_index: Column) -> Column:
            bit_index = _bit_index(key, self.seed, hash_index, len(self.words))
            return (
                F.getbit(
                    words[F.shiftright(bit_index, 6)], (bit_index % 64).cast("int")
                )
                == 1
            )

        return F.forall(F.lit(list(range(self.hashes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        universe_size: int | None = None,
    ) -> BloomCascade:
        """Build a cascade that separates ``members_df`` from all other keys in ``universe_df``.

        Both inputs need a ``key`` column and may contain duplicates. Pass ``universe_size`` to
        skip counting the universe; a rough upper bound is sufficient. The universe is scanned
        once without a shuffle: the first level is sized to produce about as many distinct false
        positives as there are members.
        """
        with ScratchTables(members_df.sparkSession) as scratch:
            included_df = scratch.store(members_df.select("key").dropna().distinct())
            num_keys = included_df.count()
            if not num_keys:
                return cls(())
            universe_count = (
                universe_df.count() if universe_size is None else universe_size
            )
            levels = [
                BloomFilter.of(
                    included_df,
                    num_keys,
                    num_keys / (num_keys + universe_count),
                    seed=0,
                )
            ]
            matched_df = universe_df.select("key").where(
                levels[0].might_contain(F.col("key"))
            )
            false_positives_df = scratch.store(
                matched_df.dropna().distinct().exceptAll(included_df)
            )
            while num_keys := false_positives_df.count():
                levels.append(
                    BloomFilter.of(
                        false_positives_df,
                        num_keys,
                        _LATER_LEVEL_ERROR_RATE,
                        len(levels),
                    )
                )
                matched_df = included_df.where(levels[-1].might_contain(F.col("key")))
                included_df, false_positives_df = false_positives_df, scratch.store(
                    matched_df
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member; false for null keys."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return key.isNotNull() & is_member


def _bit_index(
    key: Column, seed: int, hash_index: Column | int, num_words: int
) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(seed), F.lit(hash_index), key), F.lit(64 * num_words)
    )
