"""Exact set membership as a column expression, backed by a Bloom filter cascade.

The first filter stores the member keys, the second stores the first filter's false positives, the third stores the
members that are false positives of the second, and so on until a level has no false positives. Lookups are exact for
every key known when the cascade was built (Larisch et al. 2017). The cascade uses about ten bits per member key.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.functions.constants import typed_literal
from funnelrank.llm.frames import materialize_with_metrics

WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter packed into 64-bit ``words``. Each key sets ``probes`` bits, chosen by hashing with ``seed``."""

    words: tuple[int, ...]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, bits_per_key: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized for ``num_keys`` values."""
        num_words = math.ceil(num_keys * bits_per_key / WORD_BITS)
        num_probes = round(bits_per_key * math.log(2))
        key_probes = keys.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(num_probes))).alias("probe")
        )
        word_index, bit_index = _bit_address(
            F.col("key"), F.col("probe"), seed, num_words
        )
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        words = dict(
            key_probes.groupBy(word_index.alias("word"))
            .agg(F.bit_or(bit_mask))
            .collect()
        )
        return cls(tuple(words.get(i, 0) for i in range(num_words)), num_probes, seed)

    def might_contain(self, key: Column) -> Column:
        """Test whether ``key`` may be in the filter. False positives are possible, but false negatives are not."""

        def is_bit_set(probe: Column) -> Column:
            word_index, bit_index = _bit_address(key, probe, self.seed, len(self.words))
            return (
                F.getbit(
                    F.get(typed_literal(self.words, "array<long>"), word_index),
                    bit_index,
                )
                == 1
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, bits_per_key: int = 10
    ) -> "BloomCascade":
        """Build a cascade that distinguishes the ``key`` values in ``members`` from all others in ``universe``.

        The universe is scanned once, and only the keys that pass the first filter are shuffled.
        """
        require(
            bits_per_key >= 2,
            "bits_per_key must be at least 2, or the levels would hardly shrink",
        )
        levels: list[BloomFilter] = []
        included = members.select("key").distinct()
        excluded = universe.select("key")
        while True:
            included, metrics = materialize_with_metrics(included, count=F.count("*"))
            if not metrics["count"]:
                return cls(tuple(levels))
            level = BloomFilter.of(
                included, metrics["count"], bits_per_key, seed=len(levels)
            )
            positives = excluded.filter(level.might_contain(F.col("key")))
            included, excluded = (
                positives if levels else positives.distinct().subtract(included)
            ), included
            levels.append(level)

    def contains(self, key: Column) -> Column:
        """Test membership of a key from the universe. Members pass an odd number of consecutive levels."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _bit_address(
    key: Column, probe: Column, seed: int, num_words: int
) -> tuple[Column, Column]:
    """Return the word index and the bit index within that word for one probe of ``key``."""
    key_hash = F.xxhash64(F.lit(seed), key, probe)
    return F.pmod(F.shiftright(key_hash, 6), F.lit(num_words)).cast(
        "int"
    ), key_hash.bitwiseAND(WORD_BITS - 1).cast("int")
