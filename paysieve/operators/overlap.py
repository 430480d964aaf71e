"""Match two large tables that have few keys in common, without shuffling rows that cannot match.

A Bloom filter identifies those rows map-side. It only determines which rows go on to an exact join or merge, so its
false positive rate does not affect the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from paysieve.sources.workspace import ScratchSpace

# Maximum filter size in 64-bit words. With five million keys, the false positive rate is about 1%.
MAX_WORDS = 2**20

_HASH = "_key_hash"
_WORD = "_word"
_BITS = "_bits"


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over the `keys` columns, represented as a DataFrame of its non-zero `words`."""

    keys: tuple[str, ...]
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from all keys in `rows`."""
        return cls(tuple(keys), _build_bloom_filter(_hash_keys(rows, keys)))

    @classmethod
    def of_conflicts(
        cls, existing: DataFrame, updates: DataFrame, keys: Sequence[str]
    ) -> "KeyFilter":
        """Build a filter from the keys in `updates` that are duplicated or already present in `existing`."""
        duplicates = (
            _hash_keys(updates, keys)
            .groupBy(_HASH)
            .count()
            .filter("count > 1")
            .select(_HASH)
        )
        return cls(
            tuple(keys),
            _build_bloom_filter(
                find_candidate_matches(existing, updates, keys).union(duplicates)
            ),
        )

    def stored_in(self, scratch: ScratchSpace) -> "KeyFilter":
        """Return a copy of the filter materialized in `scratch` for reuse across actions."""
        return replace(self, words=scratch.store(self.words))

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key matches the filter, including false positives."""
        return self._probe(rows, True)

    def misses(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is definitely not in the filter (the complement of `hits`)."""
        return self._probe(rows, False)

    def _probe(self, rows: DataFrame, keep_hits: bool) -> DataFrame:
        key_hash = xxhash64(*self.keys)
        probed = rows.withColumn(_WORD, _word(key_hash)).join(
            broadcast(self.words), _WORD, "left"
        )
        is_hit = col(_BITS).bitwiseAND(_bits(key_hash)).eqNullSafe(_bits(key_hash))
        return probed.filter(is_hit if keep_hits else ~is_hit).drop(_WORD, _BITS)


def find_candidate_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *columns: Column
) -> DataFrame:
    """Semi-join `rows` to `other` on the key hash. Only the hash and `columns` are shuffled and returned."""
    return _hash_keys(rows, keys, *columns).join(
        _hash_keys(other, keys), _HASH, "left_semi"
    )


def _hash_keys(rows: DataFrame, keys: Sequence[str], *columns: Column) -> DataFrame:
    return rows.select(xxhash64(*keys).alias(_HASH), *columns)


def _build_bloom_filter(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy(_word(col(_HASH)).alias(_WORD)).agg(
        bit_or(_bits(col(_HASH))).alias(_BITS)
    )


def _word(key_hash: Column) -> Column:
    return pmod(key_hash, lit(MAX_WORDS))


def _bits(key_hash: Column) -> Column:
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    mask1, mask2, mask3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return mask1.bitwiseOR(mask2).bitwiseOR(mask3)
