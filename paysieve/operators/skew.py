"""Hot key detection and salted joins that avoid straggler tasks on skewed data.

Only hot keys are salted, so the lookup side grows by a few rows instead of being replicated in full. Hot keys are
detected from a sample, which affects only partitioning: results are the same whichever keys are selected.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Keys below the minimum row count are never worth salting; keys above the maximum always are.
MIN_HOT_ROWS = 10_000
MAX_ROWS_PER_TASK = 4_000_000

# Only the largest keys are salted. Any key beyond this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 16_384

SAMPLE_FRACTION = 0.01

_PIECES_PER_TASK = 4
_MAX_PIECES = 65_536
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the `keys` columns, stored in `pieces` as a mapping from key hash to salt bucket count.

    Attributes:
        table_rows: Estimated row count of the whole table; 0 if it is too small for any key to be hot.
    """

    keys: tuple[str, ...]
    pieces: Mapping[int, int]
    table_rows: float = 0

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        max_rows_per_key: float = math.inf,
    ) -> "HotKeys":
        """Find the keys that would fill more than half of an average partition when `rows` is shuffled by `keys`.

        Args:
            row_count: An upper bound on the number of rows, if known. Sampling is skipped if it is small.
            max_rows_per_key: A key with more rows than this is hot regardless of the average partition size.
        """
        if row_count is not None and row_count < MIN_HOT_ROWS:
            return cls(tuple(keys), {})
        return cls.weigh(
            rows.sample(SAMPLE_FRACTION, seed=0),
            keys,
            F.count("*") / SAMPLE_FRACTION,
            max_rows_per_key,
        )

    @classmethod
    def weigh(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        size: Column,
        max_rows_per_key: float = math.inf,
    ) -> "HotKeys":
        """Like `find`, but `rows` is a sample or summary and the aggregate `size` gives the original row count."""
        # The rollup adds the grand total under a null key, which cannot collide with a hash.
        sizes = dict(
            rows.rollup(xxhash64(*keys))
            .agg(size.alias("size"))
            .filter(col("size") >= MIN_HOT_ROWS)
            .orderBy(desc("size"))
            .limit(MAX_HOT_KEYS + 1)
            .collect()
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        table_rows = sizes.pop(None, 0)
        threshold = min(
            table_rows / num_partitions / 2, MAX_ROWS_PER_TASK, max_rows_per_key
        )
        bucket_counts = {
            key: _salt_bucket_count(size / threshold)
            for key, size in sizes.items()
            if size > threshold
        }
        return cls(tuple(keys), bucket_counts, table_rows)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def matches(self) -> Column:
        """Return whether a row's key is hot."""
        return expr(self._among(self.pieces) if self else "false")

    def join(
        self, rows: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to `lookup` on `keys`, salting the hot keys. `lookup` should have few rows per key.

        Args:
            spread_by: A column of `rows` that varies within a key. Its hash determines each row's salt bucket.
            how: The join type: inner, left, left semi or left anti.
        """
        if not self:
            return rows.join(lookup, list(self.keys), how)
        num_buckets = self._piece_count()
        salted = rows.withColumn(_SALT, pmod(F.hash(spread_by), num_buckets))
        replicated = lookup.withColumn(
            _SALT, explode(sequence(lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [*self.keys, _SALT], how).drop(_SALT)

    def _piece_count(self) -> Column:
        branches = [
            f"WHEN {self._among([key for key in self.pieces if self.pieces[key] == count])} THEN {count}"
            for count in sorted(set(self.pieces.values()))
        ]
        return expr(f"CASE {' '.join(branches)} ELSE 1 END")

    def _among(self, hashes: Iterable[int]) -> str:
        return f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join `rows` to `lookup`, detecting and salting hot keys. `rows` should be cheap to read twice."""
    return HotKeys.find(rows, keys, row_count=row_count).join(
        rows, lookup, spread_by, how
    )


def _salt_bucket_count(skew_ratio: float) -> int:
    # Rounding up to a power of two limits the distinct bucket counts, which keeps the salting expression small.
    return min(2 ** math.ceil(math.log2(skew_ratio * _PIECES_PER_TASK)), _MAX_PIECES)
