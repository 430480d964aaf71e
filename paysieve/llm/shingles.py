"""Build word shingle sets and count the shingles that each set's prefix shares with other sets' prefixes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from paysieve.llm import packed

_SEPARATORS = rb"[\x20\x09-\x0D]"

# Sentinel owner key for a shared shingle that was already counted for its owners before the shuffle.
_MULTIPLE_OWNERS = 0

_POSTINGS_PER_BUCKET = 500_000
_TEXT_BYTES_PER_FLUSH = 2**23


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. A text under `shingle_size` words is one shingle."""
    for row_slice in packed.iter_slices(texts):
        word_hashes, offsets = packed.hash_words(texts[row_slice], _SEPARATORS)
        ngram_hashes = packed.hash_ngrams(word_hashes, shingle_size).view(np.int64)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            if end - start >= shingle_size:
                sorted_hashes = np.sort(ngram_hashes[start : end - shingle_size + 1])
                yield sorted_hashes[packed.run_start_mask(sorted_hashes)]
            else:
                yield packed.hash_ngrams(
                    word_hashes[start:end], max(end - start, 1)
                ).view(np.int64)


def summarise_shingle_set(
    text: Column, shingle_size: int, with_shingles: bool
) -> Column:
    """Return a struct of the shingle set's `size`, 128-bit `digest`, 64-bit `owner` key and, optionally, `shingles`."""

    @arrow_udf(
        "size long, digest binary, owner long"
        + ", shingles array<long>" * with_shingles
    )
    def summarise_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in packed.iter_slices(texts):
                shingle_sets = list(iter_shingle_sets(texts[row_slice], shingle_size))
                fields = {
                    "size": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "owner": pa.array(
                        map(_compute_owner_key, shingle_sets), pa.int64()
                    ),
                }
                if with_shingles:
                    fields["shingles"] = pa.array(shingle_sets, pa.list_(pa.int64()))
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return summarise_batches(text.cast("string"))


def count_shared_prefixes(
    docs_df: DataFrame,
    shingle_size: int,
    prefix_length: Callable[[int], int],
    postings: int,
) -> DataFrame:
    """For each set (`owner`), count how many of its first `prefix_length(size)` shingles are in another set's prefix.

    `shared` is an upper bound: it can overcount for a set with duplicates. Sets with no shared shingles are omitted.

    `postings` is the estimated number of (shingle, owner) pairs, which are shuffled as packed arrays into buckets of
    bounded size. Repeated shingles are combined map-side, so even the most frequent one is sent only once per flush.
    """
    n_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(4 * n_partitions, postings // _POSTINGS_PER_BUCKET)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (texts,) in (batch.columns for batch in batches):
            for row_slice in packed.iter_slices(texts, _TEXT_BYTES_PER_FLUSH):
                prefixes = {
                    _compute_owner_key(hashes): hashes[: prefix_length(len(hashes))]
                    for hashes in iter_shingle_sets(texts[row_slice], shingle_size)
                }
                owners = np.repeat(
                    list(prefixes), [len(prefix) for prefix in prefixes.values()]
                )
                yield _pack_buckets(
                    n_buckets,
                    *_resolve_shingle_owners(
                        np.concatenate(list(prefixes.values())), owners
                    ),
                )

    def count_shared_shingles(bucket: pa.Table) -> pa.Table:
        shingles, owners, matched_owners = (
            _unpack(bucket[name]) for name in ("shingles", "owners", "credited")
        )
        owner_keys, shared_counts = np.unique(
            np.concatenate(
                [matched_owners, _resolve_shingle_owners(shingles, owners)[2]]
            ),
            return_counts=True,
        )
        return pa.table({"owner": owner_keys, "shared": shared_counts})

    texts_df = docs_df.select(col("text").cast("string"))
    postings_df = texts_df.mapInArrow(
        partition_postings,
        "bucket long, shingles binary, owners binary, credited binary",
    )
    counts_df = postings_df.groupBy("bucket").applyInArrow(
        count_shared_shingles, "owner long, shared long"
    )
    return counts_df.groupBy("owner").agg(F.sum("shared").alias("shared"))


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group postings by shingle to find the shingles with more than one owner.

    Returns the distinct shingles, each shingle's sole owner or `_MULTIPLE_OWNERS`, and the owner key of every
    not-yet-counted posting of a shared shingle.
    """
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    is_group_start = packed.run_start_mask(shingles)
    group_ids = np.cumsum(is_group_start) - 1
    group_owners = owners[is_group_start]
    group_owners[group_ids[owners != group_owners[group_ids]]] = _MULTIPLE_OWNERS
    return (
        shingles[is_group_start],
        group_owners,
        owners[
            (group_owners[group_ids] == _MULTIPLE_OWNERS) & (owners != _MULTIPLE_OWNERS)
        ],
    )


def _pack_buckets(
    n_buckets: int, shingles: np.ndarray, owners: np.ndarray, matched_owners: np.ndarray
) -> pa.RecordBatch:
    """Pack one row per non-empty bucket. `matched_owners` is bucketed by owner to avoid skew from hot shingles."""
    bucket_ids = np.union1d(shingles % n_buckets, matched_owners % n_buckets)

    def pack_by_bucket(keys: np.ndarray, *value_arrays: np.ndarray) -> list[pa.Array]:
        order = np.argsort(keys % n_buckets)
        offsets = 8 * np.searchsorted(
            keys[order] % n_buckets, np.append(bucket_ids, n_buckets)
        ).astype(np.int32)
        column_buffers = (
            [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
            for values in (keys, *value_arrays)
        )
        return [
            pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers)
            for buffers in column_buffers
        ]

    columns = [
        pa.array(bucket_ids),
        *pack_by_bucket(shingles, owners),
        *pack_by_bucket(matched_owners),
    ]
    return pa.record_batch(columns, ["bucket", "shingles", "owners", "credited"])


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _compute_owner_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles) >> 1 | 1
