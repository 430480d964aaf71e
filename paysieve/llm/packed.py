"""NumPy helpers for processing batches of texts packed into a contiguous buffer.

An offsets array always has one more entry than there are texts: text `i` spans `offsets[i]` to `offsets[i + 1]`.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate arrays are tens of times larger than a slice; this size keeps them small and mostly in the CPU cache.
SLICE_BYTES = 2**19

BATCH_BYTES = 6 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a limit.

    The JVM and the Python worker each hold several batches at once, outside the Spark-managed heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_CONF_KEY)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split the rows into slices of about `target_bytes`. Texts are never split, so a long one enlarges its slice."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // target_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, with ASCII letters lowercased, and each text's offsets into the hashes.

    Args:
        separators: Regex character class of the ASCII word separators. Must include the space character.
    """
    data, offsets = text_bytes(texts)
    normalised = np.frombuffer(
        data.translate(_build_translation_table(separators)) + bytes(8), np.uint8
    )
    in_word = normalised[:-8] != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # Read each word in 8-byte blocks, hash each block with its distance from the end of the word, and sum the hashes.
    block_counts = (ends - starts + 7) >> 3
    block_offsets = sizes_to_offsets(block_counts)
    byte_positions = np.repeat(
        starts - 8 * block_offsets[:-1], block_counts
    ) + 8 * np.arange(block_offsets[-1])
    remaining_bytes = (np.repeat(ends, block_counts) - byte_positions).view(np.uint64)
    blocks = np.ndarray(len(data) + 1, "<u8", normalised, strides=(1,))[
        byte_positions
    ] << (64 - 8 * np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + remaining_bytes * _HASH_MULTIPLIER), block_offsets[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` consecutive words, including those that cross text boundaries."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = np.full(ngram_count, ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + ngram_count]
    return mix64(ngram_hashes)


@cache
def _build_translation_table(separators: bytes) -> bytes:
    return re.sub(separators, b" ", bytes(range(256)).lower())
