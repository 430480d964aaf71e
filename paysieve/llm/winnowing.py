"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its minimum k-gram hash. Identical windows select the same k-gram at the same
offset, so joining documents to benchmark items on fingerprint finds every shared window. Each candidate match is then
extended in both directions, and kept if it is at least one window long.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    arrow_udf,
    bitmap_construct_agg,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from paysieve.llm import packed
from paysieve.llm.columns import let, text_or_empty
from paysieve.llm.rows import document_key, filter_by_keys
from paysieve.operators.skew import salted_join
from paysieve.sources.shipping import ship_package
from paysieve.sources.workspace import ScratchSpace, materialize, materialize_with_count

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATORS = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

_FINGERPRINT_TYPE = "struct<fingerprint: long, width: long, position: long, before: array<long>, after: array<long>>"
_WINNOWED_SCHEMA = f"n_words long, marks array<{_FINGERPRINT_TYPE}>"

# The Bloom filter holds the benchmark's fingerprints. If it saturates, it only lets more rows through to the join.
_BLOOM_BITS_PER_FINGERPRINT = 4_096
_MAX_BLOOM_BITS = 2**28
_BITMAP_BITS = 32_768


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints texts using k-grams of `gram` words, so that every shared run of `window` words is detected."""

    window: int = 10
    gram: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must be from 1 to window")

    def choose(
        self, words: np.ndarray, bounds: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and fingerprint of the minimum-hash k-gram in each window of `width` words.

        Ties go to the rightmost k-gram.
        """
        gram_size = min(self.gram, width)
        gram_hashes = packed.hash_ngrams(words, gram_size)
        num_windows = max(len(words) - width + 1, 0)
        min_hashes = gram_hashes[:num_windows].copy()
        offsets = np.zeros(num_windows, np.int32)
        for offset in range(1, width - gram_size + 1):
            candidates = gram_hashes[offset : offset + num_windows]
            np.maximum(
                offsets, (candidates <= min_hashes) * np.int32(offset), out=offsets
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        starts = np.arange(num_windows)
        within_text = (
            starts + width <= np.repeat(bounds[1:], np.diff(bounds))[:num_windows]
        )
        positions = (starts + offsets)[within_text]
        positions = positions[packed.run_start_mask(positions)]
        return positions, packed.mix64(gram_hashes[positions] + np.uint64(width))

    def of_items(self, texts: pa.Array) -> pa.StructArray:
        """Fingerprint benchmark items. An item shorter than `window` is treated as one window of its own length."""
        words, bounds = packed.hash_words(texts, _SEPARATORS)
        word_counts = np.diff(bounds)
        widths = np.repeat(np.minimum(word_counts, self.window), word_counts)
        by_width = {}
        for width in np.unique(widths).tolist():
            positions, fingerprints = self.choose(words, bounds, width)
            width_mask = widths[positions] == width
            by_width[width] = positions[width_mask], fingerprints[width_mask]
        return self._marks(words, bounds, by_width, beyond_text=0)

    def of_documents(
        self, texts: pa.Array, widths: Sequence[int], bloom_filter: np.ndarray
    ) -> pa.StructArray:
        """Fingerprint documents at each of the benchmark's window `widths`, keeping only `bloom_filter` hits."""
        words, bounds = packed.hash_words(texts, _SEPARATORS)
        by_width = {}
        for width in widths:
            positions, fingerprints = self.choose(words, bounds, width)
            bit_indices = (fingerprints & np.uint64(8 * len(bloom_filter) - 1)).view(
                np.int64
            )
            might_match = (bloom_filter[bit_indices >> 3] >> (bit_indices & 7)) & 1 == 1
            by_width[width] = positions[might_match], fingerprints[might_match]
        return self._marks(words, bounds, by_width, beyond_text=1)

    def _marks(
        self, words: np.ndarray, bounds: np.ndarray, by_width: dict, beyond_text: int
    ) -> pa.StructArray:
        """Group fingerprints by text and attach the hashes of their context words, nearest first.

        The context is `window - gram` words on each side, padded with `beyond_text` past the ends of the text.
        """
        blocks = [
            np.stack([pos, fp.view(np.int64), np.full_like(pos, width)])
            for width, (pos, fp) in by_width.items()
        ]
        table = np.hstack([np.empty((3, 0), np.int64), *blocks])
        positions, fingerprints, widths = table[:, np.argsort(table[0], kind="stable")]
        text_indices = np.searchsorted(bounds, positions, side="right") - 1
        context_offsets = np.arange(self.window - self.gram)

        def gather_context(indices: np.ndarray) -> pa.ListArray:
            in_bounds = (indices >= bounds[text_indices, None]) & (
                indices < bounds[text_indices + 1, None]
            )
            hashes = np.where(
                in_bounds, words.view(np.int64).take(indices, mode="clip"), beyond_text
            )
            return pa.ListArray.from_arrays(
                np.arange(len(indices) + 1) * len(context_offsets), hashes.ravel()
            )

        before = gather_context(positions[:, None] - 1 - context_offsets)
        after = gather_context(
            (positions + np.minimum(widths, self.gram))[:, None] + context_offsets
        )
        records = pa.StructArray.from_arrays(
            [fingerprints, widths, positions - bounds[text_indices], before, after],
            ["fingerprint", "width", "position", "before", "after"],
        )
        by_text = pa.ListArray.from_arrays(np.searchsorted(positions, bounds), records)
        return pa.StructArray.from_arrays(
            [np.diff(bounds), by_text], ["n_words", "marks"]
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Find the words in each document (`doc_id`, `text`) that match a window of a benchmark item (`item_id`, `text`).

    Returns one row per row of `docs`, including duplicates: `doc_id`, its `document` key, `n_words`, `n_hit`, the
    maximal `spans` of matched words (zero-based, end exclusive) and the distinct `items` as sorted strings.

    Matching ignores ASCII case. Null and empty texts have no words, on either side, and an empty benchmark matches
    nothing. An item with a null id still matches but is omitted from `items`. Texts are read once and never shuffled,
    and the benchmark may be of any size.
    """
    ship_package(docs.sparkSession)
    with ScratchSpace() as scratch:
        item_fps, fp_count = scratch.store_counted(
            _fingerprint_benchmark(benchmark, winnowing)
        )
        widths = [row.width for row in item_fps.select("width").distinct().collect()]
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_fps, fp_count)
        )

        @arrow_udf(_WINNOWED_SCHEMA)
        def winnow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    winnowing.of_documents(texts[rows], widths, bloom.value)
                    for rows in packed.iter_slices(texts)
                )

        winnowed = docs.select(
            document_key().alias("document"), winnow(text_or_empty()).alias("found")
        )
        winnowed = materialize(
            winnowed.select(
                "document", "found.*", monotonically_increasing_id().alias("row")
            )
        )
        hits = salted_join(
            winnowed.select("row", inline("marks")),
            item_fps,
            ["fingerprint", "width"],
            spread_by="row",
        )
        doc_matches = materialize(
            _aggregate_by_document(_extend_matches(hits, winnowing.gram))
        )

    return winnowed.join(doc_matches, "row", "left").select(
        "document.doc_id",
        "document",
        "n_words",
        zeroifnull("n_hit").cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    report = find_contamination(docs, benchmark, winnowing)
    contaminated_keys, key_count = materialize_with_count(
        report.filter("n_hit > 0").select("document")
    )
    return filter_by_keys(
        docs, document_key(), contaminated_keys, key_count, keep=False
    )


def _fingerprint_benchmark(benchmark: DataFrame, winnowing: Winnowing) -> DataFrame:
    @arrow_udf(_WINNOWED_SCHEMA)
    def winnow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                winnowing.of_items(texts[rows]) for rows in packed.iter_slices(texts)
            )

    items = benchmark.select(
        col("item_id").cast("string"), winnow(text_or_empty()).alias("found")
    )
    fingerprints = (
        items.select("item_id", inline("found.marks")).drop("position").distinct()
    )
    return fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )


def _build_bloom_filter(fingerprints: DataFrame, row_count: int) -> np.ndarray:
    num_bits = min(
        max(2 ** (row_count * _BLOOM_BITS_PER_FINGERPRINT).bit_length(), _BITMAP_BITS),
        _MAX_BLOOM_BITS,
    )
    bit = col("fingerprint").bitwiseAND(num_bits - 1)
    bitmaps = fingerprints.groupBy(floor(bit / _BITMAP_BITS)).agg(
        bitmap_construct_agg(bit % _BITMAP_BITS)
    )
    bloom_filter = np.zeros((num_bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for bucket, bitmap in bitmaps.collect():
        bloom_filter[bucket] = np.frombuffer(bitmap, np.uint8)
    return bloom_filter.ravel()


def _extend_matches(hits: DataFrame, gram_size: int) -> DataFrame:
    """Extend each fingerprint hit in both directions, keeping matches at least as long as the item's window."""

    def count_matching_words(side: str) -> Column:
        is_equal = zip_with(
            side, f"item_{side}", lambda doc_word, item_word: doc_word == item_word
        )
        return array_position(array_append(is_equal, False), False) - 1

    start = col("position") - count_matching_words("before")
    end = (
        col("position") + least("width", lit(gram_size)) + count_matching_words("after")
    )
    matches = hits.select(
        "row", "item_id", "width", start.alias("start"), end.alias("end")
    )
    return matches.filter(col("end") - col("start") >= col("width"))


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    def build_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            starts,
            ends,
            lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
        )

    indices = flatten(
        transform(
            collect_set(struct("start", "end")), lambda r: sequence(r.start, r.end - 1)
        )
    )
    per_doc = matches.groupBy("row").agg(
        sort_array(array_distinct(indices)).alias("hit"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    return per_doc.select(
        "row",
        size("hit").alias("n_hit"),
        let(col("hit"), build_spans).alias("spans"),
        "items",
    )
