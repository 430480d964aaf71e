"""Interpolated Kneser-Ney character models, built from Spark n-gram counts and stored as sorted hash arrays.

Texts are normalised to lowercase letters and marks, with other characters collapsed to single spaces. An n-gram packs
16-bit symbols into a 64-bit integer, last symbol in the low bits, so shifts and masks give its context and suffixes.
The estimates follow Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
"""

import logging
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    log2,
    make_valid_utf8,
    shiftrightunsigned,
)

from paysieve.functions.literals import look_up
from paysieve.llm import packed
from paysieve.sources.shipping import ship_package
from paysieve.sources.workspace import ScratchSpace

log = logging.getLogger(__name__)

ORDER = 4
ALPHABET_SIZE = 2**16
MAX_LANGUAGES = 2_000

_SYMBOL_BITS = 16
_SPACE = ord(" ")
_COUNT_CLASSES_PER_DOUBLING = 4
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class HashArray:
    """A read-only map from n-grams to floats, stored as parallel arrays sorted by n-gram hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = packed.mix64(ngrams)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class NgramLevel:
    """One order of a model: each n-gram's discounted probability and each context's backoff weight."""

    discounted: HashArray
    left_over: HashArray


@dataclass(frozen=True)
class CharacterModels:
    """Per-language character models, with one level for each n-gram order from 1 to `ORDER`."""

    levels: dict[str, list[NgramLevel]]

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each language, the probability of every n-gram's last symbol given its context."""
        suffixes = [
            ngrams & np.uint64(_ngram_mask(order)) for order in range(1, ORDER + 1)
        ]
        probes = [
            (_probe(suffix), _probe(suffix >> _SYMBOL_BITS)) for suffix in suffixes
        ]
        for levels in self.levels.values():
            probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
            for level, (
                (ngram_hashes, ngram_indices),
                (context_hashes, context_indices),
            ) in zip(levels, probes):
                probs *= level.left_over.get(context_hashes, 1.0)[context_indices]
                probs += level.discounted.get(ngram_hashes, 0.0)[ngram_indices]
            yield probs

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per symbol of each text (rows) in each language (columns), and each text's symbol count."""
        bits = np.zeros((len(texts), len(self.levels)))
        lengths = np.zeros(len(texts), np.int64)
        for row_slice in packed.iter_slices(texts, _SLICE_BYTES):
            ngrams, offsets = extract_char_ngrams(texts[row_slice])
            lengths[row_slice] = np.diff(offsets)
            non_empty = np.flatnonzero(lengths[row_slice])
            encoded = pa.array(ngrams).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.intp)
            for lang_index, probs in enumerate(
                self.probabilities(encoded.dictionary.to_numpy())
            ):
                bits[row_slice.start + non_empty, lang_index] = np.add.reduceat(
                    (-np.log2(probs))[codes], offsets[non_empty]
                )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def letter_entropies(self) -> dict[str, float]:
        """Return the unigram entropy of each language's model, in bits per symbol."""
        entropies = {}
        for lang, (unigrams, *_) in self.levels.items():
            seen_probs = unigrams.discounted.values.astype(float)
            backoff_prob = unigrams.left_over.values.prod(dtype=float) / ALPHABET_SIZE
            probs = (
                np.pad(seen_probs, (0, ALPHABET_SIZE - len(seen_probs))) + backoff_prob
            )
            entropies[lang] = float(-(probs * np.log2(probs)).sum())
        return entropies


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and each text's offsets. Texts without letters produce no n-grams."""
    cleaned_texts = [
        text if text and any(map(str.isalpha, text)) else ""
        for text in texts.to_pylist()
    ]
    offsets = packed.sizes_to_offsets([len(text) for text in cleaned_texts])
    symbols = _build_symbol_table().take(
        np.frombuffer("".join(cleaned_texts).encode("utf-32-le"), "<u4")
    )
    keep_mask = symbols != _SPACE
    follows_letter = np.concatenate([[False], keep_mask])
    follows_letter[offsets] = False
    keep_mask |= follows_letter[:-1]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)

    ngrams = symbols[keep_mask].astype(np.uint64)
    ngrams[1:] |= ngrams[:-1] << _SYMBOL_BITS
    ngrams[2:] |= ngrams[:-2] << 2 * _SYMBOL_BITS
    # Zero-pad the start of each text, so that its context excludes the end of the previous text.
    for order in range(1, ORDER):
        ngrams[offsets[:-1][np.diff(offsets) >= order] + order - 1] &= np.uint64(
            _ngram_mask(order)
        )
    return ngrams, offsets


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """Return the `count` of each `gram` in the `text` column, grouped by `lang` and integer `fold`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {
                    "lang": batch["lang"],
                    "fold": batch["fold"],
                    "row": np.arange(len(batch)),
                }
            )
            groups = indexed.group_by(["lang", "fold"], use_threads=False).aggregate(
                [("row", "list")]
            )
            for group in groups.to_pylist():
                ngrams, counts = _count_batch_ngrams(
                    batch["text"].take(group["row_list"])
                )
                labels = {
                    name: pa.repeat(group[name], len(ngrams))
                    for name in ("lang", "fold")
                }
                yield pa.record_batch(
                    {**labels, "gram": ngrams.view(np.int64), "count": counts}
                )

    ship_package(labelled.sparkSession)
    texts = labelled.select("lang", "fold", make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, "lang string, fold long, gram long, count long"
    )
    return partial_counts.groupBy("lang", "fold", "gram").agg(
        F.sum("count").alias("count")
    )


def fit_character_models(counts: DataFrame, max_entries: int) -> CharacterModels:
    """Build the models from the result of `count_ngrams`.

    Totals, continuation counts and discounts are computed over all n-grams. Above `max_entries`, the rarest n-grams
    are pruned from the largest tables with a warning, and their probability mass backs off to the next lower order.
    """
    level = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    levels = level.withColumn("order", lit(ORDER))
    for order in reversed(range(1, ORDER)):
        # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
        level = level.groupBy(
            "lang", col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
        ).count()
        levels = levels.unionByName(level.withColumn("order", lit(order)))
    context_window = Window.partitionBy(
        "lang", "order", shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    count_class_expr = F.round(log2("count") * _COUNT_CLASSES_PER_DOUBLING).cast("int")

    with ScratchSpace() as scratch:
        levels = scratch.store(
            levels.withColumns(
                {
                    "total": F.sum("count").over(context_window),
                    "class": count_class_expr,
                }
            )
        )
        languages = sorted(
            row.lang
            for row in levels.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        if not languages:
            return CharacterModels({})
        table_id_expr = (
            (array_position(lit(languages), col("lang")) - 1) * ORDER + col("order") - 1
        )
        levels = levels.withColumn("table", table_id_expr.cast("int"))
        histograms = defaultdict(dict)
        for table_id, count_class, ngram_count in (
            levels.groupBy("table", "class").count().collect()
        ):
            histograms[table_id][count_class] = ngram_count
        table_ids = range(len(languages) * ORDER)
        cutoffs = _compute_pruning_cutoffs(
            [histograms[table_id] for table_id in table_ids], max_entries
        )
        retained = levels.filter(col("class") >= look_up("table", cutoffs, "int"))
        entries = retained.select("table", "gram", "count", "total").toArrow()

    total_entries = sum(sum(histogram.values()) for histogram in histograms.values())
    if len(entries) < total_entries:
        log.warning(
            "the models keep %d of %d n-grams; raise max_entries to keep them all",
            len(entries),
            total_entries,
        )
    model_levels = [
        _build_level(
            entries.filter(pc.field("table") == table_id),
            _estimate_discount(histograms[table_id]),
        )
        for table_id in table_ids
    ]
    return CharacterModels(
        {
            lang: model_levels[i * ORDER : (i + 1) * ORDER]
            for i, lang in enumerate(languages)
        }
    )


def _build_level(entries: pa.Table, discount: float) -> NgramLevel:
    entries = entries.sort_by("gram")
    ngrams = entries["gram"].to_numpy().view(np.uint64)
    discounted = (entries["count"].to_numpy() - discount) / entries["total"].to_numpy()
    contexts, context_indices = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
    return NgramLevel(
        HashArray.of(ngrams, discounted),
        HashArray.of(contexts, 1 - np.bincount(context_indices, discounted)),
    )


def _estimate_discount(histogram: dict[int, int]) -> float:
    # Add-one smoothing of both counts keeps the discount strictly between 0 and 1.
    singletons = histogram.get(0, 0) + 1
    doubletons = histogram.get(_COUNT_CLASSES_PER_DOUBLING, 0) + 1
    return singletons / (singletons + 2 * doubletons)


def _compute_pruning_cutoffs(
    histograms: list[dict[int, int]], budget: int
) -> list[int]:
    """Return each table's lowest retained count class. Small tables go first, so larger ones get any unused budget."""
    cutoffs = [0] * len(histograms)
    tables_by_size = sorted(
        enumerate(histograms), key=lambda table: sum(table[1].values())
    )
    for i, (table_id, histogram) in enumerate(tables_by_size):
        cutoffs[table_id] = _find_min_cutoff(histogram, budget // (len(histograms) - i))
        budget -= sum(
            ngram_count
            for count_class, ngram_count in histogram.items()
            if count_class >= cutoffs[table_id]
        )
    return cutoffs


def _find_min_cutoff(histogram: dict[int, int], budget: int) -> int:
    for count_class in sorted(histogram, reverse=True):
        budget -= histogram[count_class]
        if budget < 0:
            return count_class + 1
    return 0


def _count_batch_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    slices = packed.iter_slices(texts, _SLICE_BYTES)
    ngrams, counts = zip(
        *(
            np.unique(extract_char_ngrams(texts[row_slice])[0], return_counts=True)
            for row_slice in slices
        )
    )
    unique_ngrams, ngram_indices = np.unique(
        np.concatenate(ngrams), return_inverse=True
    )
    return unique_ngrams, np.bincount(ngram_indices, np.concatenate(counts)).astype(
        np.int64
    )


def _probe(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of `ngrams`, sorted for fast lookup, and each n-gram's index into them."""
    return np.unique(packed.mix64(ngrams), return_inverse=True)


def _ngram_mask(order: int) -> int:
    return 2 ** (_SYMBOL_BITS * order) - 1


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol. Letters beyond 16 bits are hashed into the Unicode surrogate range."""
    symbols = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for code_point in range(4 * ALPHABET_SIZE):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            symbols[code_point] = (
                lower if lower < ALPHABET_SIZE else 0xD800 + lower % 0x800
            )
    return symbols
