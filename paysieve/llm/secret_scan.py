"""Detect credentials using regexes for known formats and sliding-window entropy for unknown ones."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from paysieve.llm import packed
from paysieve.llm.columns import redact
from paysieve.sources.shipping import ship_package

# Patterns that are always reported: a value assigned to a name such as `password`, a cloud access key id, and a long
# hexadecimal string. Each is paired with the minimum length of its first capture group.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# High-entropy false positives: UUIDs, integrity hashes, placeholders, sequential letters or digits, Base64-encoded
# PNG, JPEG and GIF headers, and identifiers or paths made of words and short numbers.
ALLOWLIST_PATTERNS = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy|redacted|xxxxx",
    r"(?i)abcdefghij|0123456789",
    r"^(iVBORw0KGgo|/9j/|R0lGOD)",
    r"^(?:[A-Z]?[a-z]{2,}+|(?:A[st]|By|I[dfns]|O[fnr]|To|Up)(?![a-z])"
    r"|[A-Z]{2,}+(?![a-z0-9])|[0-9]{1,4}+(?![A-Za-z0-9])|[-_/=+])++$",
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)

# Entropy terms are summed as integer multiples of this unit, so rounding errors don't accumulate over a long text.
_FIXED_POINT_UNIT = 2.0**-32


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet for keys of at least `min_length` characters, with a `min_entropy` threshold in bits per character.

    Entropy is measured over a sliding window of `window` characters.
    """

    name: str
    characters: str
    window: int
    min_entropy: float
    min_length: int = 16

    @property
    def shortest(self) -> int:
        """The minimum token length for an entropy check."""
        return min(self.min_length, self.window)

    def looks_random(self, token: str) -> bool:
        """Check whether any window of `token` meets the entropy threshold. A shorter token is a single window.

        A string of n characters has at most log2(n) bits of entropy, so the threshold is scaled down accordingly.
        """
        window_size = min(self.window, len(token))
        scale = math.log(window_size, self.window) if window_size < self.window else 1
        return (
            window_entropies(token.encode(), window_size).max()
            >= self.min_entropy * scale
        )


# Ordered from smallest to largest alphabet. About 99% of random window-length strings meet each entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9a-fA-F", 32, 3.25),
    CharacterClass("base32", "A-Z2-7", 24, 3.55),
    CharacterClass("base64", r"A-Za-z0-9+/_\-", 24, 3.85),
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets. Entropy checks use the character `classes` and skip matches of `allowed` patterns."""

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans for a batch of texts. A vectorised prefilter skips texts with no candidates."""
        prefilter_pattern = "|".join(
            [*(pattern for pattern, _ in BASE_PATTERNS.values()), self._candidate]
        )
        spans = [[] for _ in range(len(texts))]
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            spans[row_index] = self.spans(texts[row_index].as_py())
        return pa.array(spans, _SPANS_ARROW_TYPE)

    def spans(self, text: str) -> list[Span]:
        """Return the secret spans in `text`, ordered by start offset and then by kind, in detection order."""
        detected_spans = [
            Span(kind, *match.span(), True)
            for kind, (pattern, min_length) in BASE_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        covered_mask = np.zeros(len(text), bool)
        for span in detected_spans:
            covered_mask[span.start : span.end] = True
        for span in self._random_runs(text):
            if not covered_mask[span.start : span.end].all():
                covered_mask[span.start : span.end] = True
                detected_spans.append(span)
        return sorted(detected_spans, key=lambda span: span.start)

    @property
    def _candidate(self) -> str:
        characters = "".join(char_class.characters for char_class in self.classes)
        return f"[{characters}]{{{min(char_class.shortest for char_class in self.classes)},}}"

    def _random_runs(self, text: str) -> Iterator[Span]:
        for candidate in re.finditer(self._candidate, text):
            if any(re.search(pattern, candidate[0]) for pattern in self.allowed):
                continue
            for char_class in self.classes:
                token_regex = re.compile(
                    f"[{char_class.characters}]{{{char_class.shortest},}}"
                )
                for match in token_regex.finditer(text, *candidate.span()):
                    if char_class.looks_random(match[0]):
                        yield Span(f"entropy_{char_class.name}", *match.span(), False)


def window_entropies(data: bytes, window_size: int) -> np.ndarray:
    """Compute the Shannon entropy, in bits per byte, of each sliding window of `window_size` bytes.

    Advancing the window only changes the counts of the incoming and outgoing bytes. The sum of `count * log2(count)`
    is updated incrementally from those two changes, so the cost per step is independent of the window size.
    """
    symbols = np.frombuffer(data, np.uint8)
    order = np.argsort(symbols, kind="stable")
    sorted_keys = symbols[order].astype(np.int64) * (len(data) + window_size) + order
    index = np.arange(len(data))
    incoming_counts = np.empty_like(index)
    outgoing_counts = np.empty_like(index)
    incoming_counts[order] = index - np.searchsorted(
        sorted_keys, sorted_keys - window_size, side="right"
    )
    outgoing_counts[order] = (
        np.searchsorted(sorted_keys, sorted_keys + window_size) - index - 1
    )

    counts = np.arange(window_size + 1)
    increments = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) / _FIXED_POINT_UNIT).astype(
            np.int64
        )
    )
    deltas = increments[incoming_counts]
    deltas[window_size:] -= increments[outgoing_counts[:-window_size]]
    return (
        np.log2(window_size)
        - np.cumsum(deltas)[window_size - 1 :] * _FIXED_POINT_UNIT / window_size
    )


def find_secrets(
    docs_df: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Detect and redact secrets in each document's full `text`, in one pass without a shuffle.

    Returns one row per input row, including duplicates, with `doc_id`, `spans` and the `redacted` text. Each span has
    a `kind`, `start` and exclusive `end` offsets in code points, and a `base` flag for base pattern matches. Null or
    empty text has no spans. Base spans are always reported, even if they overlap. A token of one character class is
    added if any of its windows meets the entropy threshold, unless it is allowlisted or fully covered by other spans.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, base: boolean>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                scanner.scan(texts[row_slice])
                for row_slice in packed.iter_slices(texts, 8 * packed.SLICE_BYTES)
            )

    ship_package(docs_df.sparkSession)
    scanned_df = docs_df.select(
        "doc_id", "text", scan(make_valid_utf8("text")).alias("spans")
    )
    return scanned_df.select(
        "doc_id", "spans", redact(col("text"), col("spans")).alias("redacted")
    )
