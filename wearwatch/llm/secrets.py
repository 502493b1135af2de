"""Detect and redact credentials using known patterns and sliding-window Shannon entropy.

Each text is scanned independently in a single pass, without a shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from wearwatch.llm.arrays import make_text_udf
from wearwatch.llm.words import to_strings
from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class SecretPattern(NamedTuple):
    """A regex for a known secret format. Its ``value`` group must match at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """An entropy rule that flags a run of these characters if any ``window`` reaches ``min_bits`` per character."""

    kind: str
    pattern: str
    window: int
    min_bits: float


class Span(NamedTuple):
    """A detected secret, located by zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{32,})", 32),
)

# Ordered from smallest to largest alphabet. A candidate is reported under the first class that flags it.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", 24, 3.1),
    CharacterClass("entropy_base32", "[A-Z2-7]", 20, 3.7),
    CharacterClass("entropy_base64", "[A-Za-z0-9+/_-]", 20, 3.9),
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"(?i).*(example|placeholder|changeme|abcdefghij|0123456789).*",  # placeholders and sequential characters
    r"sha(1|256|384|512)-.*",  # Subresource Integrity hashes
    r"[0-9+/_-]+",  # numbers and dates
    r"[A-Z_-]+",  # constants and uppercase words
    r"(?:[A-Z]?[a-z]{2,}+|(?<![A-Za-z])[A-Za-z](?![A-Za-z])|[+/_-][0-9]{0,8}+)++[0-9]{0,4}",  # words, names and paths
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets. ``allow_list`` patterns match whole candidates and only apply to the entropy check."""

    forms: Sequence[SecretPattern] = SECRET_PATTERNS
    candidate: str = "[A-Za-z0-9+/_-]{20,}"
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: str) -> list[Span]:
        """Return spans sorted by start, then pattern order. Entropy spans fully covered by patterns are dropped."""
        pattern_spans = [
            Span(rule.kind, *match.span())
            for rule in self.forms
            for match in re.finditer(rule.pattern, text)
            if len(match["value"]) >= rule.min_length
        ]
        covered = bytearray(len(text))
        for span in pattern_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        entropy_spans = [
            span
            for span in self._random_strings(text)
            if 0 in covered[span.start : span.end]
        ]
        return sorted(pattern_spans + entropy_spans, key=lambda span: span.start)

    def _random_strings(self, text: str) -> Iterator[Span]:
        for candidate in re.finditer(self.candidate, text):
            if any(
                re.fullmatch(allow_pattern, candidate[0])
                for allow_pattern in self.allow_list
            ):
                continue
            for kind, pattern, window, min_bits in self.classes:
                runs = re.findall(f"{pattern}{{{window},}}", candidate[0])
                if any(
                    entropy >= min_bits
                    for run in runs
                    for entropy in window_entropies(run, window)
                ):
                    yield Span(kind, *candidate.span())
                    break


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, updating counts incrementally."""
    terms = [0.0] + [count * math.log2(count) for count in range(1, window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for end, incoming in enumerate(text, 1):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if end >= window:
            yield math.log2(window) - total / window
            outgoing = text[end - window]
            total += terms[counts[outgoing] - 1] - terms[counts[outgoing]]
            counts[outgoing] -= 1


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each secret found in the full ``text``.

    A pattern span covers the entire match, including the key in an assignment. Null or empty text yields an empty
    array. Duplicate rows get the same result, empty input stays empty, and an existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in to_strings(texts)], _SPANS_TYPE
        )

    return documents.withColumn(
        "secrets",
        make_text_udf(scan_batch, "array<struct<kind:string,start:long,end:long>>")(
            "text"
        ),
    )


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret with ``marker``, merging overlapping spans. Nulls and texts without secrets are unchanged.

    If ``length_column`` exists in ``documents``, it is updated with the new length of each redacted text.
    """

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for span in scanner.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], marker]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(redact_text, to_strings(texts)), pa.string())

    redacted_text = make_text_udf(redact_batch, "string")("text")
    updates = {"text": coalesce(redacted_text, "text")}
    if length_column in documents.columns:
        updates[length_column] = coalesce(length(redacted_text), length_column)
    return documents.withColumns(updates)
