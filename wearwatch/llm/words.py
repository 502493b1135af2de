"""Text tokenization, as a Spark expression and as offset and hash arrays for use inside a task."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from wearwatch.llm.arrays import (
    sizes_to_offsets,
    segment_positions,
    segment_sums,
    mix64,
)
from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte translation tables that map word delimiters to a space.
WHITESPACE_TABLE = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", WHITESPACE_LOWER_TABLE
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null input yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes. Nulls become empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text to a string. Nulls become empty strings and invalid UTF-8 is replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
        """Tokenize texts, splitting on the bytes that ``translation_table`` maps to a space."""
        encoded = to_utf8_bytes(texts)
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        is_word_byte = data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, sizes_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as a binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_delimiters = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        )
        return words_and_delimiters.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.astype(np.uint64)

        long_word_idx = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_extra_blocks)
        offsets = 8 * (segment_positions(num_extra_blocks) + 1)
        blocks = uint64_view[self.starts[word_idx] + offsets] & _PREFIX_BYTE_MASKS.take(
            lengths[word_idx] - offsets, mode="clip"
        )
        hashes[long_word_idx] += segment_sums(
            mix64(blocks + offsets.astype(np.uint64) * _HASH_MULTIPLIER),
            sizes_to_offsets(num_extra_blocks),
            np.uint64,
        )
        return hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each n-gram of consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        combined *= _HASH_MULTIPLIER
        combined += word_hashes[offset : offset + num_ngrams]
    return mix64(combined)
