"""Shingling, b-bit MinHash signatures and Jaccard similarity estimation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    shiftrightunsigned,
    zip_with,
)

from wearwatch.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    segment_positions,
    segment_sums,
    mix64,
    slice_text_batches,
)
from wearwatch.llm.words import WHITESPACE_LOWER_TABLE, Words, hash_ngrams
from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Small batches keep the shingles in the CPU cache while each permutation is applied.
_SIGNING_BYTES = 1 << 19


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. Texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Each band packs the low ``bits`` of ``band_minima`` MinHash values into one 64-bit word. The number of bands is
    chosen so that a pair exactly at the threshold shares no band with probability at most ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    bits: int = 8
    band_minima: int = 8
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 50 <= self.percent < 100
            or not 0 < self.miss_rate < 1
            or self.shingle_words < 1
        ):
            raise ValueError(
                "MinHash needs 50 <= percent < 100, 0 < miss_rate < 1 and shingle_words >= 1"
            )
        if min(self.bits, self.band_minima) < 1 or self.bits * self.band_minima > 64:
            raise ValueError("The minima of a band must fit into 64 bits")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_minima))
        )

    @property
    def minima(self) -> int:
        return self.bands * self.band_minima

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be verified: six standard errors below the threshold."""
        threshold = self.percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - 6 * math.sqrt(
            match_prob * (1 - match_prob) / self.minima
        ) / (1 - collision_prob)


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, along with per-text offsets.

    A text with fewer than ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    words = Words.of(texts, WHITESPACE_LOWER_TABLE)
    padded_offsets = sizes_to_offsets(np.maximum(words.counts, shingle_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[
        np.repeat(padded_offsets[:-1], words.counts) + segment_positions(words.counts)
    ] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    shingles = hash_ngrams(padded, shingle_size)[
        np.repeat(padded_offsets[:-1], counts) + segment_positions(counts)
    ]

    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], sizes_to_offsets(
        segment_sums(is_first, offsets, np.int64)
    )


def compute_signatures(documents: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a 128-bit ``set_digest`` and ``signature``, an array of bands."""
    random_ints = np.random.default_rng(settings.seed).integers(
        0, 1 << 32, settings.minima, np.uint32
    )
    multipliers = random_ints | np.uint32(1)
    shifts = np.arange(settings.band_minima, dtype=np.uint64) * np.uint64(settings.bits)

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SIGNING_BYTES):
            shingles, offsets = compute_shingle_sets(
                batch["text"], settings.shingle_words
            )
            sizes = np.diff(offsets)
            # Multiplying by an odd number permutes the 32-bit integers.
            values, starts = shingles.astype(np.uint32), offsets[:-1][sizes > 0]
            minhashes = np.zeros((len(batch), settings.minima), np.uint64)
            minhashes[sizes > 0] = np.transpose(
                [np.minimum.reduceat(values * m, starts) for m in multipliers]
            )
            # The low bits of a product depend only on the low bits of its factors, so mix before truncating.
            low_bits = mix64(minhashes) & np.uint64((1 << settings.bits) - 1)
            bands = np.bitwise_or.reduce(
                low_bits.reshape(-1, settings.band_minima) << shifts, axis=1
            )
            digests = np.column_stack(
                [
                    segment_sums(half, offsets, np.uint64)
                    for half in (shingles, mix64(shingles))
                ]
            )

            result = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            result = result.append_column(
                "set_digest",
                pa.array([digest.tobytes() for digest in digests], pa.binary()),
            )
            signatures = to_list_array(
                bands.view(np.int64), np.arange(len(batch) + 1) * settings.bands
            )
            yield result.append_column("signature", signatures)

    base_ddl = documents.drop("text").schema.toDDL()
    return documents.mapInArrow(
        add_signatures,
        f"{base_ddl}, n_shingles long, set_digest binary, signature array<long>",
    )


def estimate_jaccard(left: Column, right: Column, settings: MinHashSettings) -> Column:
    """Estimate Jaccard similarity from the fraction of matching MinHash values, corrected for random collisions."""
    low_bit_mask = sum(1 << settings.bits * i for i in range(settings.band_minima))

    def count_mismatches(left_band: Column, right_band: Column) -> Column:
        diff_bits = folded = left_band.bitwiseXOR(right_band)
        for bit in range(1, settings.bits):
            folded = folded.bitwiseOR(shiftrightunsigned(diff_bits, bit))
        return bit_count(
            folded.bitwiseAND(int(np.uint64(low_bit_mask).astype(np.int64)))
        )

    mismatches = aggregate(
        zip_with(left, right, count_mismatches),
        lit(0),
        lambda total, count: total + count,
    )
    collision_prob = 2.0**-settings.bits
    return (1 - mismatches / settings.minima - collision_prob) / (1 - collision_prob)
