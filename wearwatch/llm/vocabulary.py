"""Compute exact token counts for a corpus and encode documents as symbols for a recurrent network.

Text is split on whitespace, with ASCII letters lowercased and an end token appended. The counts stay in a
DataFrame. A size-limited set of frequent tokens is broadcast. The remaining tokens are too rare to be hot keys,
so they are looked up with a join.

The most frequent tokens each get a dedicated symbol. All others are hashed to shared symbols by their first and
last byte, and a token's share of its symbol is proportional to its count plus one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from wearwatch.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    segment_sums,
    mix64,
    slice_text_batches,
)
from wearwatch.llm.gru import END_SYMBOL
from wearwatch.llm.words import WHITESPACE_LOWER_TABLE, Words
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.shipping import register_pickle_by_value
from wearwatch.runtime.sizing import IntSetting

register_pickle_by_value(__name__)

# Maximum size in bytes of the frequent-token broadcast. Affects execution only, never the results.
FREQUENT_TOKEN_BYTES = IntSetting("spark.wearwatch.llm.frequentTokenBytes", 16 << 20)
_BYTES_PER_ENTRY = 16
_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Word counts and symbol assignments for a training corpus.

    ``counts`` holds each word's ``n_train`` and ``n_all`` occurrences. ``own_words`` get the dedicated symbols after
    ``END_SYMBOL``, and the shared symbols follow. ``masses`` is the sum of add-one smoothed counts per symbol, with
    one extra count on each shared symbol for unseen words.
    """

    counts: DataFrame
    own_words: list[bytes]
    first_shared: int
    masses: np.ndarray
    train_documents: int
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def count(cls, documents: DataFrame, symbols: int) -> Vocabulary:
        """Build a vocabulary from ``text`` and ``held_out``, reserving half the ``symbols`` for the top words."""
        first_shared = symbols // 2
        counts = materialize(
            _count_words(documents, _build_shared_symbol_table(first_shared, symbols))
        )
        train_counts = counts.filter("n_train > 0")
        top_words = train_counts.orderBy(desc("n_train"), "word").take(first_shared - 1)
        symbol_stats = (
            train_counts.groupBy("symbol").agg(F.sum("n_train"), F.count("*")).collect()
        )
        train_documents = documents.filter("NOT held_out").count()

        masses = np.ones(symbols)
        masses[END_SYMBOL] += train_documents
        for symbol, n_tokens, n_distinct in symbol_stats:
            masses[symbol] += n_tokens + n_distinct
        for dedicated_symbol, row in enumerate(top_words, END_SYMBOL + 1):
            masses[dedicated_symbol] += row.n_train
            masses[row.symbol] -= row.n_train + 1
        return cls(
            counts,
            [bytes(row.word) for row in top_words],
            first_shared,
            masses,
            train_documents,
            train_tokens=sum(n_tokens for _, n_tokens, _ in symbol_stats)
            + train_documents,
            distinct_tokens=sum(n_distinct for _, _, n_distinct in symbol_stats)
            + min(train_documents, 1),
        )

    def encode(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Encode documents and return two DataFrames, both keyed by a unique ``row`` ID per document.

        The first keeps the input columns but replaces ``text`` with ``n_tokens`` and 16-bit ``symbols``. The second
        has ``n_known``, the number of tokens seen in training, and ``log_counts``, the sum of log10(count + 1).
        """
        is_frequent = col("n_all") >= self._least_frequent_count()
        frequent = self.counts.filter(is_frequent).select("word", "n_train").toArrow()
        encoded = materialize(
            self._encode(documents, frequent).withColumn(
                "row", monotonically_increasing_id()
            )
        )

        rare_counts = self.counts.filter(~is_frequent & (col("n_train") > 0)).select(
            "word", "n_train"
        )
        rare = encoded.select("row", explode("rare_words").alias("word")).join(
            rare_counts, "word"
        )
        terms = encoded.select("row", "n_known", "log_counts").union(
            rare.selectExpr("row", "1L", "log10(n_train + 1)")
        )
        totals = terms.groupBy("row").agg(
            F.sum("n_known").alias("n_known"), F.sum("log_counts").alias("log_counts")
        )
        return encoded.drop("rare_words", "n_known", "log_counts"), totals

    def _least_frequent_count(self) -> int:
        """Find the lowest count threshold that fits the broadcast limit, using a histogram of a few hundred bins."""
        entry_bytes = octet_length("word") + _BYTES_PER_ENTRY
        bins = self.counts.groupBy(floor(4 * log2("n_all"))).agg(
            F.max("n_all"), F.sum(entry_bytes)
        )
        remaining_bytes = FREQUENT_TOKEN_BYTES.of(self.counts.sparkSession)
        for _, max_count, bin_bytes in sorted(bins.collect(), reverse=True):
            remaining_bytes -= bin_bytes
            if remaining_bytes < 0:
                return max_count + 1
        return 1

    def _encode(self, documents: DataFrame, frequent: pa.Table) -> DataFrame:
        top_words = pa.array(self.own_words, pa.binary())
        shared_symbols = _build_shared_symbol_table(self.first_shared, len(self.masses))
        # Append a zero-count sentinel entry that all rare words map to.
        counts = np.append(frequent["n_train"].to_numpy(), 0)
        lookup = documents.sparkSession.sparkContext.broadcast(
            (frequent["word"].combine_chunks(), np.log10(counts + 1))
        )
        end_log_count = np.log10(self.train_documents + 1)

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frequent_words, frequent_log_counts = lookup.value
            for batch in slice_text_batches(batches, _SLICE_BYTES):
                words = Words.of(batch["text"], WHITESPACE_LOWER_TABLE)
                distinct, indices = _dictionary_encode(words)
                ranks = pc.index_in(distinct, top_words).fill_null(-1).to_numpy()
                symbols = np.where(
                    ranks < 0,
                    shared_symbols[_pack_first_last_bytes(distinct)],
                    END_SYMBOL + 1 + ranks,
                ).astype("<u2")
                stream = np.insert(symbols[indices], words.bounds[1:], END_SYMBOL)
                lookup_idx = (
                    pc.index_in(distinct, frequent_words).fill_null(-1).to_numpy()
                )
                log_counts = frequent_log_counts[lookup_idx][indices]
                rare = np.flatnonzero((lookup_idx < 0)[indices])
                new_columns = {
                    "n_tokens": words.counts + 1,
                    "symbols": [
                        seq.tobytes()
                        for seq in np.split(
                            stream, sizes_to_offsets(words.counts + 1)[1:-1]
                        )
                    ],
                    "n_known": segment_sums(log_counts > 0, words.bounds, np.int64)
                    + int(end_log_count > 0),
                    "log_counts": segment_sums(log_counts, words.bounds, np.float64)
                    + end_log_count,
                    "rare_words": to_list_array(
                        distinct.take(indices[rare]),
                        np.searchsorted(rare, words.bounds),
                    ),
                }
                yield pa.record_batch(
                    {name: batch[name] for name in batch.schema.names if name != "text"}
                    | new_columns
                )

        schema = "n_tokens long, symbols binary, n_known long, log_counts double, rare_words array<binary>"
        return documents.mapInArrow(
            encode_batches, f"{documents.drop('text').schema.toDDL()}, {schema}"
        )


def _count_words(documents: DataFrame, shared_symbols: np.ndarray) -> DataFrame:
    def count_batch_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = Words.of(batch["text"], WHITESPACE_LOWER_TABLE)
            distinct, indices = _dictionary_encode(words)
            held_out = np.repeat(
                batch["held_out"].to_numpy(zero_copy_only=False), words.counts
            )
            n_all, n_held_out = (
                np.bincount(idx, minlength=len(distinct))
                for idx in (indices, indices[held_out])
            )
            symbols = shared_symbols[_pack_first_last_bytes(distinct)]
            yield pa.record_batch(
                {
                    "word": distinct,
                    "symbol": symbols,
                    "n_train": n_all - n_held_out,
                    "n_all": n_all,
                }
            )

    texts = documents.select("text", "held_out")
    batch_counts = texts.mapInArrow(
        count_batch_words, "word binary, symbol int, n_train long, n_all long"
    )
    return batch_counts.groupBy("word", "symbol").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def _dictionary_encode(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and the dictionary index of each input word."""
    encoded = words.spelled().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _build_shared_symbol_table(start: int, end: int) -> np.ndarray:
    """Build a lookup table that hashes each ``_pack_first_last_bytes`` value to a symbol in ``[start, end)``."""
    return (
        start + mix64(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(end - start)
    ).astype(np.int32)


def _pack_first_last_bytes(words: pa.Array) -> np.ndarray:
    """Pack the first and last byte of each word into one integer."""
    offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    return data[offsets[:-1]].astype(np.int32) << 8 | data[offsets[1:] - 1]
