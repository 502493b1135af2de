"""Score documents with a GRU language model trained on the corpus itself.

A token's probability has three factors: its class and its symbol within that class, both predicted from the hidden
state, and its relative frequency within that symbol, taken from the exact counts in ``vocabulary``.

All training documents are used. They are partitioned into shards of bounded size, each task trains a replica of the
network on one shard, and Spark averages the replicas' weights. The first round (wave) trains on one shard. Each later
wave starts from the previous average and uses eight times as many shards, so the number of waves is logarithmic in
the corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, posexplode, xxhash64

from wearwatch.llm.arrays import (
    sizes_to_offsets,
    iter_sorted_groups,
    make_text_udf,
    segment_sums,
)
from wearwatch.llm.gru import Architecture, Network
from wearwatch.llm.vocabulary import Vocabulary
from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_WAVE_GROWTH = 8
_TASKS_PER_CORE = 16
_SCORED_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training settings: network architecture, average tokens per shard, number of epochs and random seed."""

    architecture: Architecture = Architecture()
    shard_tokens: int = 2_000_000
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 4 <= self.architecture.symbols < 1 << 16 or self.shard_tokens < 1:
            raise ValueError(
                "A language model needs 4 to 65,535 symbols and shard_tokens >= 1"
            )


def score_with_language_model(
    documents: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score the full text of every document.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities: ``base_score`` from a unigram model with add-one smoothing, and the network's ``score``.

    A null or empty text contains only the end token. Every row is counted and scored, even with a null or duplicate
    id. With no training rows, the base score is 0 and the network is untrained. Other columns are ignored, and
    empty input returns an empty result. Sharding depends on the input's physical layout, so ``score`` may differ
    slightly between two layouts of the same rows.
    """
    texts = documents.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    vocabulary = Vocabulary.count(texts, settings.architecture.symbols)
    encoded, token_stats = vocabulary.encode(texts)
    network = _train_network(encoded.filter("NOT held_out"), vocabulary, settings)
    log_total = math.log10(vocabulary.train_tokens + vocabulary.distinct_tokens + 1)
    return (
        _with_network_score(encoded, network, vocabulary.masses)
        .join(token_stats, "row")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
            (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
            (col("log_counts") + col("network_score")).alias("score"),
        )
    )


def _train_network(
    encoded: DataFrame, vocabulary: Vocabulary, settings: LanguageModelSettings
) -> Network:
    network = Network.initial(settings.architecture, vocabulary.masses, settings.seed)
    num_shards = math.ceil(vocabulary.train_tokens / settings.shard_tokens)
    wave_size = 1
    for epoch in range(settings.epochs):
        row_hash = xxhash64("row", lit(settings.seed), lit(epoch))
        offset = 0
        while offset < num_shards:
            size = min(wave_size, num_shards - offset)
            sharded = encoded.select(
                (pmod(row_hash, lit(num_shards)) - offset).alias("shard"),
                row_hash.alias("turn"),
                "symbols",
            )
            network = _train_wave(
                sharded.filter(col("shard").between(0, size - 1)), size, network
            )
            offset = offset + size
            wave_size = wave_size * _WAVE_GROWTH
    return network


def _train_wave(df: DataFrame, num_shards: int, network: Network) -> Network:
    """Train network replicas on the shards and average them, weighted by the number of tokens each trained on.

    If there are more shards than the task limit, a replica trains on several shards sequentially.
    """
    architecture = network.architecture
    initial_weights = network.flat

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = Network(architecture, initial_weights.copy())
        num_tokens = 0
        for shard in iter_sorted_groups(batches, ["shard"]):
            stream, _ = _stream(shard["symbols"])
            replica.train(stream)
            num_tokens += len(stream)
        if num_tokens:
            yield pa.record_batch(
                {
                    "tokens": [num_tokens],
                    "weights": pa.array([replica.flat], pa.list_(pa.float32())),
                }
            )

    num_tasks = min(
        num_shards, _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = df.repartitionById(
        num_tasks, col("shard").cast("int")
    ).sortWithinPartitions("shard", "turn")
    replicas = partitioned.mapInArrow(
        train_partition, "tokens long, weights array<float>"
    )
    weights = replicas.select("tokens", posexplode("weights").alias("place", "weight"))
    means = (
        weights.groupBy("place")
        .agg(expr("sum(CAST(weight AS DOUBLE) * tokens) / sum(tokens)"))
        .toArrow()
    )
    averaged_weights = initial_weights.copy()
    averaged_weights[means[0].to_numpy()] = means[1].to_numpy()
    return Network(architecture, averaged_weights)


def _with_network_score(
    encoded: DataFrame, network: Network, masses: np.ndarray
) -> DataFrame:
    """Replace ``symbols`` with ``network_score``, the sum of log10(probability / mass) over a document's symbols."""
    architecture = network.architecture
    weights = network.flat
    log_masses = np.log10(masses)

    def score_batch(symbols: pa.Array) -> pa.Array:
        stream, offsets = _stream(symbols)
        log_likelihoods = Network(architecture, weights).log_likelihoods(
            stream, offsets
        ) / math.log(10)
        return pa.array(
            log_likelihoods - segment_sums(log_masses.take(stream), offsets, np.float64)
        )

    return encoded.withColumn(
        "network_score", make_text_udf(score_batch, "double", _SCORED_BYTES)("symbols")
    ).drop("symbols")


def _stream(symbols: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate encoded documents into one symbol stream and return it with the document offsets."""
    encoded = symbols.to_pylist()
    return np.frombuffer(b"".join(encoded), "<u2"), sizes_to_offsets(
        [len(document) // 2 for document in encoded]
    )
