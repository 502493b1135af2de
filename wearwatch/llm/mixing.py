"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

A source's sampling rate, its target divided by its size, is the expected number of copies of each of its documents.
The integer part is assigned directly. For the fractional part, each pivotal step randomly transfers mass (expected
words) between two documents until one's probability of an extra copy is 0 or 1. The other carries the residual into
the next step. Steps preserve the total mass and each document's expectation, so only one residual per source is left
to round.

The steps run as a tree reduction. Each node aggregates about ``fan_in`` candidates and passes one residual to its
parent, so a source of any size is distributed across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from wearwatch.functions.frames import null_safe_join
from wearwatch.functions.series import nulls_last, add_row_numbers
from wearwatch.llm.rows import document_key, join_lookup, deduplicate_by_key, pack_rows
from wearwatch.llm.words import split_words
from wearwatch.runtime.scratch import materialize

_EQUAL_ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus word count, with at most ``max_copies`` of any document."""

    budget: float = 1.5
    max_copies: int = 2
    fan_in: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError("A mix needs budget >= 0, max_copies >= 1 and fan_in >= 2")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(documents.select("source").distinct())
    numbered = add_row_numbers(sources, nulls_last(col("source")), "place")
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit([float(weight) for weight in cycle])[weight_index].alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many copies of each row of ``documents`` to sample, given a table of ``source`` and ``weight``.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (sampled words),
    ``copies`` and ``source``. A source's sampled word count differs from its target by at most half the size of one
    of its documents. The result depends on the rows and the seed, not on row order or partitioning.

    Null is treated as a separate source, and sources without a positive weight are not sampled. A null or empty text
    has size 0 and no copies. Rows with a null or duplicate ID, and identical rows, are each counted and sampled
    individually. Other columns are ignored, and empty input produces an empty plan.
    """
    return _build_keyed_plan(documents, weights, settings).drop("key", "block")


def mix_documents(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Replicate rows according to ``plan_mix``, adding or overwriting a 1-based ``copy`` column."""
    plan = materialize(
        _build_keyed_plan(documents, weights, settings).select("key", "block", "copies")
    )
    deduplicated = deduplicate_by_key(
        pack_rows(documents.drop("copy"), document_key("source", "text")), plan
    )
    sampled = _replicate_per_block(deduplicated, plan).join(
        plan.filter("copies > 0"), ["key", "block"]
    )
    return sampled.select("row.*", explode(sequence(lit(1), "copies")).alias("copy"))


def _replicate_per_block(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row once per ``block`` of its duplicates, so that large groups are written by many tasks."""
    extra_blocks = plan.filter("block > 0")
    if extra_blocks.isEmpty():
        return df.withColumn("block", lit(0))
    last_blocks = materialize(
        extra_blocks.groupBy("key").agg(F.max("block").alias("last_block"))
    )
    blocks = expr("explode(sequence(0, coalesce(last_block, 0))) AS block")
    return join_lookup(df, last_blocks, "key", "left").select("key", "row", blocks)


def _build_keyed_plan(
    documents: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    units = _build_sampling_units(documents)
    with_rates = join_lookup(
        units, _allocate_targets(units, weights, settings), "source_key"
    )
    candidates = with_rates.select(
        "source_key",
        pmod(
            xxhash64("unit", lit(settings.seed)), ceil(col("n_rows") / settings.fan_in)
        ).alias("node"),
        struct("unit", "size", (col("rate") % 1 * col("size")).alias("mass")).alias(
            "entrant"
        ),
    )
    selected = _tree_pivotal_sample(
        candidates.filter("entrant.mass > 0"), settings
    ).withColumn("extra", lit(1))
    copies = expr("CAST(if(size > 0, floor(rate) + coalesce(extra, 0), 0) AS INT)")
    plan = with_rates.join(selected, "unit", "left").withColumn("copies", copies)
    sampled_words = (col("copies") * col("size")).alias("taken")
    block = expr(f"(number - 1) div {_EQUAL_ROWS_PER_BLOCK}").alias("block")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "source",
        "key",
        block,
    )


def _build_sampling_units(documents: DataFrame) -> DataFrame:
    """Compute each row's word count and unique ``unit`` ID. Duplicate rows are counted, then numbered in blocks."""
    size = F.size(split_words(col("text"))).cast("long").alias("size")
    key = document_key("source", "text").alias("key")
    doc_sizes = documents.select(key, "doc_id", "source", size)
    row_counts = materialize(doc_sizes.groupBy(doc_sizes.columns).count())
    block_starts = sequence(lit(1), "count", lit(_EQUAL_ROWS_PER_BLOCK))
    blocks = (
        row_counts.filter("count > 1")
        .withColumn("start", explode(block_starts))
        .repartition("key", "start")
    )
    row_numbers = sequence(
        "start", least("count", col("start") + _EQUAL_ROWS_PER_BLOCK - 1)
    )
    duplicates = blocks.withColumn("number", explode(row_numbers)).drop(
        "count", "start"
    )
    numbered = (
        row_counts.filter("count = 1")
        .withColumnRenamed("count", "number")
        .unionByName(duplicates)
    )
    return numbered.withColumns(
        {
            "unit": concat_ws("#", "key", "number"),
            "source_key": to_json(array("source")),
        }
    )


def _allocate_targets(
    units: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    totals = units.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    max_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weighted = null_safe_join(totals, max_weights, ["source"]).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = materialize(weighted.drop("source"))

    cap = col("source_size") * float(settings.max_copies)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        n_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * settings.budget
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            break
        words_per_weight = remaining_words / remaining_weight
        prev_n_capped = n_capped

    target = least(col("weight") * words_per_weight, cap)
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )


def _tree_pivotal_sample(candidates: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the units selected for an extra copy. Each source's final residual is rounded to the nearest copy."""
    selected_dfs = []
    for level in count():
        draw = pmod(
            xxhash64("entrant.unit", lit(settings.seed), lit(level)), lit(1 << 53)
        ) / (1 << 53)
        entry = struct(
            F.hash("entrant.unit", lit(settings.seed)), "entrant", draw.alias("draw")
        )
        queues = candidates.groupBy("source_key", "node").agg(
            sort_array(collect_list(entry)).alias("queue")
        )
        initial_state = _pivotal_state(
            col("queue")[0]["entrant"], array().cast("array<string>")
        )
        final_state = aggregate(
            F.slice("queue", 2, F.size("queue")), initial_state, _pivotal_step
        )
        nodes = materialize(
            queues.select("source_key", "node", final_state.alias("outcome"))
        )
        selected_dfs.append(nodes.select(explode("outcome.won").alias("unit")))
        if nodes.filter("node > 0").isEmpty():
            selected_dfs.append(
                nodes.select("outcome.holder.*")
                .filter("2 * mass >= size")
                .select("unit")
            )
            return reduce(DataFrame.unionByName, selected_dfs)
        parent = expr(f"node div {settings.fan_in}").alias("node")
        candidates = nodes.select(
            "source_key", parent, col("outcome.holder").alias("entrant")
        )


def _pivotal_step(standing: Column, turn: Column) -> Column:
    """Randomly transfer mass between two units until one is selected or rejected, preserving both expectations."""
    pivot = standing["holder"]
    candidate = turn["entrant"]
    selected = standing["won"]
    total = pivot["mass"] + candidate["mass"]

    def transfer(dst: Column, src: Column) -> Column:
        dst_selected = _pivotal_state(
            src.withField("mass", total - dst["size"]),
            array_append(selected, dst["unit"]),
        )
        src_rejected = _pivotal_state(dst.withField("mass", total), selected)
        return when(total >= dst["size"], dst_selected).otherwise(src_rejected)

    gain = least(pivot["size"] - pivot["mass"], candidate["mass"])
    loss = least(pivot["mass"], candidate["size"] - candidate["mass"])
    return when(
        turn["draw"] * (gain + loss) < loss, transfer(pivot, candidate)
    ).otherwise(transfer(candidate, pivot))


def _pivotal_state(pivot: Column, selected: Column) -> Column:
    return struct(pivot.alias("holder"), selected.alias("won"))
