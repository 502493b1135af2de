"""Detect benchmark contamination in documents using winnowing fingerprints.

In each sliding window of words, the k-gram with the minimum hash is selected as a fingerprint. Identical windows
select the same k-gram, so every shared window is guaranteed to share a fingerprint. Documents and benchmark items
are joined on fingerprint, and each match is expanded to its surrounding windows. These are compared by exact word
match, so fingerprint collisions cannot cause false positives, and a phrase that is common on both sides does not
produce a cross product of the documents and items that contain it.

Documents are scanned once and their full text is never shuffled. A fixed-size bitmap filters out nearly all
fingerprints that are absent from the benchmark before any shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    md5,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    zip_with,
)

from wearwatch.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    segment_positions,
    slice_text_batches,
)
from wearwatch.llm.rows import document_key, join_lookup, let, pack_rows, exclude_keys
from wearwatch.llm.words import ALPHANUMERIC_LOWER_TABLE, Words, hash_ngrams
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BITMAP_BITS = 1 << 27
_ANCHORS_TYPE = (
    "array<struct<fingerprint:long,window:int,first:long,context:array<binary>>>"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """For each row of ``documents``, find the spans that match ``window`` consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than ``window``
    is treated as a single window. The result has ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the sorted
    matching ``item_ids``, and ``spans``: disjoint word ranges from ``start`` (inclusive) to ``end`` (exclusive).

    Null and empty texts have no words in either input. Duplicate documents produce identical rows, and documents
    with a null ID are still checked. Items with the same ``item_id``, including null, count as one item. Other
    columns are ignored, and an empty benchmark produces no matches.
    """
    scanned, candidates, item_windows = _find_candidate_windows(
        documents, benchmark, window, gram
    )
    matches, item_lists = _spans_and_items(candidates, item_windows)
    anchored = join_lookup(
        join_lookup(scanned.filter("anchored"), matches, "key", "left"),
        item_lists,
        "listing",
        "left",
    )
    results = anchored.unionByName(
        scanned.filter("NOT anchored"), allowMissingColumns=True
    )
    spans = coalesce("spans", array())
    return results.select(
        "doc_id",
        "n_words",
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_hit"),
        (F.size(spans) > 0).alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns.

    Item IDs are not collected, so the cost of matching a passage is independent of how many items contain it.
    """
    _, candidates, item_windows = _find_candidate_windows(
        documents, benchmark, window, gram
    )
    matches = join_lookup(
        candidates,
        materialize(item_windows.select("words").distinct()),
        "words",
        "left_semi",
    )
    return exclude_keys(pack_rows(documents, document_key("text")), matches).select(
        "row.*"
    )


def _find_candidate_windows(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document metadata, document windows around shared fingerprints, and benchmark item windows."""
    if not 1 <= gram <= window:
        raise ValueError("Winnowing needs 1 <= gram <= window")
    items = _with_anchors(
        benchmark.select("item_id", "text").distinct(), range(1, window + 1), gram
    )
    item_anchors = materialize(items.select("item_id", inline("anchors")))
    fingerprints = materialize(item_anchors.select("fingerprint").distinct())
    window_sizes = [
        size for (size,) in item_anchors.select("window").distinct().collect()
    ]

    texts = documents.select(document_key("text").alias("key"), "doc_id", "text")
    scanned = _with_anchors(
        texts, window_sizes or [window], gram, _broadcast_bitmap(fingerprints)
    )
    scanned = materialize(scanned.withColumn("anchored", F.size("anchors") > 0))
    matches = join_lookup(
        scanned.select("key", inline("anchors")),
        fingerprints,
        "fingerprint",
        "left_semi",
    )
    candidates = _expand_anchor_windows(matches).select("key", "span", "words")
    return (
        scanned.drop("anchors"),
        candidates,
        _expand_anchor_windows(item_anchors).select("item_id", "words"),
    )


def _spans_and_items(
    candidates: DataFrame, item_windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``spans`` and a ``listing`` digest per contaminated ``key``, and a lookup from digest to ``item_ids``.

    Windows are joined on their exact words. Item lists are represented by digests in the joins, so the list for a
    passage shared by many items and documents is built once rather than once per window per document.
    """
    window_items = item_windows.groupBy("words").agg(
        sort_array(collect_set(struct("item_id"))).alias("items")
    )
    window_items = materialize(
        window_items.withColumn("holders", md5(to_json("items")))
    )
    matched_windows = join_lookup(candidates, window_items.drop("items"), "words")
    matches = matched_windows.groupBy("key").agg(
        sort_array(collect_set("holders")).alias("parts"),
        _merge_spans(collect_set("span")).alias("spans"),
    )
    matches = materialize(matches.withColumn("listing", md5(to_json("parts"))))

    digests = matches.select("listing", explode("parts").alias("holders")).distinct()
    item_lists = join_lookup(
        digests, materialize(window_items.drop("words").distinct()), "holders"
    )
    item_ids = sort_array(array_distinct(flatten(collect_list("items.item_id")))).alias(
        "item_ids"
    )
    return matches.drop("parts"), materialize(
        item_lists.groupBy("listing").agg(item_ids)
    )


def _expand_anchor_windows(anchors: DataFrame) -> DataFrame:
    """Explode each anchor into one row per window containing its k-gram, adding ``span`` and ``words``."""
    exploded = anchors.withColumn(
        "shift", explode(expr("sequence(0, size(context) - window)"))
    )
    span = expr("named_struct('start', first + shift, 'end', first + shift + window)")
    words = expr(
        "array_join(CAST(slice(context, shift + 1, window) AS ARRAY<STRING>), ' ')"
    )
    return exploded.withColumns({"span": span, "words": words})


def _broadcast_bitmap(fingerprints: DataFrame) -> Broadcast:
    """Broadcast a bitmap indexed by the fingerprints' low bits. Its size does not depend on the benchmark."""
    slots = fingerprints.select(
        col("fingerprint").bitwiseAND(_BITMAP_BITS - 1).cast("int").alias("slot")
    )
    blocks = (
        slots.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, slot % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(bitmap)


def _with_anchors(
    df: DataFrame,
    window_sizes: Sequence[int],
    gram: int,
    bitmap: Broadcast | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``anchors``: fingerprints with their position and surrounding words.

    Documents are passed with the benchmark's ``bitmap`` and are fingerprinted at every window size. Benchmark items
    are passed without it and are fingerprinted only at the largest window size that fits.
    """

    def winnow_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC_LOWER_TABLE)
            hashes = words.hashes()
            text_indices = np.repeat(np.arange(len(batch)), words.counts)
            anchor_positions, anchors = [], []
            for window in window_sizes:
                gram_size = min(gram, window)
                positions, fingerprints = select_fingerprints(
                    hashes, text_indices, window, gram_size
                )
                if bitmap is None:
                    mask = (
                        np.minimum(words.counts, max(window_sizes))[
                            text_indices[positions]
                        ]
                        == window
                    )
                else:
                    slots = fingerprints & (_BITMAP_BITS - 1)
                    mask = (bitmap.value[slots >> 6] >> (slots & 63)) & 1 == 1
                positions = positions[mask]
                anchor_positions.append(positions)
                anchors.append(
                    _build_anchors(
                        words,
                        text_indices[positions],
                        positions,
                        fingerprints[mask],
                        window,
                        gram_size,
                    )
                )
            row_indices = text_indices[np.concatenate(anchor_positions)]
            sorted_anchors = pa.concat_arrays(anchors).take(
                np.argsort(row_indices, kind="stable")
            )
            anchor_lists = to_list_array(
                sorted_anchors,
                sizes_to_offsets(np.bincount(row_indices, minlength=len(batch))),
            )
            output_batch = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield output_batch.append_column("anchors", anchor_lists)

    return df.mapInArrow(
        winnow_batches,
        f"{df.drop('text').schema.toDDL()}, n_words long, anchors {_ANCHORS_TYPE}",
    )


def select_fingerprints(
    hashes: np.ndarray, text_indices: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum-hash k-gram (rightmost on ties) in each window within a text."""
    gram_hashes = hash_ngrams(hashes, gram).view(np.int64)
    n_windows = max(len(hashes) - window + 1, 0)
    min_hashes = gram_hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, window - gram + 1):
        shifted_hashes = gram_hashes[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (shifted_hashes <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, shifted_hashes)
    starts = np.flatnonzero(text_indices[:n_windows] == text_indices[window - 1 :])
    selected = np.zeros(len(gram_hashes), bool)
    selected[starts + min_offsets[starts]] = True
    positions = np.flatnonzero(selected)
    return positions, gram_hashes[positions]


def _build_anchors(
    words: Words,
    text: np.ndarray,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    window: int,
    gram: int,
) -> pa.Array:
    """Pair each fingerprint with its ``context``: the words, starting at ``first``, that can share a window with it."""
    starts = np.maximum(positions + gram - window, words.bounds[text])
    sizes = np.minimum(positions + window, words.bounds[text + 1]) - starts
    fields = {
        "fingerprint": pa.array(fingerprints),
        "window": pa.array(np.full(len(positions), window, np.int32)),
        "first": pa.array(starts - words.bounds[text]),
        "context": to_list_array(
            words.spelled(np.repeat(starts, sizes) + segment_positions(sizes)),
            sizes_to_offsets(sizes),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by finding consecutive runs in the word positions they cover."""

    def positions_to_spans(covered: Column) -> Column:
        run_starts = F.filter(
            covered, lambda pos, i: ~get(covered, i - 1).eqNullSafe(pos - 1)
        )
        run_ends = F.filter(
            covered, lambda pos, i: ~get(covered, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
        )

    positions = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    return let(sort_array(array_distinct(positions)), positions_to_spans)
