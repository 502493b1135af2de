"""Executor-side array helpers: size-bounded slices of Arrow batches, ragged arrays and hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its segment: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment of ``values``. ``offsets`` must cover the whole array. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size, so that memory use is bounded by ``target_bytes`` plus the longest text."""
    for batch in batches:
        for row_slice in _slices_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def map_slices(
    kernel: Callable[[pa.Array], pa.Array], texts: pa.Array, target_bytes: int
) -> pa.Array:
    """Apply ``kernel``, which returns one value per text, to slices of about ``target_bytes`` each."""
    return pa.concat_arrays(
        [
            kernel(texts[row_slice])
            for row_slice in _slices_by_bytes(texts, target_bytes)
        ]
    )


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = _SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``kernel``, which returns one value per text, in an Arrow UDF that calls it on size-bounded slices."""

    def apply(texts: pa.Array) -> pa.Array:
        return map_slices(kernel, texts, target_bytes)

    return arrow_udf(apply, return_type)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from batches sorted by integer ``keys``. Callers must bound the group size."""
    buffer: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if buffer and key != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = key
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and segment ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _slices_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )
