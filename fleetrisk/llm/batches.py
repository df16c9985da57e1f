"""Helpers for applying Arrow UDFs to a column in size-limited slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 1 << 21

Worker = Callable[[pa.Array], pa.Array]


def map_slices(
    values: Column,
    factory: Callable[[], Worker],
    result_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply a worker function to slices of a string or array column. ``factory`` creates the worker once per task.

    Each slice totals at most ``slice_size`` bytes or elements. Values are never split; a larger one gets its own slice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = factory()
        for batch in batches:
            yield from map(worker, _iter_slices(batch, slice_size))

    return F.arrow_udf(process_batches, result_type)(values)


def to_valid_utf8(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their start offsets. The final offset is the total length."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the ranges of ``data`` between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _iter_slices(batch: pa.Array, max_size: int) -> Iterator[pa.Array]:
    sizes = (
        pc.list_value_length(batch)
        if pa.types.is_list(batch.type)
        else pc.binary_length(batch)
    )
    offsets = np.concatenate(
        [[0], np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(batch):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield batch.slice(start, end - start)
        start = end
