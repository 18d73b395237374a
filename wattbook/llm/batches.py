"""Helpers for converting Spark's Arrow batches and splitting them into bounded chunks for vectorized processing."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattbook.llm.arrays import lengths_to_offsets, run_offsets, slices

MAX_BATCH_BYTES = 1 << 20


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from flat `data` and row lengths in elements of `data`. Inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row lengths of a numeric list array."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `max_bytes` per batch. A larger value gets its own batch."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices(byte_view(batch[column])[1], max_bytes)
        )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `key` into batches of at most `max_rows` without splitting a group.

    A larger group gets its own batch.
    """
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(pending[key].to_numpy())
        start = 0
        for group_slice in slices(offsets, max_rows)[:-1]:
            yield pending[start : offsets[group_slice.stop]]
            start = offsets[group_slice.stop]
        pending = pending[start:]
    if pending:
        yield pending


def map_text(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes=MAX_BATCH_BYTES,
):
    """Apply `func` to a text column as an Arrow UDF, producing one result per text.

    Each call to `func` receives at most `max_bytes` of text, or a single longer text.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[row_slice])
                for row_slice in slices(byte_view(texts)[1], max_bytes)
            )

    return F.arrow_udf(apply_in_chunks, result_type)(F.make_valid_utf8(text))
