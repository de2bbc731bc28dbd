"""Ragged data inside a task: one flat numpy array and the *bounds* between its items, as Arrow lays it out."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, end to end."""
    bounds = sizes_to_offsets(sizes)
    places = np.repeat(starts - bounds[:-1], sizes)
    places += np.arange(bounds[-1])
    return places


def split_into_chunks(sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut items of these sizes every ``step`` places: each part's item, and its offset there."""
    parts = -(-sizes // step)
    return (
        np.repeat(np.arange(len(sizes)), parts),
        concat_ranges(np.zeros_like(parts), parts) * step,
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts or binaries, and their bounds."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each bound and the next, as one binary each."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices that hold about ``size`` bytes of a non-null text column."""
    starts = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
    for start, stop in pairwise([*find_run_starts(starts // size), batch.num_rows]):
        yield batch.slice(start, stop - start)
