"""Small NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to run boundaries, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def positions_in_runs(bounds: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes (zero-copy) and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and offsets of an array of non-null lists."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most ``limit``. An oversized row gets its own slice."""
    bounds, start = counts_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted stream so that no group spans two batches. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = run_bounds(*(combined[key].to_numpy() for key in keys))[
                -2
            ]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from pending


def spanning_edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to at most one per node, preserving connected components, to keep task output small."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"source": nodes[non_root], "target": nodes[parent[non_root]]}
    )
