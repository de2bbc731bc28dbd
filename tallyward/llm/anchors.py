"""Anchor selection by winnowing (Schleimer et al., 2003): a window's anchor is the minimum hash of its substrings.

Identical windows have the same anchor, and adjacent windows usually share one. Partitioning whole runs of windows
by anchor therefore co-locates all duplicates. A hash collision only puts different windows in the same partition.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tallyward.llm.arrays import concat_ranges, find_run_starts
from tallyward.llm.bucket_pointers import GRAM_BYTES, encode_grams

# 2 ** 64 divided by the golden ratio. Any odd number with well-distributed bits would work.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows hashed per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 15_000


class WindowRuns(NamedTuple):
    """Runs of consecutive windows within a text, each with a start offset, window count and partitioning hash."""

    starts: np.ndarray
    counts: np.ndarray
    routes: np.ndarray

    def take(self, indexer: np.ndarray) -> WindowRuns:
        return WindowRuns(*(column[indexer] for column in self))


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> WindowRuns:
    """Group all windows of ``window_size`` bytes within each text into maximal runs that share an anchor."""
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        block_anchors = _compute_anchors(
            data[block_start : block_start + _BLOCK_SIZE + window_size - 1], window_size
        )
        starts = find_run_starts(block_anchors)
        change_points.append(block_start + starts)
        anchors.append(block_anchors[starts])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    last_window_starts = offsets[1:] - window_size
    boundaries = np.sort(
        np.concatenate(
            [
                change_points[find_run_starts(anchors)],
                offsets,
                np.maximum(last_window_starts + 1, offsets[:-1]),
            ]
        )
    )
    boundaries = boundaries[find_run_starts(boundaries)]
    is_within_text = (
        boundaries[:-1]
        <= last_window_starts[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][is_within_text]
    counts = np.diff(boundaries)[is_within_text]
    return WindowRuns(
        starts,
        counts,
        _mix_hash_bits(anchors[np.searchsorted(change_points, starts, "right") - 1]),
    )


def split_into_single_windows(
    data: np.ndarray, runs: WindowRuns, window_size: int
) -> WindowRuns:
    """Split ``runs`` into single windows, each partitioned by a hash of its full content."""
    starts = concat_ranges(runs.starts, runs.counts)
    if not len(starts):
        return runs
    grams = encode_grams(data)
    partition_hashes = _mix_hash_bits(
        _combine_hashes(
            _mix_hash_bits(grams[starts + offset])
            for offset in gram_offsets(window_size)
        )
    )
    return WindowRuns(starts, np.ones_like(starts), partition_hashes)


def gram_offsets(length: int) -> list[int]:
    """Return the start offsets of the n-grams needed to cover ``length`` bytes."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    # Half-window substrings rarely match by chance and still produce runs about a quarter of a window long.
    substring_size = max(window_size // 2 // GRAM_BYTES, 1) * GRAM_BYTES
    gram_hashes = _mix_hash_bits(encode_grams(data))
    num_substrings = len(data) - substring_size + 1
    min_hashes = _combine_hashes(
        gram_hashes[offset : offset + num_substrings]
        for offset in gram_offsets(substring_size)
    )
    span = 1
    target_span = window_size - substring_size + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def _combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    combined = np.uint64(0)
    for part in parts:
        combined = (combined + part) * _HASH_MULTIPLIER
    return combined
