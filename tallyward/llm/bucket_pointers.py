"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are bucketed by their first ``GRAM_BYTES`` bytes, and each has a pointer to the end of its bucket. A bucket
with a common prefix of ``offset`` bytes is refined by sorting on the pointers of the suffixes that start ``offset``
bytes later. Pointers are updated immediately, so subsequent buckets benefit from all earlier refinements.
"""

from __future__ import annotations

import numpy as np

from tallyward.llm.arrays import find_run_starts

GRAM_BYTES = 8
# Approximate number of suffixes per batch. Adjacent buckets are refined together.
_SLAB = 1 << 15


def encode_grams(text: np.ndarray) -> np.ndarray:
    """Encode the ``GRAM_BYTES`` bytes at each position as an order-preserving integer, zero-padding past the end."""
    return np.ndarray(
        len(text), ">u8", np.pad(text, (0, GRAM_BYTES)), strides=1
    ).astype(np.uint64)


def sort_suffixes(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build the suffix array of a byte array. Suffixes sharing their first ``depth`` bytes may be in any order."""
    grams = encode_grams(text)
    suffix_array = np.argsort(grams)
    pointers = np.empty(len(text), np.int64)
    unsorted = _update_bucket_pointers(
        suffix_array, np.arange(len(text)), grams[suffix_array], pointers
    )
    while len(unsorted):
        batch_end = pointers[suffix_array[unsorted[min(_SLAB, len(unsorted)) - 1]]]
        places, unsorted = np.split(
            unsorted, [np.searchsorted(unsorted, batch_end, "right")]
        )
        offset = GRAM_BYTES
        # Refine one step past the depth to separate suffixes that end before it from those that continue with zeros.
        while len(places) and (depth is None or offset < depth + GRAM_BYTES):
            places = _refine_buckets(suffix_array, places, offset, pointers)
            offset += GRAM_BYTES
    return suffix_array


def _refine_buckets(
    suffix_array: np.ndarray, places: np.ndarray, offset: int, pointers: np.ndarray
) -> np.ndarray:
    """Sort the buckets at the suffix array indices in ``places`` and return the indices that are still tied."""
    size = len(suffix_array)
    suffixes = suffix_array[places]
    shifted = suffixes + offset
    # Suffixes with no bytes left at this offset sort before all others, shortest first.
    shifted_pointers = np.where(
        shifted < size,
        pointers.take(shifted, mode="clip") + GRAM_BYTES,
        size - shifted + GRAM_BYTES - 1,
    )
    keys = pointers[suffixes] * (size + GRAM_BYTES) + shifted_pointers
    sort_order = np.argsort(keys)
    suffix_array[places] = suffixes = suffixes[sort_order]
    return _update_bucket_pointers(suffixes, places, keys[sort_order], pointers)


def _update_bucket_pointers(
    suffixes: np.ndarray, places: np.ndarray, keys: np.ndarray, pointers: np.ndarray
) -> np.ndarray:
    """Create a bucket per run of equal sorted ``keys`` and return the suffix array indices that are still tied."""
    starts = find_run_starts(keys)
    sizes = np.diff(starts, append=len(keys))
    pointers[suffixes] = np.repeat(places[starts + sizes - 1], sizes)
    return places[np.repeat(sizes > 1, sizes)]
