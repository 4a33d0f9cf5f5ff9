"""Suffix array construction by bucket-pointer refinement, for blocks of text processed within one task.

See Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2005).
"""

import numpy as np

from carestrata.llm.arrays import sliding_uint64, find_run_offsets

GRAM_BYTES = 5

# Bits per field of a packed sort key: the suffix's bucket, the bucket at a later offset, and the suffix position.
_BITS = 21
_SUFFIXES_PER_SORT = 1 << 13


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order.

    Suffixes are first bucketed by their leading q-gram, and each gets a pointer to its bucket's last slot. The
    suffixes in a bucket share a prefix up to some offset, so the bucket is refined by sorting it on the pointers
    of the suffixes that start at that offset. Pointers are updated immediately, which lets later buckets reuse
    the refinement. Remaining ties are refined in the same way at twice the offset.
    """
    size = len(data)
    if size + GRAM_BYTES >= 1 << _BITS:
        raise ValueError(f"A block of {size} bytes is too large to sort")
    order = np.empty(size, np.int64)
    # Positions past the end get the lowest pointers, so a suffix sorts before any longer one that starts with it.
    pointers = np.empty(size + GRAM_BYTES, np.int64)
    pointers[size:] = np.arange(GRAM_BYTES)[::-1]

    def refine_buckets(
        slots: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sort the suffixes in ``slots`` by key, update their pointers and return the slots that are still tied."""
        keys = np.sort(keys << _BITS | suffixes)
        suffixes = order[slots] = keys & (2**_BITS - 1)
        bucket_offsets = find_run_offsets(keys >> _BITS)
        bucket_sizes = np.diff(bucket_offsets)
        pointers[suffixes] = np.repeat(
            slots[bucket_offsets[1:] - 1] + GRAM_BYTES, bucket_sizes
        )
        return slots[np.repeat(bucket_sizes > 1, bucket_sizes)]

    grams = (sliding_uint64(data)[:size] >> (64 - 8 * GRAM_BYTES)).astype(np.int64)
    tied = refine_buckets(np.arange(size), np.arange(size), grams)
    offset = GRAM_BYTES
    while len(tied):
        suffixes = order[tied]
        buckets = pointers[suffixes]
        still_tied, start = [], 0
        while start < len(tied):
            stop = np.searchsorted(
                buckets, buckets[start : start + _SUFFIXES_PER_SORT][-1], "right"
            )
            keys = (
                buckets[start:stop] << _BITS | pointers[suffixes[start:stop] + offset]
            )
            still_tied.append(
                refine_buckets(tied[start:stop], suffixes[start:stop], keys)
            )
            start = stop
        tied = np.concatenate(still_tied)
        offset = 2 * offset
    return order


def find_repeated_starts(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``is_start`` positions whose ``length``-byte substring also starts at another of them.

    Equal substrings are adjacent in the suffix array, so only adjacent entries are compared.
    """
    order = build_suffix_array(data)
    order = order[is_start[order]]
    substrings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    prefilter_keys = (
        sliding_uint64(data)[order + length - 8] if length >= 8 else data[order]
    )
    candidate_ranks = np.flatnonzero(prefilter_keys[1:] == prefilter_keys[:-1])
    is_repeated = np.zeros(len(data), bool)
    for ranks in np.array_split(
        candidate_ranks, 1 + len(candidate_ranks) * length // (1 << 20)
    ):
        matching_ranks = ranks[substrings[order[ranks]] == substrings[order[ranks + 1]]]
        is_repeated[order[matching_ranks]] = is_repeated[order[matching_ranks + 1]] = (
            True
        )
    return is_repeated
