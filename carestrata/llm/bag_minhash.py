"""Weighted MinHash signatures whose components collide with probability equal to the weighted Jaccard similarity.

Implements BagMinHash (Ertl, 2018). Weights are discrete levels 1, 2, 3 and so on. Every element has a Poisson process
of rate 1 per level, seeded only by the element, and each point is assigned to a random component. Each signature
component is the earliest point among the levels covered by the set's weights. That point is equally likely to come from
any unit of weight, which makes the estimate unbiased.

To avoid iterating over levels, a range of levels is treated as one process whose rate is its width. The range is split
in half only if its first point precedes the time horizon: one half inherits the point, and the other starts a new
process from that time.
"""

import math

import numpy as np

from carestrata.llm.arrays import (
    list_sums,
    splitmix64,
    get_parent_indices,
    concat_ranges,
)


def bag_minhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a ``num_hashes``-long signature for each list of 64-bit ``elements`` with positive integer ``weights``.

    The processes are simulated up to a time horizon by which all components are likely to have a point. Later points
    can't be the minimum, so the signature is exact. Sets with an unfilled component are retried with a longer horizon.
    All components of an empty set's signature are infinite.
    """
    parent_indices = get_parent_indices(offsets)
    total_weights = list_sums(weights, offsets)
    signatures = np.full((len(total_weights), num_hashes), np.inf)
    horizons = num_hashes * (math.log(num_hashes) + 2) / np.maximum(total_weights, 1)
    is_pending = total_weights > 0
    while is_pending.any():
        active = np.flatnonzero(is_pending[parent_indices])
        idx, state, time = _sample_first_points(
            elements[active], weights[active], horizons[parent_indices[active]]
        )
        set_idx = parent_indices[active[idx]]
        while len(set_idx):
            state = splitmix64(state)
            np.minimum.at(
                signatures.ravel(),
                set_idx * num_hashes + (state % num_hashes).view(np.int64),
                time,
            )
            time += _sample_exponential(state)
            in_horizon = np.flatnonzero(time < horizons[set_idx])
            set_idx = set_idx[in_horizon]
            state = state[in_horizon]
            time = time[in_horizon]
        is_pending &= np.isinf(signatures).any(axis=1)
        horizons *= 1.5
    return signatures


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    """Sample an exponential variate of rate 1 from the upper bits of an RNG state."""
    return -np.log(((state >> 11).view(np.int64) + 0.5) * 2.0**-53)


def _init_poisson_process(
    elements: np.ndarray, low: np.ndarray, width: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the RNG state and first waiting time of the Poisson process over levels ``(low, low + width]``."""
    state = splitmix64(splitmix64(elements) + (2 * low + width).view(np.uint64))
    return state, _sample_exponential(state) / width


def _sample_first_points(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, RNG state and first point of each covered level with a point before the horizon."""
    # The root ranges are (0, 1], (1, 2], (2, 4] and so on, until the element's weight is covered.
    num_roots = 1 + np.frexp(weights - 1)[1]
    idx = np.repeat(np.arange(len(elements)), num_roots)
    low = 1 << concat_ranges(0, num_roots) >> 1
    width = np.maximum(low, 1)
    state, time = _init_poisson_process(elements[idx], low, width)
    first_points = []
    while len(idx):
        is_active = (time < horizons[idx]) & (low < weights[idx])
        leaf = np.flatnonzero(is_active & (width == 1))
        branch = np.flatnonzero(is_active & (width > 1))
        first_points.append((idx[leaf], state[leaf], time[leaf]))
        idx = idx[branch]
        low = low[branch]
        width = width[branch] // 2
        state = splitmix64(state[branch])
        time = time[branch]
        point_in_upper = (state & 1).view(np.int64)
        child_low = low + width * point_in_upper
        sibling_low = low + width * (1 - point_in_upper)
        sibling_state, wait_time = _init_poisson_process(
            elements[idx], sibling_low, width
        )
        halves = zip(
            (idx, child_low, width, state, time),
            (idx, sibling_low, width, sibling_state, time + wait_time),
        )
        idx, low, width, state, time = map(np.concatenate, halves)
    return tuple(map(np.concatenate, zip(*first_points)))
