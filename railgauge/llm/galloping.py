"""Vectorised intersection of many pairs of sorted lists using galloping search (Bentley and Yao 1976)."""

import numpy as np

from railgauge.llm.arrays import concat_ranges

# Lists are split into segments of this size and searched in lockstep, so one long list is as fast as many short ones.
SEARCH_STRIDE = 64


def galloping_search(
    values: np.ndarray, targets: np.ndarray, start: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """For each target, find the first index from ``start`` with a value >= it. Requires ``values[last] >= targets``.

    The step doubles until it reaches or passes the target, then a binary search covers the last step.
    """
    low, high, step = start.copy(), start.copy(), 1
    active = galloping = np.flatnonzero(values[high] < targets)
    while len(galloping):
        low[galloping] = high[galloping] + 1
        high[galloping] = np.minimum(high[galloping] + step, last[galloping])
        galloping = galloping[values[high[galloping]] < targets[galloping]]
        step = 2 * step
    while len(active := active[low[active] < high[active]]):
        mid = (low[active] + high[active]) // 2
        is_less = values[mid] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
    return high


def mutual_lower_bounds(
    a: np.ndarray,
    a_offsets: np.ndarray,
    b: np.ndarray,
    b_offsets: np.ndarray,
    stride: int = SEARCH_STRIDE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower bound in ``b`` of each value of ``a``, and vice versa.

    The offsets split both arrays into pairs of strictly ascending lists that end with the same value. Only the values
    of the shorter list in a pair are searched for, each starting from the previous result. The differences between
    their ranks then give the number of values in the longer list that have each of them as their lower bound.
    """
    values = np.concatenate((a, b))
    ranks = np.empty(len(a) + len(b), np.int64)
    a_bounds, b_bounds = (
        np.stack((offsets[:-1], offsets[1:]))
        for offsets in (a_offsets, b_offsets + len(a))
    )
    a_is_shorter = np.diff(a_offsets) <= np.diff(b_offsets)
    (short_start, short_end), (long_start, long_end) = np.where(
        a_is_shorter, a_bounds, b_bounds
    ), np.where(a_is_shorter, b_bounds, a_bounds)

    n_segments = -((short_start - short_end) // stride)
    pair_idx = np.repeat(np.arange(len(short_start)), n_segments)
    cursor = short_start[pair_idx] + stride * concat_ranges(
        np.zeros_like(short_start), n_segments
    )
    start = long_start[pair_idx]
    segment_end = np.minimum(cursor + stride, short_end[pair_idx])
    last = long_end[pair_idx] - 1
    while len(cursor):
        ranks[cursor] = lower_bounds = galloping_search(
            values, values[cursor], start, last
        )
        cursor, start = cursor + 1, lower_bounds + (
            values[lower_bounds] == values[cursor]
        )
        if not (is_active := cursor < segment_end).all():
            cursor = cursor[is_active]
            start = start[is_active]
            segment_end = segment_end[is_active]
            last = last[is_active]

    short_idx = concat_ranges(short_start, short_end - short_start)
    # Compute the upper bound of each value of a shorter list, as an index into the concatenated longer lists.
    index_shift = long_end - np.cumsum(long_end - long_start)
    upper_bounds = (
        ranks[short_idx]
        + (values[ranks[short_idx]] == values[short_idx])
        - np.repeat(index_shift, short_end - short_start)
    )
    ranks[concat_ranges(long_start, long_end - long_start)] = np.repeat(
        short_idx, np.diff(upper_bounds, prepend=0)
    )
    return ranks[: len(a)] - len(a), ranks[len(a) :]
