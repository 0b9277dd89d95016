"""Bin packing within a partition: best-fit decreasing, and a lower bound that can prove its result optimal."""

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def best_fit(sizes: list[int], capacity: int) -> np.ndarray:
    """Assign each item, in order, to the fullest bin it fits in.

    Returns each item's bin id, which is the index of the first item in that bin.
    """
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask, assignments = 0, []
    for item_idx, size in enumerate(sizes):
        free_space, bin_id = capacity, item_idx
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
        assignments.append(bin_id)
    return np.array(assignments, np.int64)


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual-feasible functions (Fekete and Schepers, 2001).

    A dual-feasible function transforms sizes so that any items that fit in one bin still fit, so the transformed total
    gives a bound. One family drops items below a threshold and assigns a full bin to items that leave less than the
    threshold free. The other rounds sizes down to one of k steps. Every threshold is tried, both alone and followed by
    each rounding.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size_range = np.arange(capacity + 1)
    roundings = [(size_range, capacity)]
    for k in _ROUNDING_STEPS:
        quotient, remainder = np.divmod(size_range * (k + 1), capacity)
        roundings.append(
            (
                np.where(remainder == 0, k * size_range, quotient * capacity),
                k * capacity,
            )
        )

    thresholds = np.arange((capacity + 1) // 2 + 1)
    num_large_items = len(sizes) - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for rounded_sizes, bin_size in roundings:
        prefix_sums = np.append(0, np.cumsum(counts * rounded_sizes))
        medium_total = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        best_bound = max(
            best_bound, (num_large_items - (-medium_total // bin_size)).max()
        )
    return int(best_bound)
