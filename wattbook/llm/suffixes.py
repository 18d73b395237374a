"""Suffix arrays and longest-previous-factor arrays for one shard of text."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISONS_PER_BATCH = 4096


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes.

    Return the sort order and the length of each suffix's longest common prefix (LCP) with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    lcp = np.zeros(len(order), np.int64)
    for batch_start in range(1, len(order), _COMPARISONS_PER_BATCH):
        batch = prefixes[order[batch_start - 1 : batch_start + _COMPARISONS_PER_BATCH]]
        mismatches = batch[1:] != batch[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[batch_start : batch_start + len(first_mismatch)] = np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            depth,
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return, in suffix order, the length of each suffix's longest prefix that also starts at an earlier position.

    Lengths below `min_length` are reported as 0. Among the suffixes at earlier positions, only the nearest one on each
    side in suffix order needs checking, since one of those two has the longest common prefix.
    """
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(left_lcp, right_lcp[::-1])


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each suffix's previous smaller position by vectorised pointer jumping, and return the range's minimum LCP."""
    previous = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[previous[active]] > positions[active]]):
        skipped = previous[active]
        min_lcp[active], previous[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            previous[skipped],
        )
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)
