"""Find word pairs at edit distance 1 in sorted lists, using banded dynamic programming with prefix sharing.

Each query word is compared with the candidates after it in its list. A row of the edit distance matrix corresponds to
a prefix of the candidate, and only the three-cell band around the diagonal can hold distances below two. Each candidate
reuses the rows for its longest common prefix with the previous one. Once every cell in a row exceeds one, all words
with that prefix are skipped. The scans in a batch are vectorised and advance one row per iteration.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_DISTANCE_CAP = 2


class NearPairs(NamedTuple):
    """The word indices and common prefix length of each pair, and the total number of matrix rows computed."""

    earlier: np.ndarray
    later: np.ndarray
    common: np.ndarray
    rows_computed: int


def scan_sorted_lists(words: Sequence[str], is_list_start: np.ndarray) -> NearPairs:
    """Find all pairs within each list that differ by one inserted, deleted or substituted code point.

    The words in a list must be distinct and sorted, and their lengths must differ by at most one.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = _pad_code_points(words, lengths)
    prefix_lengths = np.append(
        np.where(
            is_list_start,
            -1,
            _common_prefix_lengths(code_points, np.roll(code_points, 1, axis=0)),
        ),
        -1,
    )
    range_ends = _prefix_range_ends(prefix_lengths, code_points.shape[1] - 1)

    # Initialise each scan with the query compared to itself, which gives the band 1, 0, 1 for every prefix.
    bands = np.tile(
        np.array([1, 0, 1], np.int8), (len(words), code_points.shape[1] - 1, 1)
    )
    bands[:, 0, 0] = _DISTANCE_CAP
    queries = np.flatnonzero(prefix_lengths[1:] >= 0)
    candidates = queries + 1
    depth = prefix_lengths[queries + 1]
    pairs = [np.zeros((2, 0), np.int64)]
    rows_computed = 0
    while len(queries):
        mismatches = (
            code_points[queries[:, None], depth[:, None] + np.arange(3)]
            != code_points[candidates, depth + 1, None]
        )
        band = _next_band(bands[queries, depth], mismatches)
        depth = depth + 1
        rows_computed = rows_computed + len(queries)
        bands[queries, depth] = band

        is_pruned = (band[:, 0] & band[:, 1] & band[:, 2]) == _DISTANCE_CAP
        is_complete = depth == lengths[candidates]
        completed = np.flatnonzero(is_complete & ~is_pruned)
        matches = completed[
            band[completed, lengths[queries[completed]] - depth[completed] + 1] == 1
        ]
        pairs.append(np.stack([queries[matches], candidates[matches]]))

        candidates = np.where(
            is_pruned, range_ends[candidates, depth], candidates + is_complete
        )
        depth = np.where(is_pruned | is_complete, prefix_lengths[candidates], depth)
        is_active = depth >= 0
        queries = queries[is_active]
        candidates = candidates[is_active]
        depth = depth[is_active]
    earlier, later = np.hstack(pairs)
    return NearPairs(
        earlier,
        later,
        _common_prefix_lengths(code_points[earlier], code_points[later]),
        rows_computed,
    )


def _next_band(prev_band: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Compute the next row's band using the Levenshtein recurrence (match, substitution, insertion or deletion)."""
    band = np.minimum(prev_band + mismatches, _DISTANCE_CAP)
    band[:, :2] = np.minimum(band[:, :2], prev_band[:, 1:] + 1)
    band[:, 1:] = np.minimum(band[:, 1:], band[:, :2] + 1)
    return band


def _pad_code_points(words: Sequence[str], lengths: np.ndarray) -> np.ndarray:
    """Return one row of code points per word, padded with -1 on both sides."""
    code_points = np.full((len(words), lengths.max() + 2), -1, np.int32)
    char_mask = np.arange(lengths.max()) < lengths[:, None]
    code_points[:, 1:-1][char_mask] = np.frombuffer(
        "".join(words).encode("utf-32-le"), "<i4"
    )
    return code_points


def _common_prefix_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b)[:, 1:].argmax(axis=1)


def _prefix_range_ends(prefix_lengths: np.ndarray, n_depths: int) -> np.ndarray:
    """For each word and prefix length, return the index of the next word without that prefix."""
    indices = np.arange(1, len(prefix_lengths), dtype=np.int32)[:, None]
    boundaries = np.where(
        prefix_lengths[1:, None] < np.arange(n_depths), indices, indices[-1]
    )
    return np.minimum.accumulate(boundaries[::-1])[::-1]
