"""Split texts into segments whose windows all share one minimizer (Roberts et al., 2004).

A window's minimizer, or anchor, is the minimum hash over its fixed-length substrings. It depends
only on the window's bytes, so identical windows have the same anchor regardless of position.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripcast.llm.kernels.arrays import as_bytes, concat_ranges, run_bounds
from tripcast.llm.kernels.hashing import SpanHasher


class Segments(NamedTuple):
    """Each segment's source row, anchor, span within the text and anchor occurrence count."""

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    size: np.ndarray
    occurrences: np.ndarray


def split_into_segments(
    texts: pa.Array, window: int, anchor_size: int, seed: int
) -> Segments:
    """Assign every window of every text to exactly one segment shorter than ``3 * window`` bytes.

    Each text must be at least ``window`` bytes long.
    """
    data, bounds = as_bytes(texts)
    hashes = SpanHasher(data, seed).spans(
        slice(0, -anchor_size), slice(anchor_size, None)
    )
    starts = concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)
    anchor_idx = _sliding_argmin(hashes, window - anchor_size + 1)[starts]

    runs = run_bounds(anchor_idx)
    first = starts[runs[:-1]]
    last = starts[runs[1:] - 1]
    anchor = hashes[anchor_idx[runs[:-1]]]
    row = np.searchsorted(bounds, first, side="right") - 1
    first = first - bounds[row]
    last = last - bounds[row]

    # In periodic text the same anchor recurs every few bytes, so merge those runs into one segment.
    segment_bounds = run_bounds(row, anchor, first // window)
    heads = segment_bounds[:-1]
    tails = segment_bounds[1:] - 1
    size = last[tails] - first[heads] + window
    return Segments(
        row[heads],
        anchor[heads].view(np.int64),
        first[heads],
        size,
        np.diff(segment_bounds),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    position_mask = np.uint64(0xFFFFFFFF)
    min_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return (min_keys & position_mask).view(np.int64)
