"""Find duplicate windows in a batch of strings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed by breadth-first backward extension (Beller, Gog,
Ohlebusch and Schnattinger, 2013). Each string has a unique terminator, so no match spans strings.
"""

import numpy as np

from tripcast.llm.kernels.arrays import change_mask, concat_ranges

# Two ranks and a position are packed into one 64-bit sort key.
_FIELD_BITS = 21
MAX_SYMBOLS = 1 << _FIELD_BITS


def encode_with_terminators(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Encode strings as symbols, ending string ``i`` with terminator ``i``, below every byte."""
    n_strings = len(bounds) - 1
    return np.insert(
        data.astype(np.int64) + n_strings, bounds[1:], np.arange(n_strings)
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    if len(symbols) + 256 > MAX_SYMBOLS:
        raise ValueError(f"a block of {len(symbols):,} symbols is too large to index")
    suffixes = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank, prefix_length = symbols.astype(np.int32), 1
    while len(tied):
        starts = suffixes[tied]
        keys = rank.take(starts).astype(np.int64) << _FIELD_BITS
        keys |= rank.take(starts + prefix_length, mode="clip")
        keys = np.sort(keys << _FIELD_BITS | starts)
        suffixes[tied] = starts = keys & (MAX_SYMBOLS - 1)
        is_group_start = change_mask(keys >> _FIELD_BITS)
        rank[starts] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffixes


def bounded_common_prefixes(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``limit``.

    Level ``n`` holds intervals of suffixes that share ``n`` symbols. Extending each interval
    backwards by every symbol that precedes it gives the next level. If a new interval ends at an
    unvisited boundary, the LCP there is ``n``; the other intervals are redundant and are dropped.
    Boundaries still unvisited after ``limit`` levels lie inside repeats.
    """
    size = len(bwt)
    sorted_keys = np.sort(bwt << _FIELD_BITS | np.arange(size))
    row = sorted_keys & (MAX_SYMBOLS - 1)
    is_symbol_start = change_mask(sorted_keys >> _FIELD_BITS)
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[row] = np.arange(size)
    prev_occurrence[row] = np.where(is_symbol_start, -1, np.roll(row, 1))
    next_occurrence[row] = np.where(
        np.roll(is_symbol_start, -1), size, np.roll(row, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(limit):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        first_rows = rows[prev_occurrence.take(rows) < starts.repeat(sizes)]
        last_rows = rows[next_occurrence.take(rows) >= ends.repeat(sizes)]
        # The intervals of a level are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        is_new = lcp.take(ends) == limit
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:-1]


def window_classes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Map each position to the first occurrence of the ``length``-symbol window starting there."""
    suffixes = suffix_array(symbols)
    lcp = bounded_common_prefixes(symbols[suffixes - 1], length)
    class_starts = np.flatnonzero(lcp < length)
    first_occurrence = np.empty(len(symbols), np.int64)
    sizes = np.diff(class_starts, append=len(symbols))
    first_occurrence[suffixes] = np.minimum.reduceat(suffixes, class_starts).repeat(
        sizes
    )
    return first_occurrence
