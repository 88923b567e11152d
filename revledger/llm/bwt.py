"""Find repeated substrings in a shard of texts using its suffix array and Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths of adjacent suffixes are computed in ascending order by breadth-first backward
extension of BWT intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the length
threshold, since any entry still unassigned at that point is a repeat.
"""

from __future__ import annotations

import numpy as np

from revledger.llm.arrays import concat_ranges

# Two ranks and a position are packed into one 64-bit sort key.
_SYMBOL_BITS = 21
MAX_SYMBOLS = 2**_SYMBOL_BITS

_END, _SEPARATOR, _FIRST_SYMBOL = 0, 1, 2


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions in ``data`` of substrings of ``length`` symbols that occur more than once.

    ``offsets`` marks the text boundaries, which substrings never cross. ``copy_counts`` is how often each text occurs.
    """
    if data.dtype != np.uint8:
        data = np.unique(data, return_inverse=True)[1]
    dtype = np.uint16 if int(data.max(initial=0)) + _FIRST_SYMBOL < 2**16 else np.uint32
    symbols = np.append(
        np.insert(data.astype(dtype) + _FIRST_SYMBOL, offsets[1:], _SEPARATOR),
        dtype(_END),
    )
    rank = build_inverse_suffix_array(symbols)
    bwt = np.empty_like(symbols)
    bwt[rank] = np.roll(symbols, 1)
    meets_threshold = build_lcp_array(bwt, length) == length

    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = rank[
        concat_ranges(offsets[:-1] + np.arange(len(window_counts)), window_counts)
    ]
    return concat_ranges(offsets[:-1], window_counts)[
        meets_threshold[rows]
        | meets_threshold[rows + 1]
        | np.repeat(copy_counts > 1, window_counts)
    ]


def build_inverse_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the inverse suffix array by prefix doubling. Symbols must fit in 21 bits and end with a unique minimum."""
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"a shard can hold {MAX_SYMBOLS} symbols")
    bit_width = max(int(symbols.max()).bit_length(), 9)
    prefix_length = 2 * _SYMBOL_BITS // bit_width
    keys = symbols.astype(np.int64)
    for offset in range(1, prefix_length):
        keys <<= bit_width
        keys[:-offset] |= symbols[offset:]
    rank = np.empty(len(symbols), np.int32)
    tied_suffixes = rows = np.arange(len(symbols))
    while len(tied_suffixes):
        sorted_keys = np.sort(keys << _SYMBOL_BITS | tied_suffixes)
        tied_suffixes = sorted_keys & (MAX_SYMBOLS - 1)
        keys = sorted_keys >> _SYMBOL_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied_suffixes] = group_ranks = np.maximum.accumulate(
            rows * is_group_start[:-1]
        )
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied_suffixes = tied_suffixes[unresolved]
        rows = rows[unresolved]
        keys = (
            group_ranks[unresolved] << _SYMBOL_BITS
            | rank[tied_suffixes + prefix_length]
        )
        prefix_length *= 2
    return rank


def build_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``threshold``, plus a trailing 0."""
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_same_symbol = np.diff(bwt[symbol_order]) == 0
    # Per row: the LF mapping (row of the suffix one symbol longer), and the previous and next rows with that symbol.
    links = np.empty((size, 4), np.int32)
    links[symbol_order, 0] = np.arange(size)
    links[symbol_order, 1] = np.concatenate(
        [[-1], np.where(is_same_symbol, symbol_order[:-1], -1)]
    )
    links[symbol_order, 2] = np.concatenate(
        [np.where(is_same_symbol, symbol_order[1:], size), [size]]
    )

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for depth in range(threshold):
        # LF-mapping a symbol's first and last rows in an interval gives the bounds of the extension by that symbol.
        # Intervals at the same depth are disjoint, so sorting aligns each start with its end.
        widths = ends - starts
        lf_rows, prev_rows, next_rows, _ = links.take(
            concat_ranges(starts, widths), axis=0
        ).T
        starts = np.sort(lf_rows[prev_rows < np.repeat(starts, widths)])
        ends = np.sort(lf_rows[next_rows >= np.repeat(ends, widths)]) + 1
        is_new = lcp[ends] == threshold
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = depth
    return lcp
