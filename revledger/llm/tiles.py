"""Multiply two blocks of the document-by-n-gram incidence matrix within a task.

A tile pairs a ``left_block`` with a ``right_block``. Its ``left_rows`` and ``right_rows`` columns hold the ``row``,
``copies`` and ``text`` fields of each block's rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from revledger.llm.arrays import lengths_to_offsets, distinct, lengths_to_segment_ids
from revledger.llm.runtime import Batches
from revledger.llm.shingles import compute_shingle_sets

_COLUMNS_PER_PANEL = 2048


def multiply_tiles(words: int, percent: int, batches: Batches) -> Batches:
    """For each matched row in a tile, yield its smallest connected row id and matching document count in that tile."""
    for batch in filter(len, batches):
        sides = [
            _unpack_blocks(batch[side], words) for side in ("left_rows", "right_rows")
        ]
        diagonal_mask = (
            batch["left_block"].to_numpy() == batch["right_block"].to_numpy()
        )
        results = []
        for left, right, is_diagonal in zip(*sides, diagonal_mask):
            overlap = _count_overlaps(left, right)
            adjacency = 100 * overlap >= percent * (
                left.sizes[:, None] + right.sizes - overlap
            )
            if is_diagonal:
                adjacency &= left.rows[:, None] < right.rows
            match_counts = np.concatenate(
                [adjacency @ right.copies, left.copies @ adjacency]
            )
            row_ids = np.concatenate([left.rows, right.rows])
            results.append(
                np.stack(
                    [row_ids, _find_component_roots(row_ids, adjacency), match_counts]
                )[:, match_counts > 0]
            )
        yield pa.record_batch(
            list(np.ascontiguousarray(np.hstack(results))),
            names=["row", "root", "links"],
        )


@dataclass(frozen=True)
class _SparseBlock:
    """Incidence matrix rows in a CSR-like format, where ``sizes`` is the number of ``columns`` entries per row."""

    rows: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray


def _unpack_blocks(blocks: pa.ListArray, words: int) -> list[_SparseBlock]:
    row_ids, copies, texts = blocks.flatten().flatten()
    row_ids, copies, shingle_sets = (
        row_ids.to_numpy(),
        copies.to_numpy(),
        compute_shingle_sets(texts, words),
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(blocks.value_lengths().to_numpy())
    row_slices = map(slice, offsets, offsets[1:])
    return [
        _SparseBlock(
            row_ids[row_slice],
            copies[row_slice],
            sizes[row_slice],
            np.concatenate(shingle_sets[row_slice]),
        )
        for row_slice in row_slices
    ]


def _count_overlaps(left: _SparseBlock, right: _SparseBlock) -> np.ndarray:
    """Count shared shingles per row pair by multiplying the blocks over dense panels of their common columns."""
    entries = []
    for block in (left, right):
        column_order = np.argsort(block.columns)
        entries.append(
            (
                block.columns[column_order],
                lengths_to_segment_ids(block.sizes)[column_order],
                len(block.rows),
            )
        )
    common_columns = np.intersect1d(
        *(distinct(columns) for columns, _, _ in entries), assume_unique=True
    )

    overlap = np.zeros((len(left.rows), len(right.rows)), np.int64)
    for start in range(0, len(common_columns), _COLUMNS_PER_PANEL):
        left_panel, right_panel = (
            _build_dense_panel(
                common_columns[start : start + _COLUMNS_PER_PANEL], *side
            )
            for side in entries
        )
        overlap += (left_panel @ right_panel.T).astype(np.int64)
    return overlap


def _build_dense_panel(
    panel_columns: np.ndarray, columns: np.ndarray, rows: np.ndarray, n_rows: int
) -> np.ndarray:
    """Build a dense 0/1 matrix of a block's ``panel_columns``. The block's entries must be sorted by column."""
    entry_slice = slice(
        columns.searchsorted(panel_columns[0]),
        columns.searchsorted(panel_columns[-1], side="right"),
    )
    column_indices = panel_columns.searchsorted(columns[entry_slice])
    in_panel = panel_columns[column_indices] == columns[entry_slice]
    panel = np.zeros((n_rows, len(panel_columns)), np.float32)
    panel[rows[entry_slice][in_panel], column_indices[in_panel]] = 1
    return panel


def _find_component_roots(row_ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row id in each row's connected component, for the left block followed by the right."""
    nodes, node_indices = np.unique(row_ids, return_inverse=True)
    left, right = np.nonzero(adjacency)
    left = node_indices[left]
    right = node_indices[len(adjacency) + right]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return nodes[parent[node_indices]]
