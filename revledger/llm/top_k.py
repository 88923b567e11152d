"""Exact top-k inner product search using score histograms instead of a sort.

Queries and candidates are partitioned into blocks. Each pair of blocks forms a tile, which one task scores by matrix
multiplication. Each pass merges the tile histograms per query and narrows the range containing the k-th score to
one bin, until a single value remains. A final pass keeps the scores at or above that threshold. Individual scores
are not shuffled before that pass, and neither input is broadcast or collected.

Extra columns are ignored. The result is empty if either input is empty.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.runtime import intermediate_tables, prepare_workers, materialize

_COMPONENTS_PER_BLOCK = 2**21
_QUERIES_PER_PRODUCT = 256
_LARGEST_SCORE = 2**61
_LARGEST_EXACT_DOUBLE = 2**53


def quantized(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Nulls, non-finite values and 64-bit overflows become null."""

    def quantize(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return F.when(F.abs(scaled) < float(2**63), F.floor(scaled))

    return F.transform(embedding, quantize)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = 1024,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. A query never matches its own id. Ties are
    broken by ascending ``vec_id``. Rows with a null id, vector or component are dropped, and shorter vectors are
    zero-padded. Duplicate rows are treated as separate queries or candidates. Raises ``ValueError`` if scores
    could exceed 61 bits. ``bins`` and ``block_rows`` affect performance only.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    prepare_workers(queries.sparkSession)
    with intermediate_tables(queries.sparkSession) as store:
        queries, candidates = store(_with_row_id(queries)), store(
            _with_row_id(candidates)
        )
        (n_queries, query_dim, query_norm), (n_candidates, dim, candidate_norm) = (
            _compute_vector_stats(queries),
            _compute_vector_stats(candidates),
        )
        # Cauchy-Schwarz bound on the absolute score, with a margin for rounding error.
        score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
        if score_bound > _LARGEST_SCORE:
            raise ValueError(
                "inner products could overflow; quantize with a smaller scale"
            )
        dim = max(dim, query_dim, 1)
        block_rows = max(1, min(block_rows, _COMPONENTS_PER_BLOCK // dim))
        tiles = _TileGrid(
            n_queries // block_rows + 1,
            n_candidates // block_rows + 1,
            dim,
            score_bound,
        )

        # Invariant: each query's k-th score is the ``wanted``-th highest score in ``[low, low + span)``.
        state, span = (
            queries.withColumns(
                {"low": F.lit(-score_bound).cast("long"), "wanted": F.lit(k)}
            ),
            2 * score_bound + 1,
        )
        while span > 1:
            # Widths are powers of ``bins``, so child bins never extend past their parent bin.
            bin_width = next(
                bins**power
                for power in itertools.count()
                if bins ** (power + 1) >= span
            )
            counts = tiles.apply(
                state,
                candidates,
                _make_histogram_reducer(span, bin_width),
                "row long, bin long, scores long",
            )
            state, span = (
                store(_narrow_score_ranges(state, counts, bin_width)),
                bin_width,
            )

        top_candidates = tiles.apply(
            state,
            candidates,
            _select_top_candidates,
            "row long, query_id long, vec_id long, score long",
        )
        rank = F.row_number().over(
            Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        )
        ranked = top_candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return materialize(ranked.filter(F.col("rank") <= k), "top-k")


@dataclass(frozen=True)
class _ScoreBlock:
    """Scores for a batch of queries against a block of candidates sorted by id."""

    queries: pa.Table
    candidate_ids: np.ndarray
    values: np.ndarray

    def per_query(self, name: str) -> np.ndarray:
        return self.queries[name].to_numpy()

    def above_low(self) -> np.ndarray:
        """Return each score's offset from its query's lower bound, or -1 for self-matches."""
        is_self_match = self.per_query("vec_id")[:, None] == self.candidate_ids
        return np.where(is_self_match, -1, self.values - self.per_query("low")[:, None])


ScoreReducer = Callable[[_ScoreBlock], dict[str, np.ndarray]]


@dataclass(frozen=True)
class _TileGrid:
    """The grid of query blocks by candidate blocks."""

    query_blocks: int
    candidate_blocks: int
    size: int
    reach: int

    def apply(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        reducer: ScoreReducer,
        schema: str,
    ) -> DataFrame:
        """Score every tile and apply ``reducer`` to the scores."""

        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return pa.concat_tables(
                pa.table(reducer(scores))
                for scores in self._products(query_block, candidate_block)
            )

        def assign_tiles(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            df = df.withColumn(block_col, F.pmod(F.hash("row"), F.lit(n_blocks)))
            return df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )

        left = assign_tiles(
            queries, "down", self.query_blocks, "across", self.candidate_blocks
        )
        right = assign_tiles(
            candidates, "across", self.candidate_blocks, "down", self.query_blocks
        )
        return (
            left.groupBy("down", "across")
            .cogroup(right.groupBy("down", "across"))
            .applyInArrow(score_tile, schema)
        )

    def _products(
        self, query_block: pa.Table, candidate_block: pa.Table
    ) -> Iterator[_ScoreBlock]:
        candidate_block = candidate_block.sort_by("vec_id")
        candidates = self._matrix(candidate_block).T
        for start in range(0, max(1, len(query_block)), _QUERIES_PER_PRODUCT):
            batch = query_block.slice(start, _QUERIES_PER_PRODUCT)
            yield _ScoreBlock(
                batch,
                candidate_block["vec_id"].to_numpy(),
                (self._matrix(batch) @ candidates).astype(np.int64),
            )

    def _matrix(self, table: pa.Table) -> np.ndarray:
        # float64 multiplication is much faster, and is exact as long as every sum fits in the mantissa.
        matrix = np.zeros(
            (len(table), self.size),
            np.float64 if self.reach < _LARGEST_EXACT_DOUBLE else np.int64,
        )
        has_value = (
            np.arange(self.size)
            < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
        return matrix


def _make_histogram_reducer(span: int, bin_width: int) -> ScoreReducer:
    bins = -(-span // bin_width)

    def build_histogram(scores: _ScoreBlock) -> dict[str, np.ndarray]:
        offsets = scores.above_low()
        flat_bins = offsets // bin_width + bins * np.arange(len(offsets))[:, None]
        counts = np.bincount(
            flat_bins[(offsets >= 0) & (offsets < span)], minlength=bins * len(offsets)
        ).reshape(-1, bins)
        # Prune before the shuffle: a bin with ``wanted`` or more higher scores in this tile cannot hold the k-th score.
        n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (n_higher < scores.per_query("wanted")[:, None])
        )
        return {
            "row": scores.per_query("row")[query_idx],
            "bin": bin_idx,
            "scores": counts[query_idx, bin_idx],
        }

    return build_histogram


def _narrow_score_ranges(
    state: DataFrame, counts: DataFrame, bin_width: int
) -> DataFrame:
    """Narrow each query's range to the lowest bin of its global histogram that still contains a top-k result."""
    histogram = counts.groupBy("row", "bin").agg(F.sum("scores").alias("scores"))
    n_higher = F.sum("scores").over(
        Window.partitionBy("row").orderBy(F.desc("bin"))
    ) - F.col("scores")
    bins = histogram.select(
        "row", F.struct("bin", n_higher.alias("higher")).alias("bin")
    )
    bins = bins.groupBy("row").agg(F.collect_list("bin").alias("bins"))
    cutoff_bin = F.array_min(
        F.filter("bins", lambda entry: entry["higher"] < F.col("wanted"))
    )
    updates = {
        "low": F.col("low") + cutoff_bin["bin"] * bin_width,
        "wanted": F.col("wanted") - cutoff_bin["higher"],
    }
    return state.join(bins, "row").withColumns(updates).drop("bins")


def _select_top_candidates(scores: _ScoreBlock) -> dict[str, np.ndarray]:
    """Select all candidates above the k-th score, plus up to ``wanted`` ties in ascending id order."""
    offsets = scores.above_low()
    is_tied = offsets == 0
    query_idx, candidate_idx = np.nonzero(
        (offsets > 0)
        | is_tied & (is_tied.cumsum(axis=1) <= scores.per_query("wanted")[:, None])
    )
    return {
        "row": scores.per_query("row")[query_idx],
        "query_id": scores.per_query("vec_id")[query_idx],
        "vec_id": scores.candidate_ids[candidate_idx],
        "score": scores.values[query_idx, candidate_idx],
    }


def _with_row_id(vectors: DataFrame) -> DataFrame:
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda component: component.isNotNull())
    )
    typed = valid.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.withColumn("row", F.monotonically_increasing_id())


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    count, max_dim, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    return count, max_dim or 0, max_norm or 0.0
