"""Exact Jaccard self-join on word n-grams, computed as a blocked product of the incidence matrix and its transpose.

The matrix has one row per distinct shingle set and one column per shingle, so the product holds the intersection
sizes. A pair of rows that meets the similarity threshold is a *link*, or edge, in the similarity graph.

1. Prefix filtering: two rows that meet the threshold share several of their rarest shingles. Only those are
   shuffled, and rows that share too few with every other row are pruned.
2. Blocking: the remaining candidates are grouped into blocks of bounded size, keeping similar rows together.
3. Block pruning: the product is first computed at block level, on the rare shingles only. Block pairs that fail the
   size or overlap bounds cannot contain an edge; the remaining pairs are the *tiles*.
4. Verification: each tile is fully multiplied by one task, which returns each row's degree and a spanning forest.
   A large near-duplicate cluster is therefore spread over many tasks, and its pairs are never emitted.

Connected components do not require every edge. Blocks that share a hot shingle are first compared only with
themselves and with one hub block, and then only with rows that remain in other components. A very large cluster of
mutually similar documents therefore takes linear work, and the components are still exact.

Documents without words have no edges. Documents with identical sets, such as duplicate rows, are linked.

Null text is treated as empty, and long text is not truncated. Extra columns are ignored, and empty input produces
empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from revledger.llm.arrays import lengths_to_offsets
from revledger.llm.components import connected_components
from revledger.llm.runtime import (
    Batches,
    Store,
    unique_column_name,
    intermediate_tables,
    lookup_join,
    map_batches,
    row_key,
    smaller_batches,
    materialize,
    text_or_empty,
)
from revledger.llm.shingles import (
    get_sketch_buckets,
    build_frequency_sketch,
    compute_shingle_sets,
)
from revledger.llm.tiles import multiply_tiles

DEFAULT_BLOCK_ENTRIES = 2**18

_ROWS_PER_BLOCK = 1024

# Skew threshold: a shingle in more blocks than this is hot, and a component with more rows than this is large.
_CROWD = 32

# Prefixes are long enough for linked rows to share this many shingles, which unrelated rows rarely do.
_REQUIRED_PREFIX_MATCHES = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and the minimum Jaccard similarity (``percent``) for linking two documents."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie from 1 to 100"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap of a set of this size with any match, which is also the match's minimum size."""
        return -(-size * self.percent // 100)

    def prefix_overlap(self, size: int) -> int:
        """Return the minimum prefix overlap of two matching sets that both have at least this size."""
        return min(
            self.least_overlap(size),
            (size - self.least_overlap(size)) // 2 + _REQUIRED_PREFIX_MATCHES + 1,
        )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length: the number of shingles a matching set may lack, plus ``prefix_overlap``."""
        return size - self.least_overlap(size) + self.prefix_overlap(size)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_entries: int = DEFAULT_BLOCK_ENTRIES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (edges to other documents) for each row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
    ``block_entries`` bounds the shingles per block and does not affect the result. Counting the edges of a
    near-duplicate cluster is quadratic in its number of blocks; ``find_near_duplicate_groups`` avoids that cost.
    """
    clustered = _cluster_documents(docs, similarity, block_entries, count_links=True)
    return clustered.select(
        "member.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_entries: int = DEFAULT_BLOCK_ENTRIES,
) -> DataFrame:
    """Return the same result as ``jaccard_join`` without ``n_links``."""
    clustered = _cluster_documents(docs, similarity, block_entries)
    return clustered.select(
        "member.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_entries: int = DEFAULT_BLOCK_ENTRIES,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each component, deduplicated on id and text."""
    key_col = unique_column_name("key", docs)
    row_number_col = unique_column_name("place", docs)
    duplicate_keys = (
        _cluster_documents(docs, similarity, block_entries)
        .filter("member.key != first.key")
        .select("member.key")
        .toDF(key_col)
    )
    ranked = docs.withColumn(key_col, row_key()).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return (
        ranked.filter(F.col(row_number_col) == 1)
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col, row_number_col)
    )


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_entries: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each document as ``member``, with its component's ``first`` member, ``n_shingles`` and ``n_links``."""
    member = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_key().alias("key")
    )
    texts = docs.select(member.alias("member"), text_or_empty().alias("text"))
    with intermediate_tables(docs.sparkSession) as store, smaller_batches(
        docs.sparkSession
    ):
        sketch = docs.sparkSession.sparkContext.broadcast(
            build_frequency_sketch(docs, similarity.words)
        )
        schema = f"member {texts.dtypes[0][1]}, digest binary, size long, needed long, prefix array<long>"
        members = store(
            map_batches(texts, partial(_compute_prefixes, similarity, sketch), schema)
        )
        sketch.destroy()

        rows = members.filter("size > 0").groupBy("digest", "size", "needed")
        rows = rows.agg(
            F.min("member").alias("first"),
            F.count("*").alias("copies"),
            F.first("prefix").alias("prefix"),
        )
        rows = store(
            rows.withColumns(
                {
                    "row": F.monotonically_increasing_id(),
                    "prefix_length": F.size("prefix"),
                }
            )
        )
        edges = _BlockSimilarityJoin(similarity, block_entries, store).links(
            store(_filter_shared_prefixes(rows)), texts, count_links
        )
        return materialize(
            _expand_to_members(members, rows, edges, store), "near-copies"
        )


def _compute_prefixes(
    similarity: SimilarityConfig, sketch: Broadcast[np.ndarray], batches: Batches
) -> Batches:
    """Yield the digest, size and prefix (rarest shingles according to the sketch) of each text's shingle set."""
    for batch in filter(len, batches):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.words)
        prefixes = [
            shingles[
                np.argsort(sketch.value[get_sketch_buckets(shingles)], kind="stable")[
                    : similarity.prefix_length(len(shingles))
                ]
            ]
            for shingles in shingle_sets
        ]
        flat_prefixes = np.concatenate(prefixes).view(np.int64)
        yield pa.record_batch(
            {
                "member": batch["member"],
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "size": [len(shingles) for shingles in shingle_sets],
                "needed": [
                    similarity.prefix_overlap(similarity.least_overlap(len(shingles)))
                    for shingles in shingle_sets
                ],
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets([len(prefix) for prefix in prefixes]),
                    flat_prefixes,
                ),
            }
        )


def _filter_shared_prefixes(rows: DataFrame) -> DataFrame:
    """Return the candidate rows. Any match must share at least ``witnesses`` of a candidate's ``columns``.

    The sketch only estimates frequencies, so exact counts are computed here. A match shares at least ``needed``
    prefix shingles, which allows the ``needed - witnesses`` most frequent ones to be dropped.

    ``reach`` is the set size excluding prefix shingles that occur in no other prefix. It is an upper bound on the
    overlap with any row whose prefix ends later in the shingle ordering.
    """
    entries = rows.select("row", F.explode("prefix").alias("column"))
    shared_entries = lookup_join(
        entries, entries.groupBy("column").count().filter("count > 1"), "column"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "column")))["column"]
    candidates = (
        shared_entries.groupBy("row")
        .agg(rarest_first.alias("columns"))
        .join(rows, "row")
    )
    slack = F.size("columns") - F.col("needed")
    required_matches = F.least("needed", F.lit(_REQUIRED_PREFIX_MATCHES))
    pruned_prefix = F.slice("columns", 1, (slack + required_matches).cast("int")).alias(
        "columns"
    )
    max_overlap = F.col("size") - F.col("prefix_length") + F.size("columns")
    return candidates.filter(slack >= 0).select(
        "row",
        "size",
        "copies",
        "first.key",
        max_overlap.alias("reach"),
        required_matches.alias("witnesses"),
        pruned_prefix,
    )


def _blocking_key() -> Column:
    """Hash a row's most frequent prefix shingle and its log2 size bucket, which similar rows tend to share."""
    return F.xxhash64(F.element_at("columns", -1), F.floor(F.log2("size")))


@dataclass(frozen=True)
class _BlockSimilarityJoin:
    """Blocked self-join of candidate rows that outputs ``row``, a connected ``root`` and the edge count ``links``."""

    similarity: SimilarityConfig
    block_entries: int
    store: Store

    def links(
        self, candidates: DataFrame, texts: DataFrame, count_links: bool
    ) -> DataFrame:
        """Count every edge once if ``count_links`` is set; otherwise find enough edges to preserve the components."""
        blocked = self._in_blocks(
            candidates.withColumn("kin", _blocking_key())
        ).withColumn("group", F.col("block"))
        blocks = self._gathered(
            lookup_join(texts.select("member.key", "text"), blocked, "key")
        )
        block_index = _build_block_index(blocked)
        # Bucket the counts so that most shingles select the same large block as their hub.
        hub = F.max(F.struct(F.floor(F.log2("rows")), "block"))["block"].alias("hub")
        hot_shingles = (
            block_index.groupBy("column")
            .agg(hub, F.count("*").alias("blocks"))
            .filter(F.col("blocks") > _CROWD)
        )
        if count_links or (hot_shingles := self.store(hot_shingles)).isEmpty():
            return self._multiplied(self._tiles(block_index), blocks)

        hub_pairs = self.store(
            lookup_join(block_index, hot_shingles, "column")
            .select("block", "hub")
            .distinct()
        )
        tiles = self._tiles(
            lookup_join(block_index, hot_shingles, "column", "left_anti")
        )
        tiles = tiles.union(
            hub_pairs.select("block", F.explode(F.array("block", "hub")))
        ).distinct()
        edges = self._multiplied(tiles, blocks)
        hot_rows = blocked.join(hub_pairs, "block", "left_semi").join(
            _find_components(edges, self.store), "row", "left"
        )
        return edges.union(
            self._between_components(
                self.store(hot_rows), blocks.select(F.inline("rows")).drop("copies")
            )
        )

    def _between_components(self, hot_rows: DataFrame, texts: DataFrame) -> DataFrame:
        """Find the remaining edges between components, skipping comparisons within each large component."""
        large_components = (
            hot_rows.dropna(subset="root")
            .groupBy("root")
            .count()
            .filter(F.col("count") > _CROWD)
        )
        component = F.when(F.isnotnull("count"), F.col("root"))
        blocked = self._in_blocks(
            lookup_join(hot_rows, large_components, "root", "left").withColumn(
                "kin", F.coalesce(component, _blocking_key())
            )
        )
        blocked = blocked.withColumn("group", F.coalesce(component, "block"))
        return self._multiplied(
            self._tiles(_build_block_index(blocked)),
            self._gathered(blocked.join(texts, "row")),
        )

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``block``, using as few blocks per blocking key (``kin``) as the size limits allow."""
        block_fraction = F.greatest(
            F.col("size") / self.block_entries, F.lit(1 / _ROWS_PER_BLOCK)
        )
        rows = lookup_join(
            rows,
            rows.groupBy("kin").agg(F.ceil(F.sum(block_fraction)).alias("blocks")),
            "kin",
        )
        block_id = F.xxhash64("kin", F.pmod(F.xxhash64("row"), "blocks"))
        return self.store(rows.withColumn("block", block_id).drop("kin", "blocks"))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Collect the rows of each ``block`` with one text per row, since texts are smaller than their shingle sets."""
        return self.store(
            rows.groupBy("block").agg(
                F.collect_set(F.struct("row", "copies", "text")).alias("rows")
            )
        )

    def _tiles(self, block_index: DataFrame) -> DataFrame:
        """Return candidate block pairs: pairs across groups, and self-pairs of blocks that form their own group."""
        groups = block_index.select("column", F.col("group").alias("other")).distinct()
        probe_entries = lookup_join(block_index, groups, "column").filter(
            "group < other OR block = other AND rows > 1"
        )
        max_overlap = F.least(F.greatest("a.reach", "b.reach"), "a.most", "b.most")
        min_union = F.greatest(
            F.col("a.least") + F.col("b.least") - max_overlap, "a.least", "b.least"
        )
        join_condition = F.expr("a.column = b.column AND a.other = b.group") & (
            100 * max_overlap >= self.similarity.percent * min_union
        )
        pairs = (
            probe_entries.alias("a")
            .join(block_index.alias("b"), join_condition)
            .groupBy("a.block", F.col("b.block").alias("partner"))
        )
        has_required_matches = F.count("*") >= F.min(
            F.least("a.witnesses", "b.witnesses")
        )
        return (
            pairs.agg(has_required_matches.alias("enough"))
            .filter("enough")
            .drop("enough")
        )

    def _multiplied(self, tiles: DataFrame, blocks: DataFrame) -> DataFrame:
        tiles = tiles.toDF("left_block", "right_block")
        for side in ("left", "right"):
            tiles = lookup_join(
                tiles, blocks.toDF(f"{side}_block", f"{side}_rows"), f"{side}_block"
            )
        multiply = partial(
            multiply_tiles, self.similarity.words, self.similarity.percent
        )
        return self.store(
            map_batches(tiles, multiply, "row long, root long, links long")
        )


def _build_block_index(blocked: DataFrame) -> DataFrame:
    """Build an inverted index from shared shingles to blocks, with size and overlap bounds for each entry."""
    entries = blocked.select(
        "group",
        "block",
        "size",
        "reach",
        "witnesses",
        F.explode("columns").alias("column"),
    )
    return entries.groupBy("column", "group", "block").agg(
        F.count("*").alias("rows"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.max("reach").alias("reach"),
        F.min("witnesses").alias("witnesses"),
    )


def _find_components(edges: DataFrame, store: Store) -> DataFrame:
    forest_edges = edges.filter("row > root").select(
        F.col("row").alias("high"), F.col("root").alias("low")
    )
    return connected_components(forest_edges, store).withColumnRenamed("node", "row")


def _expand_to_members(
    members: DataFrame, rows: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    components = _find_components(edges, store).join(
        edges.groupBy("row").agg(F.sum("links").alias("links")), "row"
    )
    shingle_sets = rows.select("row", "digest", "copies", "first").join(
        components, "row", "left"
    )
    shingle_sets = store(shingle_sets.withColumn("root", F.coalesce("root", "row")))
    shingle_sets = lookup_join(
        shingle_sets.drop("first"),
        shingle_sets.groupBy("root").agg(F.min("first").alias("first")),
        "root",
    )
    return lookup_join(members, shingle_sets, "digest", "left").select(
        "member",
        F.coalesce("first", "member").alias("first"),
        F.col("size").alias("n_shingles"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
    )
