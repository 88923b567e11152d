"""Exact substring deduplication of a corpus, using suffix arrays over size-bounded shards.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is the minimum hash of its shorter
substrings. Identical windows have the same anchor, so partitioning by anchor co-locates them:

1. Split texts into overlapping *segments*, the runs of windows that share an anchor. Only digests are shuffled.
2. Drop segments whose anchor occurs once, as they cannot contain a repeat. Deduplicate the rest, keeping a count.
3. Fetch the remaining segments' content and shard it by anchor, then use ``bwt`` to find the repeated windows.
4. If an anchor is too frequent for one shard, recurse on its segments with longer anchors. In the base case the
   anchor is the whole window, so every skewed group is split and none is truncated.

Texts are compared as UTF-8 bytes. Every occurrence of a repeated window is removed, including overlapping ones and
those within a single text. Duplicate rows count as repeats of their text. Word-level passages are found the same
way, using each word's 64-bit hash instead of a byte.

Null texts are treated as empty, long texts are searched in full, and null ids are allowed. Extra columns pass
through unless their names collide with output columns. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from revledger.llm import bwt
from revledger.llm.arrays import flatten_bytes, lengths_to_segment_ids, concat_ranges
from revledger.llm.runtime import (
    Batches,
    Store,
    make_arrow_udf,
    unique_column_name,
    intermediate_tables,
    lookup_join,
    map_batches,
    row_key,
    materialize,
    text_or_empty,
)
from revledger.llm.shingles import hash_words

DEFAULT_SHARD_BYTES = 2**19

_WINDOWS_PER_STRIDE = 2**16
_BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE = np.dtype(np.uint8)
_WORD = np.dtype(np.uint64)


class _PassageSpec(NamedTuple):
    """The passage to search for: ``length`` consecutive symbols. Offsets and sizes are measured in these symbols."""

    length: int
    symbol: np.dtype


def find_repeats(
    docs_df: DataFrame,
    min_length: int = 400,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the bytes outside those spans.

    Spans are the maximal runs of repeated bytes, as sorted half-open intervals [``start``, ``end``).
    ``shard_bytes`` limits per-task memory and does not affect the result.

    Setting ``min_words`` also adds ``word_spans``: the maximal runs of words (zero-indexed) in repeated passages of
    at least that many words, regardless of byte length or ASCII whitespace. These spans are reported, not removed.
    """
    passages = {"removed_spans": _PassageSpec(min_length, _BYTE)}
    if min_words is not None:
        passages["word_spans"] = _PassageSpec(min_words, _WORD)
    annotated_df = _with_repeated_spans(docs_df.drop(*passages), passages, shard_bytes)
    annotated_df = annotated_df.withColumn(
        "kept_bytes", _remove_spans(annotated_df, F.col("removed_spans"), bytes)
    )
    return annotated_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in passages}
    )


def drop_repeats(
    docs_df: DataFrame, min_length: int = 400, shard_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Remove repeated passages from ``text``, along with any multibyte character split by a span boundary.

    Documents left with only whitespace are dropped. Documents without repeats are kept unchanged, even if empty.
    """
    spans_col = unique_column_name("spans", docs_df)
    annotated_df = _with_repeated_spans(
        docs_df, {spans_col: _PassageSpec(min_length, _BYTE)}, shard_bytes
    )
    remaining_text = _remove_spans(
        annotated_df,
        F.col(spans_col),
        lambda chunk: chunk.decode(errors="ignore").encode(),
    ).cast("string")
    deduplicated_df = annotated_df.withColumn(
        "text", F.when(F.col("text").isNotNull(), remaining_text)
    )
    return deduplicated_df.filter(
        F.isnull(spans_col) | F.col("text").rlike(r"\S")
    ).drop(spans_col)


def _with_repeated_spans(
    docs_df: DataFrame, passages: dict[str, _PassageSpec], shard_bytes: int
) -> DataFrame:
    """Add one column per entry in ``passages`` with each text's maximal repeated spans, or null if it has none."""
    if any(
        length < 1 or 4 * max(shard_bytes, 2 * length) > bwt.MAX_SYMBOLS
        for length, _ in passages.values()
    ):
        raise ValueError(
            "min_length and min_words must be positive and, like shard_bytes, fit in a suffix array"
        )
    texts_df = docs_df.filter(
        F.octet_length("text") >= min(length for length, _ in passages.values())
    ).select(
        row_key().alias("key"),
        F.col("text").alias("content"),
        F.lit(1).cast("long").alias("copies"),
    )
    join_key = unique_column_name("key", docs_df)
    span_dfs = []
    with intermediate_tables(docs_df.sparkSession) as store_result:
        for name, passage in passages.items():
            # Delete each search's intermediate tables before the next search starts.
            with intermediate_tables(docs_df.sparkSession) as store:
                spans_df = _find_repeated_spans(
                    texts_df, passage, passage.length * 5 // 6, shard_bytes, store
                )
                span_dfs.append(
                    store_result(_merge_spans(spans_df)).toDF(join_key, name)
                )
        spans_df = materialize(
            reduce(lambda left, right: left.join(right, join_key, "full"), span_dfs),
            "repeated-spans",
        )
    return lookup_join(
        docs_df.withColumn(join_key, row_key()), spans_df, join_key, "left"
    ).drop(join_key)


def _flatten_symbols(
    contents: pa.Array, symbol_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts or binary-encoded segments into a symbol array and the offsets delimiting each input."""
    if symbol_dtype == _WORD and contents.type in (pa.string(), pa.large_string()):
        return hash_words(contents)
    content, offsets = flatten_bytes(contents)
    return content.view(symbol_dtype), offsets // symbol_dtype.itemsize


def _find_repeated_spans(
    texts_df: DataFrame,
    passage: _PassageSpec,
    slack: int,
    shard_bytes: int,
    store: Store,
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) covering the repeats in texts (``key``, ``content``, ``copies``).

    Anchors are ``slack`` symbols shorter than windows.
    """
    schema = "key binary, copies long, offset long, size long, anchor long, echoed boolean, digest binary"
    occurrences_df = store(
        map_batches(texts_df, partial(_locate_segments, passage, slack), schema)
    )
    anchors_df = occurrences_df.groupBy("anchor").agg(
        ((F.sum("copies") > 1) | F.bool_or("echoed")).alias("recurs")
    )
    occurrences_df = store(
        lookup_join(
            occurrences_df.drop("echoed"),
            anchors_df.filter("recurs"),
            "anchor",
            "left_semi",
        )
    )

    first_occurrence = F.min(F.struct("key", "offset")).alias("first")
    distinct_df = store(
        occurrences_df.groupBy("digest", "anchor", "size").agg(
            first_occurrence, F.sum("copies").alias("copies")
        )
    )
    anchor_bytes = F.sum("size") * passage.symbol.itemsize
    skewed_anchors_df = store(
        distinct_df.groupBy("anchor")
        .agg(anchor_bytes.alias("load"))
        .filter(F.col("load") > shard_bytes)
    )
    segments_df = _fetch_segment_content(distinct_df, texts_df, passage.symbol)
    if slack == 0 or skewed_anchors_df.isEmpty():
        repeats_df = _find_segment_repeats(segments_df, passage, shard_bytes)
    else:
        segments_df = store(segments_df)
        skewed_segments_df = lookup_join(
            segments_df, skewed_anchors_df, "anchor", "left_semi"
        ).drop("anchor")
        repeats_df = _find_segment_repeats(
            lookup_join(segments_df, skewed_anchors_df, "anchor", "left_anti"),
            passage,
            shard_bytes,
        )
        repeats_df = repeats_df.unionByName(
            _find_repeated_spans(
                skewed_segments_df, passage, slack // 3, shard_bytes, store
            )
        )

    joined_df = lookup_join(
        occurrences_df, repeats_df.withColumnRenamed("key", "digest"), "digest"
    )
    return joined_df.select(
        "key",
        *((F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")),
    )


def _locate_segments(passage: _PassageSpec, slack: int, batches: Batches) -> Batches:
    length, symbol_dtype = passage
    for batch in batches:
        content, offsets = _flatten_symbols(batch["content"], symbol_dtype)
        view, stride_starts = memoryview(content), range(
            0, len(content) - length + 1, _WINDOWS_PER_STRIDE
        )
        stride_segments = [
            _find_stride_segments(content, offsets, stride_start, length, slack)
            for stride_start in stride_starts
        ]
        if not stride_segments:
            continue
        starts, sizes, anchors, is_anchor_repeated = map(
            np.concatenate, zip(*stride_segments)
        )
        digests = [
            xxh3_128_digest(view[start : start + size])
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "copies": batch["copies"].take(text_indices),
                "offset": starts - offsets[text_indices],
                "size": sizes,
                "anchor": anchors.view(np.int64),
                "echoed": is_anchor_repeated,
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _find_stride_segments(
    content: np.ndarray, offsets: np.ndarray, stride_start: int, length: int, slack: int
) -> list[np.ndarray]:
    """Group the windows of one stride into segments. A stride is small enough to fit in the CPU cache.

    Returns the segment starts, sizes and anchors, and whether each anchor occurs again in the stride. That second
    occurrence may be in the same segment, so a segment can repeat internally even if no other shares its anchor.
    """
    symbols = content[stride_start : stride_start + _WINDOWS_PER_STRIDE + length - 1]
    hashes = _BYTE_HASHES.take(symbols) if symbols.dtype == _BYTE else symbols
    for step in _doubling_steps(length - slack):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 2**64))
            + hashes[step:]
        )
    min_hashes = hashes
    for step in _doubling_steps(slack + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

    is_segment_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
    is_segment_start[
        offsets[(offsets >= stride_start) & (offsets < stride_start + len(min_hashes))]
        - stride_start
    ] = True
    starts = np.flatnonzero(is_segment_start)
    last_window_starts = (
        offsets[np.searchsorted(offsets, stride_start + starts, side="right")]
        - stride_start
        - length
    )
    n_windows = np.maximum(
        np.minimum(np.append(starts[1:], len(min_hashes)), last_window_starts + 1)
        - starts,
        0,
    )

    # Only periodic text has runs of more than slack + 1 windows. Fixed-size chunks of such runs are mostly identical.
    n_chunks = -(-n_windows // (slack + 1))
    chunk_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * (slack + 1)
    starts = np.repeat(starts, n_chunks) + chunk_offsets
    n_windows = np.minimum(np.repeat(n_windows, n_chunks) - chunk_offsets, slack + 1)
    anchors = min_hashes[starts]

    candidate_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
    is_anchor_repeated = (
        np.searchsorted(candidate_hashes, anchors, side="right")
        - np.searchsorted(candidate_hashes, anchors)
        > 1
    )
    return [stride_start + starts, n_windows + length - 1, anchors, is_anchor_repeated]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from 1 to ``width`` by combining an array with its shifted copy."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _fetch_segment_content(
    segments_df: DataFrame, texts_df: DataFrame, symbol_dtype: np.dtype
) -> DataFrame:
    """Extract each distinct segment as a standalone text, keyed by digest and including its ``anchor``."""

    def extract_segments(batches: Batches) -> Batches:
        for batch in batches:
            content, text_offsets = _flatten_symbols(batch["content"], symbol_dtype)
            key, anchor, copies, segment_offsets, sizes = (
                batch["wanted"].flatten().flatten()
            )
            starts = (
                np.repeat(text_offsets[:-1], batch["wanted"].value_lengths())
                + segment_offsets.to_numpy()
            )
            segments = [
                content[start : start + size].tobytes()
                for start, size in zip(starts.tolist(), sizes.tolist())
            ]
            yield pa.record_batch(
                {"key": key, "anchor": anchor, "copies": copies, "content": segments}
            )

    segment_refs = F.collect_list(
        F.struct("digest", "anchor", "copies", "first.offset", "size")
    ).alias("wanted")
    sources_df = (
        segments_df.groupBy("first.key")
        .agg(segment_refs)
        .join(texts_df.drop("copies").dropDuplicates(["key"]), "key")
    )
    return map_batches(
        sources_df.drop("key"),
        extract_segments,
        "key binary, anchor long, copies long, content binary",
    )


def _find_segment_repeats(
    segments_df: DataFrame, passage: _PassageSpec, shard_bytes: int
) -> DataFrame:
    """Return the spans of consecutive repeated windows in each segment."""
    length, symbol_dtype = passage

    def find_shard_spans(shard: pa.RecordBatch) -> pa.RecordBatch:
        content, offsets = _flatten_symbols(shard["content"], symbol_dtype)
        starts = bwt.find_repeat_starts(
            content, offsets, shard["copies"].to_numpy(), length
        )
        segment_ids = lengths_to_segment_ids(np.diff(offsets))[starts]
        run_boundaries = np.flatnonzero(
            np.diff(starts + segment_ids, prepend=-2, append=-2) != 1
        )
        first_indices = run_boundaries[:-1]
        last_indices = run_boundaries[1:] - 1
        base_offsets = offsets[segment_ids[first_indices]]
        spans = {
            "start": starts[first_indices] - base_offsets,
            "end": starts[last_indices] + length - base_offsets,
        }
        return pa.record_batch(
            {"key": shard["key"].take(segment_ids[first_indices]), **spans}
        )

    def build_full_spans(shard: pa.RecordBatch) -> pa.RecordBatch:
        sizes = np.diff(_flatten_symbols(shard["content"], symbol_dtype)[1])
        return pa.record_batch(
            {"key": shard["key"], "start": np.zeros_like(sizes), "end": sizes}
        )

    def search_partition(batches: Batches) -> Batches:
        for shard in _shard_by_anchor(batches, shard_bytes):
            # A duplicated segment repeats in full. The suffix array needs it only if a unique segment shares its anchor.
            anchors = shard["anchor"].to_numpy()
            needs_suffix_array = np.isin(
                anchors, anchors[shard["copies"].to_numpy() == 1]
            )
            if needs_suffix_array.any():
                yield find_shard_spans(shard.filter(needs_suffix_array))
            if not needs_suffix_array.all():
                yield build_full_spans(shard.filter(~needs_suffix_array))

    partitioned_df = segments_df.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        partitioned_df, search_partition, "key binary, start long, end long"
    )


def _shard_by_anchor(batches: Batches, shard_bytes: int) -> Batches:
    """Rebatch segments sorted by anchor, ending each shard after the anchor group that reaches ``shard_bytes``."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        offsets = flatten_bytes(buffer["content"])[1]
        start = 0
        while offsets[-1] - offsets[start] > shard_bytes:
            last_index = np.searchsorted(offsets, offsets[start] + shard_bytes) - 1
            if (
                end := np.searchsorted(anchors, anchors[last_index], side="right")
            ) == len(anchors):
                break
            yield buffer[start:end]
            start = end
        buffer = buffer[start:]
    if buffer:
        yield buffer


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted list of maximal spans per ``key``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.distinct().withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged_df.withColumn("run", F.count_if("opens").over(window_spec)).groupBy(
        "key", "run"
    )
    runs = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def _remove_spans(
    docs_df: DataFrame, spans: Column, clean_chunk: Callable[[bytes], bytes]
) -> Column:
    """Return the text bytes outside ``spans``, applying ``clean_chunk`` to each remaining chunk."""

    def remove_from_text(content: bytes, removed_spans: list[dict[str, int]]) -> bytes:
        boundaries = [
            0,
            *(boundary for span in removed_spans for boundary in span.values()),
            len(content),
        ]
        return b"".join(
            clean_chunk(content[start:end])
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    def remove_from_batch(contents: pa.Array, removed_spans: pa.Array) -> pa.Array:
        pairs = zip(contents.to_pylist(), removed_spans.to_pylist())
        return pa.array(
            [content and remove_from_text(content, spans) for content, spans in pairs],
            pa.binary(),
        )

    # Only texts that have spans are sent to the Python workers.
    content = text_or_empty().cast("binary")
    remaining_bytes = make_arrow_udf(docs_df.sparkSession, remove_from_batch, "binary")(
        F.when(spans.isNotNull(), content), spans
    )
    return F.coalesce(remaining_bytes, content)
