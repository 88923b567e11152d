"""Count tokens per document without encoding full documents.

Each distinct pre-token in the corpus is encoded once, and only its token count is kept. A document's count is the
sum of those counts, weighted by pre-token frequency. The most frequent pre-tokens would be hot keys in that join,
so they are broadcast and joined map-side. Only rare pre-tokens are shuffled.

Texts are never truncated. Rows with a null or duplicate id are counted like any other, extra columns are ignored,
and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revledger.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from revledger.llm.pretokens import (
    PROBE_TEXT,
    load_tokenizer,
    pre_tokenize_batch,
    read_tokenizer,
)
from revledger.llm.runtime import (
    Batches,
    make_arrow_udf,
    intermediate_tables,
    lookup_join,
    map_batches,
    materialize,
    text_or_empty,
)

_MAX_BROADCAST_PRE_TOKEN_LENGTH = 32

# Matches a SentencePiece piece that spans a pre-token boundary.
_CROSS_BOUNDARY_PATTERN = re.compile(r"[^▁]▁|[A-Za-z0-9][.,;:!?]|.\n|\n.", re.DOTALL)


def count_tokens(
    docs: DataFrame, tokenizer: str | Path, broadcast_pre_tokens: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row. Both counts are 0 for null or empty text.

    ``tokenizer`` is the path to a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. No special tokens are
    added. At most ``broadcast_pre_tokens`` pre-tokens of up to 32 bytes are broadcast; this does not affect the counts.
    """
    text = text_or_empty()
    if Path(tokenizer).suffix == ".model":
        model, prefix = _read_sentencepiece(tokenizer)
        count_fn = partial(_count_with_sentencepiece, model)
        text = F.when(text != "", F.concat(F.lit(prefix), text))
    else:
        count_fn = partial(_count_with_tokenizers, read_tokenizer(tokenizer))
    texts = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.coalesce(text, F.lit("")).alias("text"),
    )

    with intermediate_tables(docs.sparkSession) as store:
        vocabulary = store(_build_vocabulary(texts, count_fn))
        frequent = docs.sparkSession.sparkContext.broadcast(
            _collect_frequent_pre_tokens(vocabulary, broadcast_pre_tokens)
        )
        schema = texts.drop("text").schema.toNullable().toDDL()
        schema += (
            ", counted long, rare array<struct<pre_token: binary, frequency: long>>"
        )
        partial_counts = map_batches(
            texts, partial(_compute_partial_counts, frequent), schema
        )
        partial_counts = store(
            partial_counts.withColumn("row", F.monotonically_increasing_id())
        )
        frequent.destroy()

        rare_counts = lookup_join(
            partial_counts.select("row", F.inline("rare")),
            vocabulary.drop("occurrences"),
            "pre_token",
        )
        rare_counts = rare_counts.groupBy("row").agg(
            F.sum(F.col("frequency") * F.col("pieces")).alias("rest")
        )
        n_tokens = F.col("counted") + F.coalesce("rest", F.lit(0))
        counts = partial_counts.join(rare_counts, "row", "left").select(
            "doc_id", "n_bytes", n_tokens.alias("n_tokens")
        )
        return materialize(counts, "token-counts")


def _build_vocabulary(
    texts: DataFrame, count_fn: Callable[[list[str]], list[int]]
) -> DataFrame:
    """Return each distinct pre-token with its corpus frequency (``occurrences``) and token count (``pieces``)."""

    def count_occurrences(batches: Batches) -> Batches:
        for batch in batches:
            pre_tokens, _ = pre_tokenize_batch(batch["text"])
            counts = np.bincount(pre_tokens.indices.to_numpy())
            yield pa.record_batch(
                {"pre_token": pre_tokens.dictionary, "occurrences": counts}
            )

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            count_fn(
                [
                    pre_token.decode(errors="replace")
                    for pre_token in pre_tokens.to_pylist()
                ]
            ),
            pa.int64(),
        )

    batch_counts = map_batches(
        texts.select("text"), count_occurrences, "pre_token binary, occurrences long"
    )
    totals = batch_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return totals.withColumn(
        "pieces", make_arrow_udf(texts.sparkSession, count_pieces, "long")("pre_token")
    )


def _collect_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` frequent short pre-tokens, using a histogram of at most 256 buckets to avoid a sort."""
    candidates = vocabulary.filter(
        F.length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_LENGTH
    )
    candidates = candidates.withColumn("level", F.floor(4 * F.log2("occurrences")))
    histogram = sorted(candidates.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = np.cumsum([size for _, size in histogram])
    levels = [
        level
        for (level, _), total in zip(histogram, cumulative_counts)
        if total <= limit
    ]
    return (
        candidates.filter(F.col("level") >= min(levels, default=256))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _compute_partial_counts(frequent: Broadcast[pa.Table], batches: Batches) -> Batches:
    """For each document, sum the token counts of broadcast pre-tokens and list the others with their frequencies."""
    frequent_pre_tokens, frequent_piece_counts = (
        column.combine_chunks() for column in frequent.value.columns
    )
    for batch in batches:
        pre_tokens, offsets = pre_tokenize_batch(batch["text"])
        codes = pre_tokens.indices.to_numpy()
        dictionary = pre_tokens.dictionary
        piece_counts = (
            frequent_piece_counts.take(
                pc.index_in(dictionary, value_set=frequent_pre_tokens)
            )
            .fill_null(-1)
            .to_numpy()[codes]
        )
        partial_counts = np.diff(
            lengths_to_offsets(np.maximum(piece_counts, 0))[offsets]
        )

        is_rare = piece_counts < 0
        packed_keys, frequencies = np.unique(
            lengths_to_segment_ids(np.diff(offsets))[is_rare] << 32 | codes[is_rare],
            return_counts=True,
        )
        entries = pa.StructArray.from_arrays(
            [dictionary.take(packed_keys % 2**32), frequencies],
            ["pre_token", "frequency"],
        )
        rare = pa.ListArray.from_arrays(
            np.searchsorted(packed_keys >> 32, np.arange(len(offsets))), entries
        )
        yield batch.drop_columns("text").append_column(
            "counted", pa.array(partial_counts)
        ).append_column("rare", rare)


def _read_sentencepiece(path: str | Path) -> tuple[bytes, str]:
    """Read and validate a SentencePiece model. Return its bytes and its dummy prefix (a space, or empty if unused)."""
    model = Path(path).read_bytes()
    processor = _load_sentencepiece(model)
    prefix = " " if processor.normalize("a") == "▁a" else ""
    normalizes = processor.normalize(PROBE_TEXT) != (prefix + PROBE_TEXT).replace(
        " ", "▁"
    )
    if normalizes or processor.unk_id() in processor.encode(PROBE_TEXT):
        raise ValueError(f"{path} must leave text unnormalized and fall back to bytes")
    if any(
        map(
            _CROSS_BOUNDARY_PATTERN.search,
            processor.id_to_piece(list(range(processor.vocab_size()))),
        )
    ):
        raise ValueError(f"{path} does not split text at spaces and punctuation")
    return model, prefix


@lru_cache(maxsize=1)
def _load_sentencepiece(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model, num_threads=1)


def _count_with_sentencepiece(model: bytes, texts: list[str]) -> list[int]:
    # Prepend a newline to absorb the dummy prefix that the model would otherwise add to the pre-token.
    prefix_ids, *encoded = _load_sentencepiece(model).encode(
        [f"\n{text}" for text in ["", *texts]]
    )
    return [len(ids) - len(prefix_ids) for ids in encoded]


def _count_with_tokenizers(definition: str, texts: list[str]) -> list[int]:
    return [
        len(encoding)
        for encoding in load_tokenizer(definition).encode_batch_fast(
            texts, add_special_tokens=False
        )
    ]
