"""Compute word n-gram (shingle) sets as 64-bit hashes and estimate each shingle's document frequency."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from revledger.llm.arrays import to_binary_array, lengths_to_offsets, distinct
from revledger.llm.runtime import Batches, map_batches, text_or_empty

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
_COUNTER_BITS, _STRIPES = 20, 256
_TASKS_PER_CORE = 8


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words produces
    a single shingle of all its words, and a text with no words produces none.
    """
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    shingles, offsets = _hash_ngrams(hashes, shingle_size), offsets.tolist()
    return [
        (
            distinct(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else _hash_ngrams(hashes[start:end], end - start)
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes in order, plus the offsets delimiting each text."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )[codes[is_word]]
    return hashes, offsets


def build_frequency_sketch(docs_df: DataFrame, shingle_size: int) -> np.ndarray:
    """Count the shingles of all documents in a fixed-size (8 MB) sketch indexed by ``get_sketch_buckets``."""

    def build_partial_sketch(batches: Batches) -> Batches:
        counters = np.zeros(2**_COUNTER_BITS, np.int64)
        for batch in filter(len, batches):
            np.add.at(
                counters,
                get_sketch_buckets(
                    np.concatenate(compute_shingle_sets(batch["text"], shingle_size))
                ),
                1,
            )
        if counters.any():
            stripes = to_binary_array(
                counters.view(np.uint8),
                np.arange(_STRIPES + 1) * (counters.nbytes // _STRIPES),
            )
            yield pa.record_batch({"stripe": np.arange(_STRIPES), "counters": stripes})

    def merge_partial_sketches(batches: Batches) -> Batches:
        totals = defaultdict(int)
        for batch in batches:
            for stripe, counters in zip(*batch.to_pydict().values()):
                totals[stripe] = totals[stripe] + np.frombuffer(counters, np.int64)
        if totals:
            yield pa.record_batch(
                {
                    "stripe": list(totals),
                    "counters": [total.tobytes() for total in totals.values()],
                }
            )

    schema = "stripe long, counters binary"
    # Each task emits a full sketch, so the task count must scale with cluster size rather than corpus size.
    n_tasks = _TASKS_PER_CORE * docs_df.sparkSession.sparkContext.defaultParallelism
    partial_sketches_df = map_batches(
        docs_df.select(text_or_empty().alias("text")).coalesce(n_tasks),
        build_partial_sketch,
        schema,
    )
    sketch = np.zeros((_STRIPES, 2**_COUNTER_BITS // _STRIPES), np.int64)
    for stripe, counters in map_batches(
        partial_sketches_df.repartition("stripe"), merge_partial_sketches, schema
    ).collect():
        sketch[stripe] = np.frombuffer(counters, np.int64)
    return sketch.ravel()


def get_sketch_buckets(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's bucket index in the frequency sketch."""
    return (shingles >> np.uint64(64 - _COUNTER_BITS)).view(np.int64)


def _hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash for each sequence of ``n`` consecutive words."""
    ngram_hashes = word_hashes
    for offset in range(1, n):
        ngram_hashes = (
            ngram_hashes[:-1] ^ ngram_hashes[:-1] >> np.uint64(29)
        ) * _HASH_MULTIPLIER + word_hashes[offset:]
    return ngram_hashes
