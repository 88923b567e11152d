"""Brute-force reference implementations of the deduplication operators."""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter

from tests.llm.corpora import Rows


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def exact_copies(rows: Rows) -> list[tuple]:
    digests = [sha256(b"".join((text or "").encode().split())) for _, text in rows]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        group = [j for j, digest in enumerate(digests) if digest == digests[i]]
        survivor_idx = min(
            group,
            key=lambda j: (-len(rows[j][1] or ""), rows[j][0] is None, rows[j][0] or 0),
        )
        result.append(
            (doc_id, rows[survivor_idx][0], len(group), survivor_idx == i, digests[i])
        )
    return result


def find_near_duplicates(
    rows: Rows, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[pos : pos + shingle_size])
                for pos in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update([left, right])
            for i in (merged := components[left] | components[right]):
                components[i] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def find_repeated_spans(rows: Rows, min_bytes: int) -> list[tuple]:
    """Return each row's ID, maximal repeated byte spans and remaining bytes."""
    contents = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        doc[pos : pos + min_bytes]
        for doc in contents
        for pos in range(len(doc) - min_bytes + 1)
    )
    result = []
    for (doc_id, _), content in zip(rows, contents):
        spans = []
        for pos in range(len(content) - min_bytes + 1):
            if ngram_counts[content[pos : pos + min_bytes]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and pos <= spans[-1][1] else pos,
                        pos + min_bytes,
                    )
                )
        boundaries = [0, *itertools.chain(*spans), len(content)]
        result.append(
            (
                doc_id,
                tuple(spans),
                b"".join(
                    content[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                ),
            )
        )
    return result


def find_repeated_word_spans(rows: Rows, min_words: int) -> list[tuple]:
    """Return each row's ID and the maximal word spans covered by repeated n-grams."""
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        doc[pos : pos + min_words]
        for doc in tokenized_docs
        for pos in range(len(doc) - min_words + 1)
    )
    result = []
    for (doc_id, _), words in zip(rows, tokenized_docs):
        spans = []
        for pos in range(len(words) - min_words + 1):
            if ngram_counts[words[pos : pos + min_words]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and pos <= spans[-1][1] else pos,
                        pos + min_words,
                    )
                )
        result.append((doc_id, tuple(spans)))
    return result
