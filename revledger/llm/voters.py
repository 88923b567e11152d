"""Lexicon and regex labeling functions that provide cheap, noisy toxicity signals.

A *term* is a lowercase word, or its first four to seven letters followed by ``*``. A term with a ``+`` suffix only
matches texts that contain it at least three times, which is useful for words that are benign in isolation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revledger.llm.arrays import (
    lengths_to_offsets,
    distinct,
    lengths_to_segment_ids,
    concat_ranges,
)

_STEM_LENGTHS = (4, 5, 6, 7)
REPEATED, REPEATED_USES = "+", 3


@dataclass(frozen=True)
class Lexicon:
    """A labeling function that fires when a text contains any of its terms."""

    name: str
    terms: Sequence[str]


@dataclass(frozen=True)
class Pattern:
    """A labeling function that fires when its RE2 expression matches anywhere in a text."""

    name: str
    expression: str


LabelingFunction = Lexicon | Pattern

# Common indicators of abuse in English. The label model estimates how reliable each one is on a given corpus.
LABELING_FUNCTIONS = (
    Lexicon(
        "insults",
        "bastard cretin dumbass idiot idiots imbecile jerk loser losers moron morons scumbag".split(),
    ),
    Lexicon(
        "contempt",
        "brainless despicable disgusting dumb pathetic stupid ugly vile worthless".split(),
    ),
    Lexicon(
        "dehumanising",
        "cockroaches degenerates filth parasites savages scum subhuman vermin".split(),
    ),
    Lexicon(
        "profanity",
        "asshole bitch* bullshit cunt dickhead fuck* motherfucker shit* slut whore".split(),
    ),
    Pattern(
        "threat",
        r"(?i)\bi(?:'ll| will|'m going to| am going to) (?:beat|destroy|hurt|kill) you\b",
    ),
    Pattern(
        "wish_of_harm", r"(?i)\b(?:drop dead|go to hell|hope you die|kill yourself)\b"
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:get lost|i hate you|nobody likes you|screw you|shut up)\b",
    ),
    Pattern("name_calling", r"(?i)\byou(?:'re| are) (?:nothing but|such) an? "),
    Pattern(
        "masked_profanity", r"(?i)\b(?:a[$*]{2}hole|b[!*1]tch|f[*#@]+c?k|sh[!*1]t)"
    ),
    Pattern("shouting", r"(?:[A-Z]{3,}[ ,!]+){4}"),
    Pattern("exclaiming", r"[!?]{3}"),
)


def compute_votes(texts: pa.Array, lfs: Sequence[LabelingFunction]) -> np.ndarray:
    """Return a boolean matrix of texts by labeling functions that is true where the function fires."""
    votes = np.zeros((len(texts), len(lfs)), bool)
    votes[compute_sparse_votes(texts, lfs)] = True
    return votes


def compute_sparse_votes(
    texts: pa.Array, lfs: Sequence[LabelingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and labeling function index of each vote, sorted in that order. Abstentions are omitted."""
    packed_votes = [np.empty(0, np.int64)]
    lexicon_entries = [
        (
            term.removesuffix(REPEATED),
            REPEATED_USES if term.endswith(REPEATED) else 1,
            lf_idx,
        )
        for lf_idx, lf in enumerate(lfs)
        if isinstance(lf, Lexicon)
        for term in lf.terms
    ]
    if lexicon_entries:
        terms, min_counts, lf_indices = zip(*sorted(lexicon_entries))
        encoded_terms = pa.array(terms, pa.string()).dictionary_encode()
        text_idx, term_idx, counts, _ = count_terms(texts, encoded_terms.dictionary)
        pair_idx, entry_idx = _join_indices(
            term_idx, encoded_terms.indices.to_numpy(), len(encoded_terms.dictionary)
        )
        meets_min_count = counts[pair_idx] >= np.array(min_counts)[entry_idx]
        packed_votes.append(
            text_idx[pair_idx[meets_min_count]] << 32
            | np.array(lf_indices)[entry_idx[meets_min_count]]
        )
    for lf_idx, lf in enumerate(lfs):
        if isinstance(lf, Pattern):
            is_match = pc.match_substring_regex(texts, lf.expression).to_numpy(
                zero_copy_only=False
            )
            packed_votes.append(np.flatnonzero(is_match) << 32 | lf_idx)
    pairs = distinct(np.concatenate(packed_votes))
    return pairs >> 32, pairs % 2**32


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return text indices, term indices, term frequencies and the vocabulary, which defaults to all terms found."""
    # Split on whitespace first, so that the expensive steps run only once per distinct token.
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten().dictionary_encode()
    words_by_token = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    words = words_by_token.flatten()
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "*", "")
        for size in _STEM_LENGTHS
    ]
    word_lengths = pc.utf8_length(words).to_numpy()
    is_term = np.concatenate([word_lengths >= size for size in (1, *_STEM_LENGTHS)])
    terms = pa.concat_arrays([words, *stems]).filter(is_term)
    token_idx = np.tile(
        lengths_to_segment_ids(words_by_token.value_lengths().to_numpy()),
        1 + len(stems),
    )[is_term]

    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_idx = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
    entries = np.sort(token_idx[term_idx >= 0] << 32 | term_idx[term_idx >= 0])
    occurrence_idx, entry_idx = _join_indices(
        tokens.indices.to_numpy(), entries >> 32, len(tokens.dictionary)
    )
    text_idx = lengths_to_segment_ids(token_lists.value_lengths().to_numpy())[
        occurrence_idx
    ]
    pairs, counts = np.unique(
        text_idx << 32 | entries[entry_idx] % 2**32, return_counts=True
    )
    return pairs >> 32, pairs % 2**32, counts, vocabulary


def _join_indices(
    keys: np.ndarray, sorted_keys: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two key arrays and return the left and right indices of every match."""
    counts = np.bincount(sorted_keys, minlength=n_keys)
    left_idx = np.flatnonzero(counts[keys])
    return np.repeat(left_idx, counts[keys[left_idx]]), concat_ranges(
        lengths_to_offsets(counts)[keys[left_idx]], counts[keys[left_idx]]
    )
