"""Toxicity scoring with weak supervision.

1. If labels are provided, additional lexicons are mined from them to cover other languages and slang.
2. Every labeling function votes on every document. A label model estimates their accuracies and correlations from
   the vote pattern counts.
3. Its posterior labels train a logistic regression on words, stems and the supplied labeling functions. This
   classifier also learns terms that no labeling function covers, and is the only model needed for scoring.

Scores depend only on the text. Weights are non-negative, so benign text around an insult does not dilute the score,
and null or empty text gets the lowest score.

Texts are never truncated, and duplicate rows or null ids are scored like any other. Extra columns are passed
through. An empty corpus produces a model that accepts everything.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.llm.arrays import to_binary_array, lengths_to_offsets
from revledger.llm.classifier import fit_logistic, sigmoid
from revledger.llm.label_model import LabelModel
from revledger.llm.runtime import (
    Batches,
    make_arrow_udf,
    intermediate_tables,
    lookup_join,
    map_batches,
    smaller_batches,
    text_or_empty,
)
from revledger.llm.voters import (
    REPEATED,
    REPEATED_USES,
    LABELING_FUNCTIONS,
    Lexicon,
    LabelingFunction,
    compute_sparse_votes,
    count_terms,
    compute_votes,
)

# Including the mined lexicons, this caps the collected vote patterns at 2**20 per label value.
_MAX_LABELING_FUNCTIONS = 16

# Candidate term thresholds: the minimum number of toxic texts containing it, and their share of all texts that do.
_LEAST_SUPPORT, _LEAST_PRECISION = 1.5, 0.7

# During term selection, one false positive offsets this many true positives.
_FALSE_POSITIVE_COST = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over labeling function votes, with diagnostics from the label model."""

    features: Sequence[LabelingFunction]
    weights: Sequence[float]
    bias: float
    # Estimated precision of each labeling function that fired at least once.
    accuracies: dict[str, float]
    # Pairs of labeling functions that are conditionally dependent given the label.
    correlated: Sequence[tuple[str, str]]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx = compute_sparse_votes(texts, self.features)
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(text_idx, np.array(self.weights)[feature_idx], len(texts))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Fit a model from a corpus, labeling functions ``lfs`` and optional ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The label model uses every document and label. The lexicons and classifier are fitted on the distinct texts of
    about ``sample_size`` labeled documents and as many from the whole corpus, capped at ``3 * sample_size`` in total,
    using every term that occurs mostly in toxic texts. Null labels are ignored, and conflicts resolve to toxic.
    """
    if len(lfs) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(f"merge the voters into at most {_MAX_LABELING_FUNCTIONS}")
    texts = docs.select("doc_id", _valid_utf8_text().alias("text"))
    labels = (
        texts.select("doc_id", F.lit(0).alias("toxic")).limit(0)
        if labels is None
        else labels
    )
    gold_labels = labels.select("doc_id", F.col("toxic").cast("double")).dropna()

    with intermediate_tables(docs.sparkSession) as store:
        gold_labels = store(
            gold_labels.groupBy("doc_id").agg(F.max("toxic").alias("known"))
        )
        sample = store(_sample_texts(texts, gold_labels, sample_size))
        all_lfs = [*lfs, *_mine_lexicons(sample.dropna(), sample_size)]
        patterns = _count_vote_patterns(texts, gold_labels, all_lfs)
        votes = patterns.of_first(len(all_lfs))
        counts = patterns.table["count"].to_numpy()
        label_model = LabelModel.fit(votes, counts, patterns.known)

        def predict_weak_labels(batch: pa.RecordBatch) -> np.ndarray:
            return label_model.labels(
                compute_votes(batch["text"], all_lfs),
                batch["known"].to_numpy(zero_copy_only=False),
            )

        features = [
            *lfs,
            *_build_single_term_lexicons(
                _find_discriminative_terms(sample, predict_weak_labels)
            ),
        ]
        training = _collect_votes(sample, [*all_lfs, *features], sample_size)

    targets = label_model.labels(training.of_first(len(all_lfs)), training.known)
    weights, bias = fit_logistic(training.firing_rows()[len(all_lfs) :], targets)
    vote_counts = counts @ votes
    true_positives = counts * label_model.labels(votes, patterns.known) @ votes
    return ToxicityModel(
        features=[feature for feature, weight in zip(features, weights) if weight > 0],
        weights=weights[weights > 0].tolist(),
        bias=bias,
        accuracies={
            lf.name: float(n_correct / n_votes)
            for lf, n_correct, n_votes in zip(all_lfs, true_positives, vote_counts)
            if n_votes
        },
        correlated=[
            (all_lfs[parent].name, lf.name)
            for lf, parent in zip(all_lfs, label_model.parents)
            if parent >= 0
        ],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. Requires no shuffle."""
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model) < threshold)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_arrow_udf(docs.sparkSession, model.scores, "double")(_valid_utf8_text())


def _sample_texts(
    texts: DataFrame, gold_labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample distinct texts with their ``known`` label or null. Hashing makes this independent of partitioning."""

    def is_sampled(column: str, population: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(max(population, 1))) < sample_size

    sampled_labels = (
        gold_labels.filter(is_sampled("doc_id", gold_labels.count()))
        .orderBy(F.xxhash64("doc_id"))
        .limit(2 * sample_size)
    )
    joined = texts.join(F.broadcast(sampled_labels), "doc_id", "left")
    sample = joined.filter(
        F.col("known").isNotNull() | is_sampled("text", texts.count())
    )
    return sample.groupBy("text").agg(F.max("known").alias("known"))


def _find_discriminative_terms(
    sample: DataFrame, get_labels: Callable[[pa.RecordBatch], np.ndarray]
) -> dict[str, float]:
    """Return the terms that occur mostly in texts ``get_labels`` marks as toxic, best first, with their weights.

    A term's weight is its mean log-scaled frequency in those texts, where a single occurrence gives 1. Abusive terms
    tend to repeat while incidental rare words do not, which separates the two when labels are scarce.

    The ranking is not truncated, because benign words in a heavily duplicated toxic text outrank the abusive terms
    in rarer texts.
    """

    def compute_term_stats(batches: Batches) -> Batches:
        for batch in batches:
            text_idx, term_idx, counts, vocabulary = count_terms(batch["text"])
            toxic = get_labels(batch)[text_idx]
            weights = {
                "toxic": toxic,
                "clean": 1 - toxic,
                "evidence": toxic * np.log2(1 + counts),
            }
            for suffix, mask in (("", counts > 0), (REPEATED, counts >= REPEATED_USES)):
                present = np.flatnonzero(np.bincount(term_idx[mask]))
                sums = {
                    name: np.bincount(term_idx, values * mask)[present].astype(float)
                    for name, values in weights.items()
                }
                yield pa.record_batch(
                    {
                        "term": pc.binary_join_element_wise(
                            vocabulary.take(present), suffix, ""
                        ),
                        **sums,
                    }
                )

    batch_stats = map_batches(
        sample,
        compute_term_stats,
        "term string, toxic double, clean double, evidence double",
    )
    totals = batch_stats.groupBy("term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in batch_stats.columns[1:])
    )
    toxic, clean, evidence = map(F.col, batch_stats.columns[1:])
    candidates = totals.filter(
        (toxic >= _LEAST_SUPPORT) & (toxic >= _LEAST_PRECISION * (toxic + clean))
    )
    rank = (_FALSE_POSITIVE_COST * clean - evidence).alias("rank")
    term_weight = (evidence / toxic).alias("emphasis")
    with smaller_batches(sample.sparkSession):
        ranked = (
            candidates.select("term", rank, term_weight)
            .toArrow()
            .sort_by("term")
            .sort_by("rank")
        )
    return dict(zip(ranked["term"].to_pylist(), ranked["emphasis"].to_pylist()))


def _mine_lexicons(labeled: DataFrame, sample_size: int) -> list[Lexicon]:
    """Mine two word lexicons and two stem lexicons, each a greedy set cover of the toxic texts by unused terms.

    Set cover excludes the benign words of a heavily duplicated toxic text, as one discriminative term covers it.
    """
    term_weights = _find_discriminative_terms(
        labeled, lambda batch: batch["known"].to_numpy()
    )
    training = _collect_votes(
        labeled, _build_single_term_lexicons(term_weights), sample_size
    )
    toxic = training.known
    rows_by_term = dict(zip(term_weights, training.firing_rows()))
    cost = {
        term: _FALSE_POSITIVE_COST * (1 - toxic[row_idx]).sum()
        for term, row_idx in rows_by_term.items()
    }

    def select_covering_terms(use_stems: bool) -> list[str]:
        uncovered, selected = toxic.copy(), []
        heap = [
            (-np.inf, rank, term)
            for rank, term in enumerate(rows_by_term)
            if ("*" in term) == use_stems
        ]
        while heap:
            priority, rank, term = heapq.heappop(heap)
            gain = term_weights[term] * uncovered[rows_by_term[term]].sum() - cost[term]
            # Lazy greedy selection: gains never increase, so a popped term whose gain is unchanged is the best.
            if gain == -priority:
                uncovered[rows_by_term.pop(term)] = 0
                selected.append(term)
            elif gain >= _LEAST_SUPPORT:
                heapq.heappush(heap, (-gain, rank, term))
        return selected

    names = ("mined_words", "more_mined_words", "mined_stems", "more_mined_stems")
    return [
        Lexicon(name, select_covering_terms(name.endswith("stems"))) for name in names
    ]


def _build_single_term_lexicons(terms: Iterable[str]) -> list[Lexicon]:
    return [Lexicon(term, [term]) for term in terms]


@dataclass(frozen=True)
class _VoteTable:
    """Collected rows with their ``known`` label and ``votes``, the indices of the labeling functions that fired.

    ``voters`` is the total number of labeling functions.
    """

    table: pa.Table
    voters: int

    @property
    def known(self) -> np.ndarray:
        return self.table["known"].to_numpy()

    def of_first(self, n_lfs: int) -> np.ndarray:
        """Return the dense vote matrix of rows by the first ``n_lfs`` labeling functions."""
        votes = np.zeros((len(self.table), n_lfs), bool)
        for row, lf_idx in enumerate(self._fired()):
            votes[row, lf_idx[lf_idx < n_lfs]] = True
        return votes

    def firing_rows(self) -> list[np.ndarray]:
        """Return the indices of the rows on which each labeling function fired."""
        counts = np.zeros(self.voters, np.int64)
        for lf_idx in self._fired():
            counts[lf_idx] += 1
        offsets = lengths_to_offsets(counts)
        # Fill row by row, since sorting all votes at once would take several times their memory.
        row_idx = np.empty(offsets[-1], np.int32)
        write_positions = offsets[:-1].copy()
        for row, lf_idx in enumerate(self._fired()):
            row_idx[write_positions[lf_idx]] = row
            write_positions[lf_idx] += 1
        return [row_idx[start:end] for start, end in pairwise(offsets)]

    def _fired(self) -> Iterator[np.ndarray]:
        return (np.frombuffer(votes.as_py(), np.int32) for votes in self.table["votes"])


def _count_vote_patterns(
    texts: DataFrame, gold_labels: DataFrame, lfs: Sequence[LabelingFunction]
) -> _VoteTable:
    """Count documents by vote pattern and gold label over the full corpus."""
    votes = lookup_join(
        texts.select("doc_id", _pack_votes(texts, lfs)), gold_labels, "doc_id", "left"
    )
    return _VoteTable(
        votes.groupBy("votes", "known")
        .count()
        .toArrow()
        .sort_by("known")
        .sort_by("votes"),
        len(lfs),
    )


def _collect_votes(
    sample: DataFrame, lfs: Sequence[LabelingFunction], sample_size: int
) -> _VoteTable:
    votes = sample.select(
        _pack_votes(sample, lfs), "known", F.xxhash64("text").alias("order")
    )
    return _VoteTable(votes.orderBy("order").limit(3 * sample_size).toArrow(), len(lfs))


def _pack_votes(texts: DataFrame, lfs: Sequence[LabelingFunction]) -> Column:
    def pack(column: pa.Array) -> pa.Array:
        text_idx, lf_idx = compute_sparse_votes(column, lfs)
        values = lf_idx.astype(np.int32)
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(column)))
        return to_binary_array(values.view(np.uint8), offsets * values.itemsize)

    return make_arrow_udf(texts.sparkSession, pack, "binary")("text").alias("votes")
