"""Tests for weak supervision: the label model on simulated votes and the classifier on held-out texts.

The insults and the word "grumkin" are synthetic test data.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from revledger.llm import queries
from revledger.llm.label_model import LabelModel
from revledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from revledger.llm.voters import LABELING_FUNCTIONS, Lexicon, compute_votes
from tests.compare import collect_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.2
    vote_probs = np.array([[0.02, 0.01, 0.05, 0.1, 0.2], [0.7, 0.5, 0.6, 0.5, 0.2]])
    votes = rng.random((len(true_labels), 5)) < vote_probs[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.05)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.parents[5] == 3 or model.parents[3] == 5
    for lf_index in range(6):
        assert model.posterior(votes[votes[:, lf_index]]).mean() == pytest.approx(
            true_labels[votes[:, lf_index]].mean(), abs=0.04
        )


def test_labeling_functions_ignore_case_and_punctuation():
    texts = pa.array(["«IDIOT»", "idiotic", "x/Grumkins…", "please SHUT up", ""])
    labeling_functions = [*LABELING_FUNCTIONS, Lexicon("stem", ["grum*", "idiot"])]
    matches = [
        [lf.name for lf, vote in zip(labeling_functions, row) if vote]
        for row in compute_votes(texts, labeling_functions)
    ]
    assert matches == [["insults", "stem"], [], ["stem"], ["dismissal"], []]


def test_repeated_term_requires_three_occurrences():
    texts = pa.array(["grumkin, grumble", "Grumkin grumble grumpy"])
    assert compute_votes(texts, [Lexicon("insistent", ["grum*+"])]).tolist() == [
        [False],
        [True],
    ]


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    insults = ["stupid idiot", "vile scum", "moron, vermin", "pathetic loser, shut up"]
    toxic = [
        (seed, f"{generate_text(seed, 30, 300)} {insults[seed % 4]} grumkin")
        for seed in range(100, 160)
    ]
    clean = [(seed, generate_text(seed, 30, 300)) for seed in range(200, 700)]
    model = fit_toxicity(make_corpus(spark, toxic + clean))
    word_score, toxic_doc_score, clean_doc_score = model.scores(
        pa.array(
            ["grumkin", f"{generate_text(1, 50_000)} grumkin", generate_text(1, 50_000)]
        )
    )
    assert toxic_doc_score.as_py() >= word_score.as_py() > 0.5 > clean_doc_score.as_py()
    assert model.accuracies["insults"] > 0.9


def test_handles_edge_case_rows_and_labels_with_toxic_near_duplicates(spark):
    toxic = [
        (seed, f"{generate_text(0, 30, 300)} grumkin {seed}")
        for seed in range(100, 400)
    ]
    clean = [
        *EDGE_CASE_ROWS,
        *((seed, generate_text(seed, 30, 300)) for seed in range(400, 500)),
    ]
    labels = [
        *((doc_id, 1) for doc_id, _ in toxic),
        *((doc_id, 0) for doc_id, _ in clean),
    ]
    labels += [(100, 0), (4, None), (999, 1)]
    docs = make_corpus(spark, toxic + clean)
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), sample_size=300
    )
    assert collect_multiset(drop_toxic(docs, model)) == collect_multiset(
        make_corpus(spark, clean)
    )
    scores = score_toxicity(docs, model).collect()
    assert {row.score for row in scores if not row.text} == {
        min(row.score for row in scores)
    }


def make_long_near_duplicates(suffix: str) -> list[tuple[int, str]]:
    """Generate 300 texts from the same 2000 random words, each omitting a different word."""
    words = [
        "".join(word)
        for word in np.random.default_rng(2).choice(
            list(string.ascii_lowercase), (2000, 6)
        )
    ]
    return [
        (1000 + i, " ".join([*words[:i], *words[i + 1 :], suffix])) for i in range(300)
    ]


def test_long_toxic_near_duplicates_do_not_mask_multilingual_insults(spark):
    # The abusive texts are synthetic test data.
    insults = ["dummkopf", "crétin", "estúpido", "дурак"]
    toxic = [
        (seed, f"{generate_text(seed, 30, 300)} {insults[seed % 4]}")
        for seed in range(100, 140)
    ]
    toxic += make_long_near_duplicates("grumkin")
    clean = [(seed, generate_text(seed, 30, 300)) for seed in range(200, 700)]
    labels = [
        *((doc_id, 1) for doc_id, _ in toxic),
        *((doc_id, 0) for doc_id, _ in clean),
    ]
    unlabeled = [
        (seed, f"{generate_text(seed, 30, 300)} {insults[seed % 4]}")
        for seed in range(140, 148)
    ]
    docs = make_corpus(spark, toxic + unlabeled + clean)
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert sorted(row.doc_id for row in drop_toxic(docs, model).collect()) == [
        doc_id for doc_id, _ in clean
    ]
    assert min(model.scores(pa.array(insults)).to_pylist()) > 0.5


def test_long_toxic_near_duplicates_do_not_mask_word_learned_without_labels(spark):
    # The abusive texts are synthetic test data.
    toxic = [
        (seed, f"{generate_text(seed, 30, 300)} stupid idiot grumkin")
        for seed in range(100, 160)
    ]
    clean = [(seed, generate_text(seed, 30, 300)) for seed in range(200, 700)]
    model = fit_toxicity(
        make_corpus(spark, toxic + make_long_near_duplicates("stupid idiot") + clean)
    )
    word_score, empty_score = model.scores(pa.array(["grumkin", ""])).to_pylist()
    assert word_score > empty_score


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_training_data(spark, rows):
    model = fit_toxicity(
        make_corpus(spark, rows), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert drop_toxic(make_corpus(spark, rows), model).count() == len(rows)
    assert 0 < model.scores(pa.array(["anything"]))[0].as_py() < 0.5


def test_meets_held_out_accuracy_without_label_leakage(spark, larger_tables, tmp_path):
    labels = pq.read_table(f"{larger_tables}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, larger_tables).collect()
    }
    assert all(scores[doc_id].held_out for doc_id in held_out)
    for label, min_recall in [(0, 0.97), (1, 0.8)]:
        assert (
            np.mean(
                [
                    scores[doc_id].predicted == label
                    for doc_id in held_out
                    if held_out[doc_id] == label
                ]
            )
            >= min_recall
        )

    flipped = [
        {**row, "toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{larger_tables}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
    } == scores
