"""Generative label model that combines the votes of noisy labeling functions (LFs) into probabilistic labels.

Each LF fires or abstains with a probability conditioned on the latent label and on the vote of one other LF. These
dependencies form a Chow-Liu tree of the strongest within-class correlations (Chow and Liu, 1968), so correlated LFs
are not double-counted. The tree and the probabilities are fitted by expectation-maximisation to the document count
of each vote pattern. Known labels, if available, anchor the classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from revledger.llm.classifier import sigmoid

_MOST_ITERATIONS, _TOLERANCE = 500, 1e-5

# Initial probability that an LF fires on a negative and on a positive, used as a prior with a pseudocount of one.
_PRIOR_VOTE_PROBS = np.array([0.01, 0.3])


@dataclass(frozen=True)
class LabelModel:
    """Label model where ``firing[lf, label, parent_vote]`` is the probability an LF fires. Roots have parent -1."""

    prevalence: float
    parents: np.ndarray
    firing: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to vote patterns, their document counts and their labels (0, 1, or NaN if unknown)."""
        positive_probs = np.where(
            np.isnan(known_labels), 1 - 0.2 ** votes.sum(axis=1), known_labels
        )
        for _ in range(_MOST_ITERATIONS):
            expected_counts = np.stack([1 - positive_probs, positive_probs]) * counts
            parents = _fit_chow_liu_tree(votes, expected_counts)
            parent_one_hot = np.eye(2)[_parent_votes(votes, parents)]
            fired_counts = np.einsum(
                "yp,pv,pvc->vyc", expected_counts, votes, parent_one_hot
            )
            total_counts = np.einsum("yp,pvc->vyc", expected_counts, parent_one_hot)
            prevalence = (expected_counts[1].sum() + 0.1) / (counts.sum() + 1)
            model = cls(
                prevalence,
                parents,
                (fired_counts + _PRIOR_VOTE_PROBS[:, None]) / (total_counts + 1),
            )
            positive_probs, previous_probs = (
                model.labels(votes, known_labels),
                positive_probs,
            )
            if np.abs(positive_probs - previous_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    def labels(self, votes: np.ndarray, known_labels: np.ndarray) -> np.ndarray:
        """Return each row's known label, falling back to its posterior probability."""
        return np.where(np.isnan(known_labels), self.posterior(votes), known_labels)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive label for each row of votes."""
        firing_probs = self.firing[
            np.arange(votes.shape[1]), :, _parent_votes(votes, self.parents)
        ]
        log_likelihood_neg, log_likelihood_pos = (
            np.log(np.where(votes[:, :, None], firing_probs, 1 - firing_probs))
            .sum(axis=1)
            .T
        )
        return sigmoid(
            log_likelihood_pos
            - log_likelihood_neg
            + np.log(self.prevalence / (1 - self.prevalence))
        )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(np.intp)


def _fit_chow_liu_tree(votes: np.ndarray, expected_counts: np.ndarray) -> np.ndarray:
    """Return the parents in the maximum spanning forest of label-conditional mutual information (Prim's algorithm)."""
    one_hot = np.eye(2)[votes.astype(np.intp)]
    joint = (
        np.einsum("yp,pia,pjb->yijab", expected_counts, one_hot, one_hot, optimize=True)
        + 1e-9
    )
    marginal_product = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=3, keepdims=True)
        / joint.sum(axis=(3, 4), keepdims=True)
    )
    # Apply the Bayesian information criterion (BIC) penalty for the two parameters each edge adds.
    gain = (joint * np.log(joint / marginal_product)).sum(axis=(0, 3, 4)) - np.log(
        expected_counts.sum() + 2
    )

    parents = np.full(len(gain), -1)
    visited = np.arange(len(gain)) == 0
    while not visited.all():
        parent, child = np.unravel_index(
            np.where(visited[:, None] & ~visited, gain, -np.inf).argmax(), gain.shape
        )
        parents[child], visited[child] = parent if gain[parent, child] > 0 else -1, True
    return parents
