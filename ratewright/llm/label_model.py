"""Generative label model for noisy, correlated labelling functions and a latent binary class.

Each labelling function (LF) either votes for class 1 or abstains. Within each class, the LFs form
a Chow-Liu tree: each is conditioned on a parent chosen by mutual information, so redundant votes
are not double-counted. The tree structures, their probabilities and the class prior are learned
from vote pattern counts by expectation maximization (EM).
"""

from dataclasses import dataclass

import numpy as np

from ratewright.llm.logistic import sigmoid

# Additive smoothing: the pseudo-count for every estimate and the fraction assigned to class 1.
_PSEUDO_COUNT = 1.0
_PSEUDO_SHARE = 0.1
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VoterTree:
    """Chow-Liu tree of the votes in one class. ``joint[i, j, a, b]`` is P(LF i = a, LF j = b)."""

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, weights: np.ndarray) -> "VoterTree":
        """Fit the maximum-likelihood tree, i.e. the maximum spanning tree by mutual information.

        Pairwise distributions are smoothed towards independence. With uniform smoothing, one vote
        never observed in a class would make all other votes likely in it, so the class where all
        LFs abstain would be assigned the rare texts on which all LFs vote.
        """
        one_hot = np.stack([~votes, votes], axis=-1).astype(float)
        counts = np.einsum("n,nia,njb->ijab", weights, one_hot, one_hot, optimize=True)
        total = weights.sum() + _PSEUDO_COUNT
        marginals = (counts[:, 0].sum(-1) + _PSEUDO_COUNT / 2) / total
        joint = (
            counts + _PSEUDO_COUNT * np.einsum("ia,jb->ijab", marginals, marginals)
        ) / total
        marginal_product = joint.sum(3, keepdims=True) * joint.sum(2, keepdims=True)
        mutual_info = (joint * np.log(joint / marginal_product)).sum((2, 3))

        parents = np.zeros(len(joint), int)
        visited = np.arange(len(joint)) == 0
        while not visited.all():
            cut_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
            parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
            parents[child], visited[child] = parent, True
        return cls(joint, parents)

    @property
    def vote_rates(self) -> np.ndarray:
        """The marginal probability that each labelling function votes."""
        return self.joint[:, 0, 1].sum(-1)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlation matrix of the labelling functions."""
        rates = self.vote_rates
        std = np.sqrt(rates * (1 - rates))
        return (self.joint[:, :, 1, 1] - np.outer(rates, rates)) / np.outer(std, std)

    def log_likelihood(self, votes: np.ndarray) -> np.ndarray:
        """Return the log probability of each row of votes."""
        states = votes.astype(int)
        children = np.arange(1, len(self.parents))
        parents = self.parents[1:]
        conditional_probs = self.joint / self.joint.sum(3, keepdims=True)
        edge_probs = conditional_probs[
            parents, children, states[:, parents], states[:, children]
        ]
        return np.log(self.joint[0, 0].sum(1)[states[:, 0]]) + np.log(edge_probs).sum(1)


@dataclass(frozen=True)
class LabelModel:
    """The prior for class 1 and the class-conditional vote distributions."""

    prior: float
    negative: VoterTree
    positive: VoterTree

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each labelling function, P(class 1 | vote)."""
        true_positive_prob = self.prior * self.positive.vote_rates
        return true_positive_prob / (
            true_positive_prob + (1 - self.prior) * self.negative.vote_rates
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_ratio = self.positive.log_likelihood(votes) - self.negative.log_likelihood(
            votes
        )
        return sigmoid(log_ratio + np.log(self.prior / (1 - self.prior)))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns, given their ``counts`` and ``labels`` (NaN if unlabelled).

    Labels are optional. Labelled rows are upweighted to at least the total weight of unlabelled
    rows, so their influence does not shrink as the corpus grows.

    LFs only vote for class 1, so additional votes are not allowed to lower a posterior during
    fitting. Otherwise, a rare pattern could converge to class 0 by overfitting correlations that
    only it exhibits.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if is_labelled.any():
        weights[is_labelled] *= max(
            1.0, weights[~is_labelled].sum() / weights[is_labelled].sum()
        )

    probs = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(1))
    for _ in range(_MAX_ITERATIONS):
        model = LabelModel(
            (weights @ probs + _PSEUDO_COUNT * _PSEUDO_SHARE)
            / (weights.sum() + _PSEUDO_COUNT),
            VoterTree.fit(votes, weights * (1 - probs)),
            VoterTree.fit(votes, weights * probs),
        )
        posteriors = _enforce_monotonicity(votes, model.posterior(votes))
        prev_probs = probs
        probs = np.where(is_labelled, labels, posteriors)
        if np.abs(probs - prev_probs).max(initial=0.0) < _TOLERANCE:
            break
    return model


def _enforce_monotonicity(votes: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    """Raise each pattern's posterior to the maximum over patterns with a subset of its votes."""
    bitmasks = votes @ (1 << np.arange(votes.shape[1]))
    return np.array(
        [posteriors[bitmasks & bitmask == bitmasks].max() for bitmask in bitmasks]
    )
