"""A generative label model that combines votes from noisy labelling functions (LFs) on a latent binary label.

Given the label, each LF fires with its own probability, which may also depend on one other LF. The
dependencies form the tree with maximum conditional mutual information (Chow and Liu, 1968), so correlated
LFs are not double-counted. Expectation maximisation (EM) learns the tree and the probabilities from the
frequency of each vote pattern. Ground-truth labels are optional and anchor the two classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.05
_MAX_STEPS = 200
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured label model. ``joint[label, i, j, a, b]`` is ``P(label, vote_i = a, vote_j = b)``.

    ``parents`` holds each LF's parent in the dependency tree; the first LF is the root.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to rows of 0/1 ``votes`` weighted by ``counts``; ``labels`` is NaN where unknown.

        EM is initialised by treating a row as positive if at least a fifth of the LFs fire, with a minimum of two.
        """
        probs = (votes.sum(axis=1) >= max(2, votes.shape[1] / 5)).astype(float)
        for _ in range(_MAX_STEPS):
            soft_labels = np.where(np.isnan(labels), probs, labels)
            joint = _estimate_pairwise_joint(
                votes, np.stack([counts * (1 - soft_labels), counts * soft_labels])
            )
            model = cls(joint, _build_max_spanning_tree(joint))
            prev_probs, probs = probs, model.posterior(votes)
            if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each row of ``votes`` is positive."""
        log_odds = np.zeros(len(votes))
        for lf_index, parent in enumerate(self.parents):
            pair_joint = self.joint[:, parent, lf_index]
            log_prob_neg, log_prob_pos = np.log(
                pair_joint
                if lf_index == 0
                else pair_joint / pair_joint.sum(axis=2, keepdims=True)
            )
            log_odds += (log_prob_pos - log_prob_neg)[
                votes[:, parent], votes[:, lf_index]
            ]
        return np.exp(-np.logaddexp(0, -log_odds))

    @property
    def accuracies(self) -> np.ndarray:
        """The specificity (true negative rate) and sensitivity (true positive rate) of each LF."""
        marginals = self.joint[:, 0].sum(axis=2)
        return np.stack(
            [
                marginals[label, :, label] / marginals[label].sum(axis=1)
                for label in (0, 1)
            ],
            axis=1,
        )

    @property
    def correlations(self) -> np.ndarray:
        """The residual correlation between each pair of LFs after conditioning on the label."""
        covariance = (self.joint - _joint_under_independence(self.joint))[
            ..., 1, 1
        ].sum(axis=0)
        std_dev = np.sqrt(np.maximum(covariance.diagonal(), np.finfo(float).tiny))
        return covariance / np.outer(std_dev, std_dev)


def _estimate_pairwise_joint(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    num_lfs = votes.shape[1]
    one_hot_votes = np.hstack([1 - votes, votes]).astype(float)
    counts = (
        np.stack([(one_hot_votes.T * weight) @ one_hot_votes for weight in weights])
        + _PSEUDO_COUNT
    )
    counts = counts.reshape(2, 2, num_lfs, 2, num_lfs).transpose(0, 2, 4, 1, 3)
    return counts / counts[:, 0, 0].sum()


def _joint_under_independence(joint: np.ndarray) -> np.ndarray:
    marginal_i, marginal_j, label_prior = (
        joint.sum(axis=axes, keepdims=True) for axes in (4, 3, (3, 4))
    )
    return marginal_i * marginal_j / label_prior


def _build_max_spanning_tree(joint: np.ndarray) -> np.ndarray:
    """Build a maximum spanning tree with Prim's algorithm, rooted at the first LF, and return each LF's parent."""
    mutual_info = (joint * np.log(joint / _joint_under_independence(joint))).sum(
        axis=(0, 3, 4)
    )
    parents = np.zeros(len(mutual_info), dtype=int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        candidate_edges = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
