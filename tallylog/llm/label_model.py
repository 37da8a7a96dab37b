"""A generative label model for weak supervision, based on Ratner et al., "Data Programming" (2016).

Each document has a latent class. The vote of each labeling function (LF) depends on that class and
on at most one other vote, so correlated LFs are not double-counted. The dependency structure is
learned as the tree that maximizes class-conditional mutual information (Chow and Liu, 1968).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pseudocounts (abstain, vote) totaling two documents per class. LFs are assumed better than chance.
_PRIOR_VOTES = np.array([[1.99, 0.01], [1.5, 0.5]])
_MAX_EM_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``firing[c, v, p]`` is the probability that LF v fires in class c, given its parent's vote p;
    a parent of -1 means none. ``accuracies`` holds the precision of each LF, and ``correlations``
    holds the pairwise correlations between LFs after conditioning on the class.
    """

    prevalence: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return log P(class, votes), with one row per class and one column per row of ``votes``."""
        log_probs = np.log([[1 - self.prevalence], [self.prevalence]]).repeat(
            len(votes), axis=1
        )
        for lf_index, parent in enumerate(self.parents):
            firing_probs = self.firing[
                :, lf_index, (votes[:, parent] & (parent >= 0)).astype(int)
            ]
            log_probs += np.log(
                np.where(votes[:, lf_index], firing_probs, 1 - firing_probs)
            )
        return log_probs

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of boolean votes."""
        log_prob_clean, log_prob_toxic = self.log_joint(votes)
        return logistic(log_prob_toxic - log_prob_clean)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit by expectation-maximization on the patterns in ``votes``, with ``weights`` as counts.

    Unknown labels are NaN, and all labels may be unknown. Correlated LFs are down-weighted at
    initialization so that their agreement is not mistaken for the latent class. The first iteration
    omits the dependency tree, so the class captures the signal common to most LFs. Without labels,
    accuracy can only be inferred from agreement between LFs; an LF that fires alone needs labels.
    """
    centered = votes - weights @ votes / max(weights.sum(), 1)
    covariance = (centered.T * weights) @ centered
    variance = np.diag(covariance) + 1e-9
    redundancy = np.maximum(
        (covariance**2 / np.outer(variance, variance)).sum(axis=1), 1
    )
    is_unlabeled = np.isnan(labels)
    posterior = np.where(is_unlabeled, logistic(votes @ (4 / redundancy) - 5), labels)
    for iteration in range(_MAX_EM_ITERATIONS):
        model = _run_m_step(votes, weights, posterior, with_tree=iteration > 0)
        previous = posterior
        posterior = np.where(is_unlabeled, model.posterior(votes), labels)
        if iteration > 0 and np.allclose(previous, posterior, atol=1e-5):
            break
    return model


def _run_m_step(
    votes: np.ndarray, weights: np.ndarray, posterior: np.ndarray, with_tree: bool
) -> LabelModel:
    lf_indices = np.arange(votes.shape[1])
    class_weights = np.stack([weights * (1 - posterior), weights * posterior])
    one_hot = np.hstack([~votes, votes]).astype(np.float32)
    # joint[class, i, j, a, b] is the weighted count of rows where LF i outputs a and LF j outputs b.
    joint = np.stack(
        [(one_hot.T * row_weights) @ one_hot for row_weights in class_weights]
    )
    joint = (
        joint.reshape(2, 2, len(lf_indices), 2, len(lf_indices)).transpose(
            0, 2, 4, 1, 3
        )
        + 1e-9
    )
    marginals = joint[:, lf_indices, lf_indices].sum(axis=3)
    expected = marginals[:, :, None, :, None] * marginals[:, None, :, None, :]
    expected /= joint.sum(axis=(3, 4), keepdims=True)

    mutual_info = (joint * np.log(joint / expected)).sum(axis=(0, 3, 4))
    parents = _find_max_spanning_forest(
        mutual_info, np.log(2 + weights.sum()) if with_tree else np.inf
    )
    conditional_counts = np.where(
        (parents >= 0)[:, None, None],
        joint[:, parents, lf_indices],
        marginals[:, :, None, :],
    )
    smoothed = conditional_counts + _PRIOR_VOTES[:, None, None, :]
    covariance = (joint - expected)[..., 1, 1].sum(axis=0)
    std_dev = np.sqrt(np.maximum(np.diag(covariance), 1e-3))
    return LabelModel(
        prevalence=(class_weights[1].sum() + 0.1) / (class_weights.sum() + 2),
        parents=parents,
        firing=smoothed[..., 1] / smoothed.sum(axis=3),
        accuracies=marginals[1, :, 1] / marginals[:, :, 1].sum(axis=0),
        correlations=covariance / np.outer(std_dev, std_dev),
    )


def _find_max_spanning_forest(edge_weights: np.ndarray, threshold: float) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of edges above ``threshold``."""
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), threshold)
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_weights[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents
