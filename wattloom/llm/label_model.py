"""A generative model of noisy, correlated labelling functions (LFs) for a binary label (Ratner et al., NeurIPS 2016).

Given the label, each LF fires at a rate that depends on one other LF. These dependencies form the tree with maximum
conditional mutual information (Chow and Liu, 1968), so redundant LFs are not double-counted.
Expectation maximisation fits the tree and the rates from the frequency of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5
_EM_ITERATIONS = 50


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``joint[y, i, a, j, b]`` is P(LF i votes a, LF j votes b | label y)."""

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 votes."""
        lf_indices = np.arange(votes.shape[1])
        parent_votes = votes[:, self.parents]
        joint_probs = self.joint[:, lf_indices, votes, self.parents, parent_votes]
        # The root is stored as its own parent and is not conditioned on another LF.
        parent_probs = np.where(
            self.parents == lf_indices,
            1,
            self.joint[:, self.parents, parent_votes, self.parents, parent_votes],
        )
        log_negative, log_positive = np.log(self.prior)[:, None] + np.log(
            joint_probs / parent_probs
        ).sum(axis=2)
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    def precisions(self) -> np.ndarray:
        """Return each LF's precision: the probability of label 1 given that it fires."""
        fire_probs = self.prior[:, None] * self._rates()
        return fire_probs[1] / fire_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, controlling for the label."""
        rates = self._rates()
        covariance = np.tensordot(
            self.prior,
            self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None],
            1,
        )
        stddev = np.sqrt(np.diag(covariance))
        return covariance / np.outer(stddev, stddev)

    def _rates(self) -> np.ndarray:
        return np.einsum("yii->yi", self.joint[:, :, 1, :, 1])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, guesses: np.ndarray
) -> LabelModel:
    """Fit the model to rows of 0/1 ``votes`` weighted by ``counts``, with ``guesses`` as the initial label estimates.

    ``labels`` is NaN for unlabelled rows. If both classes are present, the total weight of unlabelled rows is capped
    at that of labelled rows, so that they refine the classes but cannot pull the fit towards an unrelated pattern.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if len(np.unique(labels[is_labelled])) == 2 and not is_labelled.all():
        weights[~is_labelled] *= min(
            1, weights[is_labelled].sum() / weights[~is_labelled].sum()
        )
    for _ in range(_EM_ITERATIONS):
        model = _m_step(votes, weights, np.where(is_labelled, labels, guesses))
        guesses = model.posterior(votes)
    return model


def _m_step(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    num_lfs = votes.shape[1]
    weights_by_label = np.stack([1 - posteriors, posteriors]) * weights
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * num_lfs)
    # Additive smoothing, equivalent to a few extra rows in which every LF votes uniformly at random.
    smoothing = np.kron(1 - np.eye(num_lfs), np.ones((2, 2))) + 2 * np.eye(2 * num_lfs)
    totals = weights_by_label.sum(axis=1) + 4 * _PSEUDO_COUNT
    pair_counts = (
        np.array([one_hot.T * weight @ one_hot for weight in weights_by_label])
        + _PSEUDO_COUNT * smoothing
    )
    joint = (pair_counts / totals[:, None, None]).reshape(2, num_lfs, 2, num_lfs, 2)

    prior = totals / totals.sum()
    marginals = np.einsum("yiaia->yia", joint)
    ratio = joint / (marginals[:, :, :, None, None] * marginals[:, None, None])
    mutual_information = np.einsum(
        "y,yiajb->ij", prior, joint * np.log(np.where(joint > 0, ratio, 1))
    )
    return LabelModel(prior, joint, _maximum_spanning_tree(mutual_information))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
