"""A batched linear-chain conditional random field (CRF) over sparse features.

Score arrays have one row per label and one column per item.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sondera.llm.blocks import lengths_to_offsets, parent_indices


class SparseFeatures(NamedTuple):
    """Sparse features of ``n_types`` distinct items: item ``owner[i]`` has feature ``index[i]``."""

    owner: np.ndarray
    index: np.ndarray
    n_types: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each item's feature weights per label, then subtract the item's maximum score."""
        sums = np.array(
            [np.bincount(self.owner, w[self.index], self.n_types) for w in weights]
        )
        return sums - sums.max(axis=0)


class Lattice:
    """Forward-backward algorithm over ragged sequences of item ``codes``.

    Items are packed in time-major order, longest sequence first, so each step of either pass is one
    matrix product over all active sequences. Values are rescaled at every step to stay numerically
    stable for sequences of any length.
    """

    def __init__(
        self,
        scores: np.ndarray,
        codes: np.ndarray,
        offsets: np.ndarray,
        transitions: np.ndarray,
    ):
        lengths = np.diff(offsets)
        sequence_ids = parent_indices(lengths)
        self._position = np.arange(len(codes)) - offsets[sequence_ids]
        n_active = np.bincount(self._position)
        step_starts = lengths_to_offsets(n_active)
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self._slot = step_starts[self._position] + length_rank[sequence_ids]
        packed_codes = np.empty_like(codes)
        packed_codes[self._slot] = codes

        self._moves = exp_transitions = np.exp(transitions)
        self._ahead = potentials = np.exp(scores).take(packed_codes, axis=1)
        self._forward = forward = potentials.copy()
        self._backward = backward = np.ones_like(potentials)
        self._scale = scale = np.empty(len(codes))
        starts = step_starts.tolist()
        batch_sizes = n_active.tolist()
        for step, batch_size in enumerate(batch_sizes):
            step_slice = slice(starts[step], starts[step + 1])
            alpha = forward[:, step_slice]
            if step:
                alpha *= (
                    exp_transitions.T
                    @ forward[:, starts[step - 1] : starts[step - 1] + batch_size]
                )
            alpha /= np.add.reduce(alpha, axis=0, out=scale[step_slice])
        potentials /= scale
        for step in range(len(batch_sizes) - 1, 0, -1):
            step_slice = slice(starts[step], starts[step + 1])
            weighted_beta = potentials[:, step_slice]
            weighted_beta *= backward[:, step_slice]
            backward[:, starts[step - 1] : starts[step - 1] + batch_sizes[step]] = (
                exp_transitions @ weighted_beta
            )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each item, given the full sequence."""
        return (self._forward * self._backward).take(self._slot, axis=1)

    def transition_counts(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition."""
        next_idx = np.flatnonzero(self._position)
        alpha = self._forward[:, self._slot[next_idx - 1]]
        weighted_beta = self._ahead[:, self._slot[next_idx]]
        return self._moves * (alpha @ weighted_beta.T)

    def log_partition(self) -> float:
        """Return the log partition function, summed over all sequences."""
        return float(np.log(self._scale).sum())


class Batch(NamedTuple):
    """Labeled sequences of item ``codes``, with the ``features`` that the codes index into."""

    features: SparseFeatures
    codes: np.ndarray
    labels: np.ndarray
    offsets: np.ndarray


def loss_and_gradients(
    batch: Batch, weights: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a batch's negative log-likelihood and its weight and transition gradients."""
    features, codes, labels, offsets = batch
    scores = features.scores(weights)
    lattice = Lattice(scores, codes, offsets, transitions)
    next_idx = np.setdiff1d(np.arange(len(codes)), offsets)
    observed_counts = np.zeros_like(transitions)
    np.add.at(observed_counts, (labels[next_idx - 1], labels[next_idx]), 1)
    loss = (
        lattice.log_partition()
        - scores[labels, codes].sum()
        - (observed_counts * transitions).sum()
    )
    score_grads = lattice.marginals()
    score_grads[labels, np.arange(len(codes))] -= 1
    type_grads = (np.bincount(codes, row, features.n_types) for row in score_grads)
    weight_grads = [
        np.bincount(features.index, g[features.owner], weights.shape[1])
        for g in type_grads
    ]
    return (
        loss,
        np.array(weight_grads, weights.dtype),
        lattice.transition_counts() - observed_counts,
    )


def fit(
    batches: Sequence[Batch], n_labels: int, n_features: int, tolerance: float = 2e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transitions with AdaGrad.

    Training stops once an epoch reduces the loss by no more than ``tolerance`` per item.
    """
    weights = np.zeros((n_labels, n_features), np.float32)
    transitions = np.zeros((n_labels,) * 2)
    # Transitions get a higher rate because a score sums dozens of weights but only one transition.
    learning_rates = (0.1, 0.5)
    grad_sq_sums = (np.ones_like(weights), np.ones_like(transitions))
    n_items = sum(len(batch.codes) for batch in batches)
    prev_loss = np.inf
    while True:
        epoch_loss = 0.0
        for batch in batches:
            loss, *grads = loss_and_gradients(batch, weights, transitions)
            epoch_loss += loss
            for params, lr, sq_sum, grad in zip(
                (weights, transitions), learning_rates, grad_sq_sums, grads
            ):
                sq_sum += grad * grad
                params -= lr * grad / np.sqrt(sq_sum)
        if not prev_loss - epoch_loss > tolerance * n_items:
            return weights, transitions
        prev_loss = epoch_loss
