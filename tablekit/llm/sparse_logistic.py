"""Sparse logistic regression with a logit pairing penalty, for a bounded-size sample."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablekit.llm.arrays import get_bytes_and_offsets, offsets_to_row_indices

# Minimum loss reduction required to retain a feature.
_FEATURE_COST = 5.0
_RIDGE_PENALTY = 0.02
_SELECTION_ROUNDS = 40
_NEWTON_STEPS = 8
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse COO matrix of 1 and -1 entries, where row i represents ``copies[i]`` equal rows."""

    row: np.ndarray
    column: np.ndarray
    sign: np.ndarray
    copies: np.ndarray

    @classmethod
    def decode(cls, table: pa.Table) -> "SparseRows":
        """Decode ``count`` and ``features`` (column indices, bitwise inverted for -1 entries)."""
        data, offsets = get_bytes_and_offsets(table["features"].combine_chunks())
        entries = data.view(np.int32).astype(np.intp)
        column = np.maximum(entries, ~entries)
        sign = np.where(entries < 0, -1.0, 1.0)
        return cls(
            offsets_to_row_indices(offsets // 4),
            column,
            sign,
            table["count"].to_numpy(),
        )

    def dense(self, columns: np.ndarray, constant: float) -> np.ndarray:
        """Densify ``columns``, which must be ascending, and append a ``constant`` column."""
        matrix = np.zeros((len(self.copies), len(columns) + 1))
        mask = np.isin(self.column, columns)
        matrix[self.row[mask], np.searchsorted(columns, self.column[mask])] = self.sign[
            mask
        ]
        matrix[:, -1] = constant
        return matrix

    def column_sums(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the column sums, scaling each row by its weight and its number of copies."""
        return np.bincount(
            self.column, (weights * self.copies)[self.row] * self.sign, n_columns
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_weights(
    examples: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pairing_penalty: float,
    prior: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to log loss + ``pairing_penalty`` * squared logits of ``pair_diffs``.

    Features with a nonzero ``prior`` are exempt from selection, and a weak L2 penalty shrinks their
    weights towards it. The others are selected stepwise: each round adds the features that best
    explain the remaining false negatives, refits all weights with Newton's method, and prunes
    features that do not reduce the loss enough.
    """
    weights = np.append(prior, 0)
    is_candidate = prior == 0
    active = np.flatnonzero(prior)
    for _ in range(_SELECTION_ROUNDS):
        active_diffs = pair_diffs.dense(active, 0)
        objective = _LogisticObjective(
            examples.dense(active, 1),
            labels,
            examples.copies,
            2 * pairing_penalty * (active_diffs.T * pair_diffs.copies) @ active_diffs,
            np.append(prior[active], 0),
        )
        fitted = objective.pruned(objective.minimised(weights[[*active, -1]]))
        weights[[*active, -1]] = fitted
        probs = sigmoid(objective.inputs @ fitted)
        false_neg = examples.column_sums(labels * (1 - probs), len(prior))
        false_pos = examples.column_sums(~labels * probs, len(prior)) + _RIDGE_PENALTY
        gain = (
            (is_candidate & (false_neg > false_pos))
            * false_neg
            * np.log1p(false_neg / false_pos)
        )
        top_features = np.argsort(-gain, kind="stable")[: 1 + len(active) // 4]
        top_features = top_features[gain[top_features] > _FEATURE_COST]
        if not len(top_features):
            break
        is_candidate[top_features] = False
        active = np.union1d(np.flatnonzero(weights[:-1]), top_features)
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class _LogisticObjective:
    """The regularised log loss over a subset of features; the last column is the bias."""

    inputs: np.ndarray
    labels: np.ndarray
    copies: np.ndarray
    pairing: np.ndarray
    prior: np.ndarray

    def loss(self, weights: np.ndarray) -> float:
        """Return the log loss plus the logit pairing and L2 penalties."""
        logits = self.inputs @ weights
        prior_diff = weights - self.prior
        losses = np.logaddexp(0, np.where(self.labels, -logits, logits))
        return (
            losses @ self.copies
            + (
                weights @ self.pairing @ weights
                + _RIDGE_PENALTY * prior_diff @ prior_diff
            )
            / 2
        )

    def minimised(
        self, weights: np.ndarray, trainable: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Minimise the loss with damped Newton steps on the ``trainable`` weights."""
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(self.inputs @ weights)
            gradient = ((probs - self.labels) * self.copies) @ self.inputs
            gradient += self.pairing @ weights + _RIDGE_PENALTY * (weights - self.prior)
            hessian = (
                self.inputs.T * (probs * (1 - probs) * self.copies)
            ) @ self.inputs
            hessian += self.pairing + _RIDGE_PENALTY * np.eye(len(weights))
            step = np.zeros_like(weights)
            current_loss = self.loss(weights)
            step[trainable] = np.linalg.solve(
                hessian[trainable][:, trainable], gradient[trainable]
            )
            if step @ gradient < _CONVERGENCE_TOLERANCE:
                break
            while self.loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
        return weights

    def pruned(self, weights: np.ndarray) -> np.ndarray:
        """Zero weights that are negative or reduce the loss too little, lowest first, and refit."""
        for column in np.argsort(weights[:-1]):
            ablated = np.where(np.arange(len(weights)) == column, 0, weights)
            is_useful = (
                self.prior[column]
                or self.loss(ablated) - self.loss(weights) >= _FEATURE_COST
            )
            if weights[column] < 0 or not is_useful:
                weights = ablated
        return self.minimised(weights, np.append(weights[:-1] != 0, True))
