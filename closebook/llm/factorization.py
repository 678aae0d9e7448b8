"""A factorization machine for binary classification (Rendle, "Factorization machines", 2010).

Each feature has a linear weight and a low-dimensional latent vector. The dot product of two latent
vectors is the features' interaction weight, and the sum over all pairs takes only linear time.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from closebook.llm.ragged import Ragged

_INIT_SCALE = 0.05
# Keeps the first Adagrad updates small for rare features.
_DAMPING = 0.01


class Examples(NamedTuple):
    """Sparse feature rows: each row's distinct feature ids, with values in the same layout."""

    features: Ragged
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        values = Ragged(self.values, self.features.offsets)
        return type(self)(self.features.take(rows), values.take(rows).values)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adagrad on class-balanced mini-batches.

    The penalties (L1 on weights, group lasso on latent vectors) shrink uninformative features to
    exactly zero. Without them the model would overfit to rare words in individual texts. A zeroed
    vector never recovers, so its penalty is warmed up over the first half of the steps.
    """

    factors: int = 8
    steps: int = 600
    batch_rows: int = 64
    weight_rate: float = 4.0
    weight_penalty: float = 1e-4
    vector_rate: float = 0.3
    vector_penalty: float = 2e-3


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Examples,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> Self:
        """Fit the model by minimising logistic loss. Feature ids must be below `n_features`.

        If either class is missing, the model predicts the smoothed class 1 prior for every row.
        """
        class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
        weights = np.zeros(n_features, np.float32)
        if not all(map(len, class_rows)):
            odds = (len(class_rows[1]) + 1) / (len(class_rows[0]) + 1)
            return cls(
                float(np.log(odds)), weights, np.zeros((n_features, 1), np.float32)
            )

        rng = np.random.default_rng(0)
        vectors = (
            rng.standard_normal((n_features, config.factors), np.float32) * _INIT_SCALE
        )
        vectors[np.bincount(examples.features.values, minlength=n_features) == 0] = 0
        model = cls(0.0, weights, vectors)
        update_weights = _Adagrad(weights[:, None], config.weight_rate)
        update_vectors = _Adagrad(vectors, config.vector_rate)
        for step in range(1, config.steps + 1):
            batch_idx = np.hstack(
                [rng.choice(rows, config.batch_rows // 2) for rows in class_rows]
            )
            batch = examples.take(batch_idx)
            bias_grad, weight_grads, vector_grads = model.gradients(
                batch, labels[batch_idx]
            )
            model.bias -= bias_grad
            update_weights(batch.features.values, weight_grads, config.weight_penalty)
            penalty = config.vector_penalty * min(2 * step / config.steps, 1) ** 3
            update_vectors(batch.features.values, vector_grads, penalty)
        return model

    def gradients(self, examples: Examples, labels: np.ndarray) -> tuple:
        """Return mean-loss gradients for the bias and each row's feature weights and vectors."""
        predictions, terms, sums = self._forward(examples)
        errors = ((predictions - labels) / len(labels)).astype(np.float32)
        rows = examples.features.rows()
        weight_grads = (errors[rows] * examples.values)[:, None]
        return float(errors.sum()), weight_grads, weight_grads * (sums[rows] - terms)

    def predict(self, examples: Examples) -> np.ndarray:
        """Return the probability of class 1 for each row, assuming equal class priors."""
        return self._forward(examples)[0]

    def _forward(self, examples: Examples) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features, values = examples
        terms = self.vectors.take(features.values, axis=0) * values[:, None]
        sums = features.sum(terms)
        linear = features.sum(self.weights[features.values] * values)
        interactions = (_squared_norms(sums) - features.sum(_squared_norms(terms))) / 2
        logits = self.bias + linear.astype(np.float64) + interactions
        return (1 + np.tanh(logits / 2)) / 2, terms, sums


class _Adagrad:
    """Proximal Adagrad: updates `parameters` in place with per-row step sizes and shrinkage."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._squares = np.full(len(parameters), _DAMPING**2, np.float32)

    def __call__(
        self, features: np.ndarray, gradients: np.ndarray, penalty: float
    ) -> None:
        active_features, counts = np.unique(features, return_counts=True)
        order = np.argsort(features)
        summed_grads = Ragged.of_lengths(order, counts).sum(
            gradients.take(order, axis=0)
        )
        self._squares[active_features] += _squared_norms(summed_grads)
        step_size = self._rate / np.sqrt(self._squares[active_features])
        updated = self._parameters[active_features] - step_size[:, None] * summed_grads
        threshold = step_size * penalty
        shrink_factor = 1 - threshold / np.maximum(
            np.sqrt(_squared_norms(updated)), threshold
        )
        self._parameters[active_features] = updated * shrink_factor[:, None]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
