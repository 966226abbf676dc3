"""A second-order factorization machine (Rendle, 2010) over binary features."""

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 256
_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.1
_INIT_SCALE = 0.1


@dataclass
class FactorizationMachine:
    """Models log odds as the sum of a bias, feature weights and pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities for a binary feature matrix.

        The square-of-sums identity computes all pairwise interactions in linear time.
        """
        adjusted_weights = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        interactions = 0.5 * np.square(features @ self.factors).sum(axis=1)
        return np.exp(
            -np.logaddexp(0, -(self.bias + features @ adjusted_weights + interactions))
        )

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        errors = (self.probabilities(features) - labels) / len(labels)
        weight_grad = errors @ features
        interaction_grad = features.T @ (errors[:, None] * (features @ self.factors))
        return [
            errors.sum(keepdims=True),
            weight_grad,
            interaction_grad - weight_grad[:, None] * self.factors,
        ]


class _ProximalAdagrad:
    """Row-wise Adagrad optimizer with a proximal step that shrinks each row towards zero."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self._rows = params if params.ndim == 2 else params[:, None]
        self._rate = learning_rate
        self._energy = np.full((len(params), 1), 1e-6, params.dtype)

    def step(self, gradient: np.ndarray, penalty: np.ndarray | float) -> None:
        gradient = gradient.reshape(self._rows.shape)
        self._energy += np.square(gradient).mean(axis=1, keepdims=True)
        step_sizes = self._rate / np.sqrt(self._energy)
        self._rows -= step_sizes * gradient
        norms = np.linalg.norm(self._rows, axis=1, keepdims=True)
        self._rows *= np.maximum(1 - step_sizes * penalty / np.maximum(norms, 1e-12), 0)


def _apply_dropout(packed: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply 50% feature dropout to every other row to prevent co-adaptation."""
    keep_mask = rng.integers(256, size=packed.shape, dtype=np.uint8)
    keep_mask[::2] = 255
    return packed & keep_mask


def fit(
    packed: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    rank: int,
    steps: int,
    sparsity: float,
) -> FactorizationMachine:
    """Fit a model on binary features packed with ``numpy.packbits``. Training is deterministic.

    A group lasso penalty zeroes the weights and factors of uninformative features, and is scaled by
    each feature's gradient noise. Factors are only penalized after the first quarter of the steps,
    since they cannot recover once they are all zero.
    """
    rng = np.random.default_rng(0)
    factors = rng.normal(0, _INIT_SCALE / np.sqrt(max(rank, 1)), (num_features, rank))
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    model = FactorizationMachine(
        np.float32([prior]),
        np.zeros(num_features, np.float32),
        factors.astype(np.float32),
    )
    if not num_features:
        return model
    feature_counts = sum(
        np.unpackbits(
            packed[start : start + _BATCH_ROWS], axis=1, count=num_features
        ).sum(axis=0)
        for start in range(0, len(labels), _BATCH_ROWS)
    )
    penalty = (sparsity * np.sqrt(feature_counts) / len(labels)).astype(np.float32)[
        :, None
    ]
    bias_optimizer = _ProximalAdagrad(model.bias, _LEARNING_RATE)
    weight_optimizer = _ProximalAdagrad(model.weights, _LEARNING_RATE)
    factor_optimizer = _ProximalAdagrad(model.factors, _FACTOR_LEARNING_RATE)
    for step in range(steps):
        indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = np.unpackbits(
            _apply_dropout(packed[indices], rng), axis=1, count=num_features
        )
        bias_grad, weight_grad, factor_grad = model.gradients(
            np.float32(batch), labels[indices]
        )
        bias_optimizer.step(bias_grad, 0.0)
        weight_optimizer.step(weight_grad, penalty)
        if rank:
            factor_optimizer.step(factor_grad, penalty * (4 * step >= steps))
    return model
