"""Gradient descent with Adam (Kingma and Ba, 2015)."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


class Adam:
    """Adam optimiser over a copy of ``weights``. The learning rate decays linearly from ``rate`` over ``n_steps``."""

    def __init__(self, weights: Mapping[str, np.ndarray], rate: float, n_steps: int):
        self.weights = {name: value.copy() for name, value in weights.items()}
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._rate = rate
        self._n_steps = n_steps
        self._taken = 0

    def step(
        self,
        grads: Mapping[str, np.ndarray],
        l1_penalties: Mapping[str, float] | None = None,
    ) -> None:
        """Apply one Adam update, then soft-threshold the weights listed in ``l1_penalties``."""
        learning_rate = self._rate * (1 - self._taken / self._n_steps)
        self._taken += 1
        learning_rate *= (1 - _MEMORY**self._taken) ** 0.5
        for name, grad in grads.items():
            weight = self.weights[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            grad = grad.astype(weight.dtype, copy=False)
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _MEMORY) * (grad * grad - second_moment)
            step_sizes = learning_rate / (np.sqrt(second_moment) + 1e-8)
            weight -= step_sizes * first_moment / (1 - _MOMENTUM**self._taken)
            if l1_penalties and name in l1_penalties:
                weight -= np.clip(
                    weight,
                    -step_sizes * l1_penalties[name],
                    step_sizes * l1_penalties[name],
                )
