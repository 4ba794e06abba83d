"""Adam optimizer (Kingma and Ba, 2015), used to train the models in this package."""

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Adam optimizer that updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one optimization step, changing each parameter by roughly ``learning_rate``."""
        self._steps += 1
        self._mean += (1 - _BETA1) * (gradient - self._mean)
        self._square += (1 - _BETA2) * (gradient * gradient - self._square)
        learning_rate *= (1 - _BETA2**self._steps) ** 0.5 / (1 - _BETA1**self._steps)
        self.parameters -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-8)
