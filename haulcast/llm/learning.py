"""Flat weight storage and the Adam optimizer shared by the models."""

import math
from collections.abc import Mapping
from typing import Self

import numpy as np


class Weights:
    """Named weight arrays stored as views into one flat `vector`, zero-initialized by default."""

    def __init__(
        self, shapes: Mapping[str, tuple], vector: np.ndarray | None = None
    ) -> None:
        self.shapes = dict(shapes)
        end_offsets = np.cumsum(
            [math.prod(shape) for shape in shapes.values()]
        ).tolist()
        self._places = dict(
            zip(shapes, map(slice, [0, *end_offsets], end_offsets), strict=True)
        )
        self.vector = (np.zeros(end_offsets[-1]) if vector is None else vector).astype(
            np.float32
        )

    def __getitem__(self, name: str) -> np.ndarray:
        return self.vector[self._places[name]].reshape(self.shapes[name])

    def __setitem__(self, name: str, values: np.ndarray) -> None:
        self[name][...] = values

    @classmethod
    def random(
        cls, shapes: Mapping[str, tuple], scales: Mapping[str, float], seed: int
    ) -> Self:
        """Sample Gaussian weights with the standard deviations in `scales`. Other arrays stay 0."""
        weights = cls(shapes)
        rng = np.random.default_rng(seed)
        for name, scale in scales.items():
            weights[name] = rng.normal(0, scale, shapes[name])
        return weights


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates `vector` in place."""

    def __init__(
        self, vector: np.ndarray, beta1: float = 0.9, beta2: float = 0.99
    ) -> None:
        self._vector = vector
        self._momentum = beta1
        self._memory = beta2
        self._mean = np.zeros_like(vector)
        self._square = np.zeros_like(vector)
        self._steps = 0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        # The offset keeps the moments of unused weights from decaying to slow subnormal floats.
        gradient = gradient + 1e-15
        self._mean += (1 - self._momentum) * (gradient - self._mean)
        self._square += (1 - self._memory) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - self._memory**self._steps) / (
            1 - self._momentum**self._steps
        )
        self._vector -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-8)
        )
