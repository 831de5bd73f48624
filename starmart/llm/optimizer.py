"""Shared utilities for the small neural networks: flat parameter vectors and the Adam optimizer."""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

MOMENTUM = 0.9
VARIANCE_MOMENTUM = 0.99
EPSILON = 1e-8

Shapes = Mapping[str, tuple[int, ...]]


def allocate_flat_vector(shapes: Shapes, dtype: type = np.float32) -> np.ndarray:
    """Allocate a zero-filled flat vector large enough to hold arrays of all the given shapes."""
    return np.zeros(sum(map(math.prod, shapes.values())), dtype)


def unflatten_vector(vector: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Split a vector from `allocate_flat_vector` into reshaped views, exposed as named attributes."""
    parts = np.split(
        vector, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return SimpleNamespace(
        **{
            name: part.reshape(shapes[name])
            for name, part in zip(shapes, parts, strict=True)
        }
    )


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    out = np.multiply(values, 0.5, out=out)
    np.tanh(out, out=out)
    out += 1
    out *= 0.5
    return out


class Adam:
    """Adam optimizer that updates a parameter vector in place (Kingma and Ba, ICLR 2015)."""

    def __init__(self, parameters: np.ndarray):
        self.parameters, self.steps = parameters, 0
        self.mean = np.zeros_like(parameters)
        self.variance = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        # The offset keeps the moments of unused parameters from decaying into slow subnormal numbers.
        gradient = gradient + EPSILON**2
        self.mean += (1 - MOMENTUM) * (gradient - self.mean)
        self.variance += (1 - VARIANCE_MOMENTUM) * (gradient * gradient - self.variance)
        step_size = (
            learning_rate
            * math.sqrt(1 - VARIANCE_MOMENTUM**self.steps)
            / (1 - MOMENTUM**self.steps)
        )
        self.parameters -= step_size * self.mean / (np.sqrt(self.variance) + EPSILON)
