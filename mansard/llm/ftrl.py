"""Multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mansard.llm.kernels.character_grams import softmax

_TEMPERATURE_GRID = np.geomspace(0.05, 20, 241)


class TrainingExample(NamedTuple):
    """A sparse vector with unique feature indices, its class index and its sample weight."""

    features: np.ndarray
    values: np.ndarray
    label: int
    weight: float


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimiser with the per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are the elastic-net penalties. The L1 penalty leaves most weights at exactly 0.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[TrainingExample], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Train on the examples one at a time, in order, and return the ``(n_features, n_classes)`` weight matrix."""
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z, n = np.zeros((2, n_features, n_classes), np.float32)
        for features, values, label, sample_weight in list(examples) * self.epochs:
            z_active = z.take(features, axis=0)
            n_active = n.take(features, axis=0)
            weights = self._leader(z_active, n_active)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, sample_weight * errors)
            n[features] = n_updated = n_active + gradient**2
            z[features] = (
                z_active
                + gradient
                - (np.sqrt(n_updated) - np.sqrt(n_active)) / self.alpha * weights
            )
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus all regularisation terms."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the softmax temperature that minimises log-loss on held-out examples, or 1 if there are none.

    Targets use Laplace smoothing. Otherwise a held-out set with no errors would make the model overconfident.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return weights @ (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        )

    return float(min(_TEMPERATURE_GRID, key=log_loss))
