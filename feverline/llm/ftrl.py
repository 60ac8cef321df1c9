"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A class index and a sparse feature vector. The indices in ``features`` must be unique."""

    label: int
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and an elastic-net penalty."""

    l1: float = 0.02
    l2: float = 0.01
    alpha: float = 2.0
    beta: float = 0.1
    epochs: int = 3
    seed: int = 0

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix. A weight is exactly 0 where ``abs(z) <= l1``."""
        z_accum, sq_grad_accum = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for idx in rng.permutation(len(examples)):
                label, features, values = examples[idx]
                z = z_accum.take(features, axis=0)
                sq_grad_sum = sq_grad_accum.take(features, axis=0)
                weights = self._leader(z, sq_grad_sum)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                sq_grad_accum[features] = new_sq_grad_sum = (
                    sq_grad_sum + gradient * gradient
                )
                sigma = (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum)) / self.alpha
                z_accum[features] = z + gradient - sigma * weights
        return self._leader(z_accum, sq_grad_accum)

    def _leader(self, z: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sum)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    As in Platt scaling, labels are smoothed with one pseudo-example so that a perfectly classified
    sample does not drive the temperature to 0. The loss is convex in the inverse temperature,
    which is found by bisection.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    target_logits = (1 - smoothing) * logits[
        np.arange(len(labels)), labels
    ] + smoothing * logits.mean(axis=1)
    low, high = 0.05, 20.0
    for _ in range(40):
        inv_temperature = (low * high) ** 0.5
        is_overconfident = (
            softmax(inv_temperature * logits) * logits
        ).sum() > target_logits.sum()
        low, high = (
            (low, inv_temperature) if is_overconfident else (inv_temperature, high)
        )
    return 1 / inv_temperature
