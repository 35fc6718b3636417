"""Multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

The state has two feature-by-class matrices: ``z``, the adjusted sum of all gradients, and
``n``, the sum of their squares. The weights are derived from these, and most are exactly zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-weight learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    batch_rows: int = 16

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the linearized past losses plus the elastic net penalty."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Update the state in place with one ordered pass over the sparse rows, and return it."""
        z, n = state
        for start in range(0, len(labels), self.batch_rows):
            batch_offsets = offsets[start : start + self.batch_rows + 1]
            entries = slice(batch_offsets[0], batch_offsets[-1])
            rows = np.arange(len(batch_offsets) - 1)
            active, columns = np.unique(features[entries], return_inverse=True)
            batch = np.zeros((len(rows), len(active)), values.dtype)
            batch[np.repeat(rows, np.diff(batch_offsets)), columns] = values[entries]

            weights = self.weights(z[active], n[active])
            errors = softmax(batch @ weights)
            errors[rows, labels[start : start + len(rows)]] -= 1
            gradient = batch.T @ errors
            new_n = n[active] + gradient**2
            z[active] += (
                gradient - (np.sqrt(new_n) - np.sqrt(n[active])) / self.alpha * weights
            )
            n[active] = new_n
        return state
