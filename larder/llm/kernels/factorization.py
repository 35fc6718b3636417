"""A second-order factorization machine on sets of terms (Rendle, 2010).

The parameters are stored in one matrix. Each term has a row with its linear weight followed by its
factors, and the first cell of an extra last row is the bias. The logit of a set is the bias, plus
its terms' weights, plus the dot product of the factors of every pair of its terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from larder.llm.kernels.batches import sizes_to_offsets, concat_ranges, segment_sums

# Decay rates of Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99

_FACTOR_INIT_SCALE = 0.03


def compute_logits(
    parameters: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the logit of each set of terms."""
    return _forward(parameters, terms, offsets)[0]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _forward(
    parameters: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return logits and factor sums. The pairwise term is (squared sum - sum of squares) / 2."""
    rows = parameters[:-1].copy()
    rows[:, 0] -= (rows[:, 1:] ** 2).sum(axis=1) / 2
    sums = np.stack(
        [segment_sums(column.take(terms), offsets) for column in rows.T.copy()], axis=1
    )
    return (
        parameters[-1, 0] + sums[:, 0] + (sums[:, 1:] ** 2).sum(axis=1) / 2,
        sums[:, 1:],
    )


@dataclass(frozen=True)
class Trainer:
    """Minimizes log loss with Adam, with an L1 penalty on all term parameters and L2 on the factors.

    Both penalties scale with the square root of a term's frequency, as chance correlations do. This
    drives uninformative terms to exactly zero, so they add no noise to the scores of long texts. The
    first pass skips the L1 penalty on the factors, which start too small to survive it.
    """

    factors: int = 4
    steps: int = 100
    batch_rows: int = 1024
    rate: float = 0.2
    factor_rate: float = 0.04
    penalty: float = 0.12
    factor_penalty: float = 0.4

    def start(self, n_terms: int, positive_rate: float) -> np.ndarray:
        """Initialize parameters to predict the base rate. Factors are random, as zeros never update."""
        shape = (n_terms + 1, self.factors + 1)
        parameters = np.random.default_rng(0).normal(0, _FACTOR_INIT_SCALE, shape)
        parameters[:, 0] = parameters[-1] = 0
        parameters[-1, 0] = np.log(positive_rate / (1 - positive_rate))
        return parameters

    def learn(
        self,
        parameters: np.ndarray,
        terms: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        data_fraction: float,
        pass_number: int,
    ) -> np.ndarray:
        """Train on a shard holding ``data_fraction`` of all examples and return the new parameters."""
        sizes = np.diff(offsets)
        n_terms = len(parameters) - 1
        weights = weights / weights.mean()
        l1 = self.penalty * np.sqrt(
            data_fraction * np.bincount(terms, minlength=n_terms)
        )
        l1 = np.outer(l1, [1] + [pass_number > 0] * self.factors)
        cooccurrences = np.bincount(terms, np.repeat(sizes, sizes), n_terms)
        l2 = self.factor_penalty * np.sqrt(data_fraction * cooccurrences)[:, None]
        learning_rates = np.array([self.rate] + [self.factor_rate] * self.factors)

        rng = np.random.default_rng(pass_number)
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, self.steps + 1):
            rows = rng.permutation(len(labels))[: self.batch_rows]
            batch = terms[concat_ranges(offsets[rows], sizes[rows])]
            gradient = _compute_gradient(
                parameters, batch, sizes[rows], labels[rows], weights[rows]
            )
            gradient *= len(labels) / len(rows)
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)

            gradient_rms = np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**step)) + 1e-3
            step_sizes = learning_rates * (1 - (step - 1) / self.steps) / gradient_rms
            parameters = parameters - step_sizes * first_moment / (1 - _MOMENTUM**step)
            thresholded = np.maximum(np.abs(parameters[:-1]) - step_sizes[:-1] * l1, 0)
            parameters[:-1] = np.sign(parameters[:-1]) * thresholded
            parameters[:-1, 1:] /= 1 + step_sizes[:-1, 1:] * l2
        return parameters


def _compute_gradient(
    parameters: np.ndarray,
    terms: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the weighted sum of log losses."""
    logits, factor_sums = _forward(parameters, terms, sizes_to_offsets(sizes))
    errors = (sigmoid(logits) - labels) * weights
    row_grads = [errors, *(errors * factor_sums.T)]
    term_grads = [
        np.bincount(terms, np.repeat(grad, sizes), len(parameters))
        for grad in row_grads
    ]
    gradient = np.stack(term_grads, axis=1, dtype=np.float64)
    gradient[:, 1:] -= gradient[:, :1] * parameters[:, 1:]
    gradient[-1, 0] = errors.sum()
    return gradient
