"""Linear models over hashed n-grams, fitted by stochastic gradient descent (SGD) on two sets of texts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from staytrail.llm.hashing import random_bits
from staytrail.llm.quality.ngrams import NUM_FEATURES, Features, features
from staytrail.llm.sampling import SampleSize, collect_sample_measurements
from staytrail.names import SEED

# Maps the margins of one batch from each sample to the derivatives of the loss with respect to those margins.
LossDerivativeFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

MarginFn = Callable[[Sequence[Features]], np.ndarray]

# A gradient represented as a linear combination: (feature vectors, coefficients).
Gradient = tuple[list[Features], np.ndarray]

# Returns one gradient per model, given the step number and each model's first-sample batch and current margin function.
GradientFn = Callable[[int, list[list[Features]], list[MarginFn]], list[Gradient]]

_STEPS = 200
_BATCH_ROWS = 128
_RATE = 2.0
_MOMENTUM = 0.9


def sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, probability: float) -> "LinearModel":
        return cls(
            np.zeros(NUM_FEATURES, np.float32),
            float(np.log(probability / (1 - probability))),
        )

    def margin(self, vector: Features) -> float:
        indices, values = vector
        return (
            float((self.weights.take(indices) * values).sum(dtype=np.float64))
            + self.bias
        )

    def probability(self, text: bytes) -> float:
        """Return the probability that the text is high quality, or 0 if it has no words."""
        return float(sigmoid(self.margin(features(text)))) if text.strip() else 0.0


@dataclass(frozen=True)
class Sample:
    """Feature vectors of sampled texts, their random sampling keys (``draws``), and the population's row count."""

    vectors: list[Features]
    draws: list[int]
    population: int

    @classmethod
    def of(cls, docs: DataFrame, size: SampleSize) -> "Sample":
        table, population = collect_sample_measurements(
            docs, size, features, "slots array<int>, values array<float>"
        )
        vectors = [
            (indices.values.to_numpy(), values.values.to_numpy())
            for indices, values in zip(*table.columns[1:])
        ]
        return cls(vectors, table["draw"].to_pylist(), population)

    def split(self, num_folds: int) -> tuple[list[Features], list[Features]]:
        """Split the vectors into those whose sampling key is a multiple of ``num_folds`` and the rest."""
        splits = [], []
        for vector, draw in zip(self.vectors, self.draws):
            splits[draw % num_folds != 0].append(vector)
        return splits


def logistic_slopes(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the derivative of the class-balanced log loss for each margin, with ``first`` as the positive class."""
    return -sigmoid(-first) / (2 * len(first)), sigmoid(second) / (2 * len(second))


def fit_linear_model(
    first: Sequence[Features],
    second: Sequence[Features],
    loss_derivative_fn: LossDerivativeFn,
    l2_penalty: float,
) -> LinearModel:
    """Fit a model on two non-empty samples by minimising the loss plus ``l2_penalty * ||weights||^2 / 2``."""

    def compute_gradients(
        step: int, first_batches: list[list[Features]], margin_fns: list[MarginFn]
    ) -> list[Gradient]:
        second_batch = _sample_batch(second, step, 1)
        margin_fn = margin_fns[0]
        return [
            (
                first_batches[0] + second_batch,
                np.concatenate(
                    loss_derivative_fn(
                        margin_fn(first_batches[0]), margin_fn(second_batch)
                    )
                ),
            )
        ]

    return run_gradient_descent([first], compute_gradients, l2_penalty)[0]


def run_gradient_descent(
    first_samples: Sequence[Sequence[Features]],
    gradient_fn: GradientFn,
    l2_penalty: float,
) -> list[LinearModel]:
    """Minimise each model's loss plus ``l2_penalty * ||weights||^2 / 2``, using loss gradients from ``gradient_fn``.

    Fits one model per entry in ``first_samples``. The models train in lockstep so they can share one pass over a batch.
    """
    states = [_DescentState(first, l2_penalty) for first in first_samples]
    for step in range(_STEPS):
        batches = [_sample_batch(first, step, 0) for first in first_samples]
        margin_fns = [state.margins() for state in states]
        for state, gradient in zip(
            states, gradient_fn(step, batches, margin_fns), strict=True
        ):
            state.advance(*gradient, rate=_RATE * (1 - step / _STEPS))
    return [state.model() for state in states]


def required_batch_count(num_texts: int) -> int:
    """Return the number of batches to split the texts into so that SGD, at one batch per step, covers them all."""
    return min(_STEPS, max(1, num_texts // _BATCH_ROWS))


class _DescentState:
    """Parameters and momentum state of one model during SGD.

    Features are centred on the first sample's mean so that they do not act as a second bias term. Centring is implicit,
    which keeps the vectors sparse.
    """

    def __init__(self, first: Sequence[Features], l2_penalty: float):
        self._centre, self._weights, self._speed = np.zeros(
            (3, NUM_FEATURES), np.float32
        )
        for indices, values in first:
            self._centre[indices] += values / len(first)
        self._penalty = l2_penalty
        self._bias = 0.0
        self._bias_speed = 0.0

    def margins(self) -> MarginFn:
        return partial(
            _margins, self._weights, self._bias, (self._weights * self._centre).sum()
        )

    def advance(
        self, batch: Sequence[Features], coefficients: np.ndarray, rate: float
    ) -> None:
        self._speed *= _MOMENTUM
        self._speed += self._penalty * self._weights
        self._speed -= float(coefficients.sum()) * self._centre
        for (indices, values), coefficient in zip(batch, coefficients.tolist()):
            self._speed[indices] += coefficient * values
        self._bias_speed = _MOMENTUM * self._bias_speed + coefficients.sum()
        self._weights -= rate * self._speed
        self._bias -= rate * self._bias_speed

    def model(self) -> LinearModel:
        return LinearModel(
            self._weights, float(self._bias - (self._weights * self._centre).sum())
        )


def _margins(
    weights: np.ndarray, bias: float, at_centre: float, vectors: Sequence[Features]
) -> np.ndarray:
    return (
        np.array([weights.take(indices) @ values for indices, values in vectors])
        + bias
        - at_centre
    )


def _sample_batch(vectors: Sequence[Features], *seed: int) -> list[Features]:
    return [
        vectors[index]
        for index in np.argsort(random_bits(len(vectors), SEED, *seed))[:_BATCH_ROWS]
    ]
