"""A second-order factorization machine for binary classification (Rendle, "Factorization machines", 2010)."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from skystrata.llm.optimize import logistic_loss, minimize

_INIT_SCALE = 0.05
# Keeps the bias finite when all examples have the same label.
_BIAS_L2_PENALTY = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray, squared: bool = False) -> np.ndarray:
        """Return ``matrix @ vector``, squaring the matrix entries first if ``squared`` is true."""
        products = vector.take(self.columns) * (
            self._squares if squared else self.values
        )
        totals = np.zeros(self.shape[0])
        nonempty_rows = np.flatnonzero(np.diff(self._bounds))
        totals[nonempty_rows] = np.add.reduceat(products, self._bounds[nonempty_rows])
        return totals

    def add_transposed(
        self, totals: np.ndarray, vector: np.ndarray, squared: bool = False
    ) -> None:
        """Add ``matrix.T @ vector`` to ``totals`` in place, squaring the matrix entries first if ``squared`` is true."""
        products = np.repeat(vector.astype(totals.dtype), np.diff(self._bounds))
        products *= self._squares if squared else self.values
        np.add.at(totals, self.columns, products)

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.searchsorted(
            self.rows, np.arange(self.shape[0] + 1, dtype=self.rows.dtype)
        )

    @cached_property
    def _squares(self) -> np.ndarray:
        return self.values**2


class TrainingExamples(NamedTuple):
    """A batch of feature rows (``inputs``) with their ``labels`` and sample weights (``importance``)."""

    inputs: SparseRows
    labels: np.ndarray
    importance: np.ndarray


class RegularizationScales(NamedTuple):
    """The feature ``columns`` present in the training data, with regularization scales for their weights and factors."""

    columns: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


@dataclass(frozen=True)
class FactorizationMachine:
    """A linear model plus pairwise feature interactions, weighted by dot products of the columns of ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def blank(cls, n_features: int) -> "FactorizationMachine":
        return cls(
            0.0, np.zeros(n_features, np.float32), np.zeros((0, n_features), np.float32)
        )

    def fit(
        self,
        loss_fn: Callable[["FactorizationMachine"], Iterable[tuple[float, np.ndarray]]],
        scales: RegularizationScales,
        rank: int,
        l2_penalty: float,
        tolerance: float = 1e-4,
    ) -> "FactorizationMachine":
        """Minimize the total L2-regularized loss. ``loss_fn`` returns a model's loss and gradient per data partition.

        Training warm-starts from this model's bias and weights. ``rank`` is the number of factors per feature; 0 gives
        logistic regression. Features absent from the data affect only the penalty, so their parameters are zero.
        """
        n_active = len(scales.columns)
        param_scales = np.concatenate(
            [[1], scales.weights, np.tile(scales.factors, rank)], dtype=np.float32
        )
        penalties = np.insert(
            np.full((rank + 1) * n_active, l2_penalty, np.float32), 0, _BIAS_L2_PENALTY
        )

        def unpack(params: np.ndarray) -> "FactorizationMachine":
            coefficients = np.zeros((rank + 1, len(self.weights)), np.float32)
            for row, values in zip(
                coefficients, (params * param_scales)[1:].reshape(rank + 1, n_active)
            ):
                row[scales.columns] = values
            return FactorizationMachine(
                float(params[0]), coefficients[0], coefficients[1:]
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            partial_results = list(loss_fn(unpack(params)))
            penalty_grad = penalties * params
            loss = float(penalty_grad @ params) / 2 + sum(
                loss for loss, _ in partial_results
            )
            return loss, penalty_grad + param_scales * sum(
                gradient for _, gradient in partial_results
            )

        weights = self.weights[scales.columns] / scales.weights
        factors = np.random.default_rng(0).normal(0, _INIT_SCALE, rank * n_active)
        return unpack(
            minimize(
                objective,
                np.concatenate([[self.bias], weights, factors], dtype=np.float32),
                tolerance,
            )
        )

    def logits(self, inputs: SparseRows) -> np.ndarray:
        return self._forward(inputs)[0]

    def loss(
        self, batches: Iterable[TrainingExamples], columns: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the total logistic loss and its gradient for the bias and the weights and factors of ``columns``."""
        loss, bias_grad = 0.0, 0.0
        weight_grad, self_interaction = np.zeros((2, len(self.weights)), np.float32)
        factor_grad = np.zeros(self.factors.shape, np.float32)
        for inputs, labels, sample_weights in batches:
            inputs = replace(inputs, columns=inputs.columns.astype(np.intp))
            logits, factor_sums = self._forward(inputs)
            batch_loss, errors = logistic_loss(logits, labels, sample_weights)
            loss = loss + batch_loss
            bias_grad = bias_grad + errors.sum()
            inputs.add_transposed(weight_grad, errors)
            if factor_sums:
                inputs.add_transposed(self_interaction, errors, squared=True)
            for row, total in zip(factor_grad, factor_sums):
                inputs.add_transposed(row, errors * total)
        feature_grad = np.vstack(
            [weight_grad, factor_grad - self.factors * self_interaction]
        )
        return loss, np.insert(feature_grad.take(columns, axis=1), 0, bias_grad)

    def misses(
        self, batches: Iterable[TrainingExamples]
    ) -> tuple[list[float], np.ndarray]:
        """Return each example's weighted absolute error and, per feature, its sum over examples with that feature."""
        example_errors = []
        feature_errors = np.zeros(len(self.weights))
        for inputs, labels, sample_weights in batches:
            errors = abs(logistic_loss(self.logits(inputs), labels, sample_weights)[1])
            np.add.at(feature_errors, inputs.columns, errors[inputs.rows])
            example_errors += errors.tolist()
        return example_errors, feature_errors

    def _forward(self, inputs: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the logits and per-factor sums.

        Pairwise interactions are computed in linear time as the square of sums minus the sum of squares.
        """
        factor_sums = [inputs.times(row) for row in self.factors]
        interactions = sum(total**2 for total in factor_sums) - inputs.times(
            self._square_norms, squared=True
        )
        return self.bias + inputs.times(self.weights) + interactions / 2, factor_sums

    @cached_property
    def _square_norms(self) -> np.ndarray:
        return (self.factors**2).sum(axis=0)
