"""Numerical optimization of smooth loss functions."""

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logistic_loss(
    logits: np.ndarray, targets: ArrayLike, sample_weights: ArrayLike = 1
) -> tuple[float, np.ndarray]:
    """Return the weighted sum of binary cross-entropy losses and its gradient with respect to the logits."""
    losses = np.logaddexp(0, logits) - targets * logits
    return float((sample_weights * losses).sum()), sample_weights * (
        sigmoid(logits) - targets
    )


def minimize(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-7, max_steps: int = 2000
) -> np.ndarray:
    """Run L-BFGS until the relative loss improvement is within ``tolerance``; warn if ``max_steps`` is reached first.

    ``objective`` returns the loss and its gradient.
    """
    params, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + _SUFFICIENT_DECREASE * (
            step @ gradient
        ):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= tolerance * max(loss, 1):
            return params
    warnings.warn(f"the loss was still falling after {max_steps} steps", stacklevel=2)
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``vector`` using the (step, gradient difference) pairs in ``history``."""
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - grad_diff @ vector / (step @ grad_diff))
    return vector
