"""Least squares, ridge and lasso solvers for :mod:`kilocast.operators.regression`.

A solver computes weights for standardised features from a key's merged summary statistics. The
intercept is never penalised, and constant features get a weight of 0.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

# Relative tolerance below which a column's variation or linear independence is treated as floating-point noise.
NOISE_TOLERANCE = 1e-10
LASSO_TOLERANCE = 1e-13


class Moments:
    """First and second moments of the training examples, computed from the R factor of ``[1, features, label]``.

    For weights ``w`` of the standardised non-constant features, the mean squared error is
    ``|label - design @ w|^2``.
    """

    def __init__(self, count: int, r_factor: np.ndarray):
        means = r_factor[0, 1:] / r_factor[0, 0]
        centred = r_factor[1:, 1:] / np.sqrt(count)
        stddevs = np.hypot.reduce(centred, axis=0)
        has_variance = stddevs > NOISE_TOLERANCE * np.abs(means)
        self.means = means[:-1]
        self.label_mean = means[-1]
        self.varies = has_variance[:-1]
        self.deviations = stddevs[:-1][self.varies]
        self.design = centred[:, :-1][:, self.varies] / self.deviations
        self.label = centred[:, -1] * has_variance[-1]
        self.label_deviation = stddevs[-1] * has_variance[-1]

    def in_original_units(self, scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Undo standardisation and return the bias and the weights of all features."""
        weights = np.zeros(len(self.means))
        weights[self.varies] = scaled_weights / self.deviations
        return self.label_mean - weights @ self.means, weights

    def mse(self, scaled_weights: np.ndarray) -> float:
        """Return the mean squared error on the training examples."""
        residual = self.label - self.design @ scaled_weights
        return residual @ residual


Solver = Callable[[Moments], Iterator[tuple[float, np.ndarray]]]


def least_squares(moments: Moments) -> Iterator[tuple[float, np.ndarray]]:
    """Solve ordinary least squares. Yields nothing unless the solution is unique."""
    weights, _, rank, _ = np.linalg.lstsq(
        moments.design, moments.label, rcond=NOISE_TOLERANCE
    )
    if rank == len(moments.means):
        yield 0.0, weights


def ridge(reg_param: float) -> Solver:
    """Minimise ``mse + reg_param / sd(label) * sum((weight * sd(feature))^2)``, as Spark MLlib does."""

    def solve(moments: Moments) -> Iterator[tuple[float, np.ndarray]]:
        num_features = moments.design.shape[1]
        shrinkage = np.sqrt(reg_param / (moments.label_deviation or 1.0)) * np.eye(
            num_features
        )
        design = np.vstack([moments.design, shrinkage])
        label = np.append(moments.label, np.zeros(num_features))
        yield reg_param, np.linalg.lstsq(design, label, rcond=NOISE_TOLERANCE)[0]

    return solve


def lasso(reg_params: Sequence[float]) -> Solver:
    """Minimise ``mse / 2 + reg_param * sum(|weight * sd(feature)|)`` for each value in ``reg_params``."""

    def solve(moments: Moments) -> Iterator[tuple[float, np.ndarray]]:
        gram = moments.design.T @ moments.design
        xty = moments.design.T @ moments.label
        for reg_param in reg_params:
            if reg_param == 0 or not len(xty):
                yield reg_param, np.linalg.lstsq(
                    moments.design, moments.label, rcond=NOISE_TOLERANCE
                )[0]
            else:
                yield reg_param, _solve_lasso_active_set(gram, xty, reg_param)

    return solve


def _solve_lasso_active_set(
    gram: np.ndarray, xty: np.ndarray, reg_param: float
) -> np.ndarray:
    """Solve the lasso exactly with an active-set method (Osborne, Presnell and Turlach 2000).

    Lag features are so correlated that coordinate descent would need thousands of sweeps for this precision.
    """
    num_features = len(xty)
    gram = gram + LASSO_TOLERANCE * np.eye(num_features)
    weights = np.zeros(num_features)
    signs = np.zeros(num_features)
    is_sign_feasible = True
    for _ in range(100 * num_features):
        if is_sign_feasible:
            neg_gradient = np.where(signs == 0, xty - gram @ weights, 0.0)
            entering = np.abs(neg_gradient).argmax()
            if (
                abs(neg_gradient[entering])
                <= reg_param + LASSO_TOLERANCE * np.abs(xty).max()
            ):
                break
            signs[entering] = np.sign(neg_gradient[entering])
        active = np.flatnonzero(signs)
        candidate = np.zeros(num_features)
        candidate[active] = np.linalg.solve(
            gram[active][:, active], xty[active] - reg_param * signs[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        is_sign_feasible = not len(sign_flips)
        if is_sign_feasible:
            weights = candidate
        else:
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            weights += step_sizes.min() * (candidate - weights)
            leaving = sign_flips[step_sizes.argmin()]
            weights[leaving] = signs[leaving] = 0.0
    return weights
