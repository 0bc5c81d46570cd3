"""ARMA coefficient estimation, the only step of ARIMA that cannot be expressed in SQL.

Residuals are ``e[t] = z[t] - drift - sum(ar[i] * z[t-i]) - sum(ma[j] * e[t-j])``, and 0 for the first
``WARM_UP`` values, so all candidates are scored on the same sample. The mean squared residual is minimised
exactly for pure AR models. Models with MA terms start from that solution and use damped Gauss-Newton steps
(conditional least squares; Box and Jenkins 1970). Arrays hold one series per row, left-padded with zeros to a
multiple of the block size. The padding stays zero in the recursion, so series of different lengths need no mask.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WARM_UP = 5
ORDERS = [(p, q) for p in range(WARM_UP + 1) for q in range(WARM_UP + 1 - p)]
MIN_RESIDUALS_PER_TERM = 4
# Convergence tolerance: a step that changes the AIC by less than this is too small to affect model selection.
MIN_AIC_GAIN = 0.01
# Safeguard against non-convergence only. A fit that reaches this limit is marked as not converged.
MAX_ITERATIONS = 2_000
# Series are optimised in large batches so that the few slow to converge share the per-iteration overhead. Each
# iteration processes the batch in slices that fit in the CPU cache.
VALUES_PER_STACK, VALUES_PER_SLICE = 2**19, 2**16
# Block size of the residual recursion. Must be at least the MA order.
BLOCK = 16
# DELAYS[i, j] is the lag from position i to position j within a block, or -1 if j precedes i.
DELAYS = np.maximum(np.arange(BLOCK) - np.arange(BLOCK)[:, None], -1)
FITS_SCHEMA = (
    "array<struct<p: int, q: int, n: bigint, drift: double, ar: array<double>, ma: array<double>,"
    " variance: double, shocks: array<double>, converged: boolean>>"
)


def fit_orders(values: str, with_drift: Column) -> Column:
    """Fit each of the ``ORDERS`` for which the ``values`` array has enough residuals, always including (0, 0).

    In each fit, ``n`` is the number of residuals and ``shocks`` holds the last ``q`` of them, newest first.
    """
    fits_type = to_arrow_type(DataType.fromDDL(FITS_SCHEMA))

    @F.arrow_udf(FITS_SCHEMA)
    def arma_fits(series: pa.Array, drift_flags: pa.Array) -> pa.Array:
        groups = defaultdict(list)
        fits = [[] for _ in range(len(series))]
        for row, (length, has_drift) in enumerate(
            zip(series.value_lengths().to_pylist(), drift_flags.to_pylist())
        ):
            if length <= WARM_UP:
                fits[row].append(
                    _fit_zero_order(series[row].values.to_numpy(), has_drift)
                )
            else:
                terms = min(WARM_UP, (length - WARM_UP) // MIN_RESIDUALS_PER_TERM)
                groups[length.bit_length(), terms, has_drift].append(row)
        for (length_bits, terms, has_drift), rows in groups.items():
            for batch in batched(rows, max(1, VALUES_PER_STACK >> length_bits)):
                arrays = [series[row].values.to_numpy() for row in batch]
                with np.errstate(all="ignore"):
                    for p in range(terms + 1):
                        for row, fit in zip(
                            cycle(batch),
                            fit_series_batch(
                                arrays, p, range(terms + 1 - p), has_drift
                            ),
                        ):
                            fits[row].append(fit)
        return pa.array(fits, fits_type)

    return arma_fits.asNondeterministic()(values, with_drift)


def fit_series_batch(
    series: list[np.ndarray], p: int, ma_orders: int | Sequence[int], with_drift: bool
) -> list[dict]:
    """Fit the same orders independently to each series in a batch. Runs on executors.

    All ``ma_orders`` are initialised from the same AR fit. Results are ordered by ``q``, then by series.
    """
    n_residuals = np.array([len(values) - WARM_UP for values in series])
    centres = np.array([values[0] * with_drift for values in series])
    length = n_residuals.max() + WARM_UP + -(n_residuals.max() + WARM_UP) % BLOCK
    z = np.zeros((len(series), length + WARM_UP))
    for row, values, centre in zip(z, series, centres):
        row[-len(values) :] = values - centre
    scales = np.abs(z).max(axis=1)
    z /= np.where(scales > 0, scales, 1)[:, None]

    # Stack the regressors, followed by the regression target.
    is_valid = np.arange(length, 0, -1) <= n_residuals[:, None]
    lagged = [z[:, WARM_UP - lag : -lag] for lag in range(1, p + 1)]
    signals = np.stack([is_valid * float(with_drift), *lagged, z[:, WARM_UP:]], axis=1)
    signals *= is_valid[:, None]
    slices = _batch_slices(len(series), length)
    ar_fit = np.vstack(
        [
            (signals[idx, -1:] @ np.linalg.pinv(signals[idx, :-1], rcond=1e-12))[:, 0]
            for idx in slices
        ]
    )

    fits = []
    for q in np.atleast_1d(ma_orders).tolist():
        coefs = np.pad(ar_fit, ((0, 0), (0, q)))
        unconverged = (
            set(_optimize_coefficients(coefs, signals, n_residuals).tolist())
            if q
            else ()
        )
        residuals = np.vstack(
            [
                _compute_residuals(coefs[idx], signals[idx]) * scales[idx, None]
                for idx in slices
            ]
        )
        ar = coefs[:, 1 : 1 + p]
        columns = {
            "n": n_residuals,
            "drift": coefs[:, 0] * scales + centres * (1 - ar.sum(axis=1)),
            "ar": ar,
            "ma": coefs[:, 1 + p :],
            "variance": np.vecdot(residuals, residuals) / n_residuals,
            "shocks": residuals[:, ::-1][:, :q],
        }
        for row, fit in enumerate(
            zip(*(column.tolist() for column in columns.values()))
        ):
            fits.append(
                {
                    "p": p,
                    "q": q,
                    **dict(zip(columns, fit)),
                    "converged": row not in unconverged,
                }
            )
    return fits


def _fit_zero_order(values: np.ndarray, with_drift: bool) -> dict:
    """Fit order (0, 0) to a series of at most ``WARM_UP`` values. As the only candidate, it needs no warm-up."""
    drift = values.mean() * with_drift
    fit = {
        "n": len(values),
        "drift": drift,
        "variance": np.mean((values - drift) ** 2),
        "converged": True,
    }
    return {"p": 0, "q": 0, "ar": [], "ma": [], "shocks": [], **fit}


def _batch_slices(count: int, length: int) -> list[slice]:
    slice_size = max(1, VALUES_PER_SLICE // length)
    return [slice(start, start + slice_size) for start in range(0, count, slice_size)]


def _optimize_coefficients(
    coefs: np.ndarray, signals: np.ndarray, n_residuals: np.ndarray
) -> np.ndarray:
    """Optimise ``coefs`` in place and return the indices of the series that did not converge.

    A step is accepted only if it lowers the residual sum of squares (RSS) and the model stays invertible.
    """
    (n_series, n_coefs), n_linear, length = (
        coefs.shape,
        signals.shape[1] - 1,
        signals.shape[2],
    )
    damping = np.full(n_series, 1e-2)
    rss = np.empty(n_series)
    products = np.empty((n_series, n_coefs, n_coefs + 1))
    for idx in _batch_slices(n_series, length):
        # The initial MA coefficients are zero, so no filtering is needed.
        unfiltered = signals[idx].copy()
        unfiltered[:, -1] = residuals = _compute_residuals(
            coefs[idx, :n_linear], unfiltered
        )
        rss[idx] = np.vecdot(residuals, residuals)
        products[idx] = _jacobian_products(unfiltered, residuals, n_coefs - n_linear)
    active = np.arange(n_series)
    for _ in range(MAX_ITERATIONS):
        hessian = products[active, :, :-1]
        neg_gradient = products[active, :, -1:]
        hessian += np.eye(n_coefs) * (damping[active, None, None] * hessian + 1e-12)
        trial_coefs = coefs[active] + np.linalg.solve(hessian, neg_gradient)[..., 0]
        current_rss = rss[active]
        trial_rss = np.empty(len(active))
        aic_gain = np.empty(len(active))
        accepted = _is_invertible(trial_coefs[:, n_linear:])
        for idx in _batch_slices(len(active), length):
            rows = active[idx]
            trial_residuals = _compute_residuals(trial_coefs[idx], signals[rows])
            trial_rss[idx] = np.vecdot(trial_residuals, trial_residuals)
            aic_gain[idx] = n_residuals[rows] * np.log(
                current_rss[idx] / trial_rss[idx]
            )
            if (needs_update := accepted[idx] & (aic_gain[idx] >= MIN_AIC_GAIN)).any():
                unfiltered = signals[rows[needs_update]]
                unfiltered[:, -1] = residuals = trial_residuals[needs_update]
                filtered = _invert_ma(
                    unfiltered, trial_coefs[idx][needs_update, n_linear:]
                )
                products[rows[needs_update]] = _jacobian_products(
                    filtered, residuals, n_coefs - n_linear
                )
        accepted &= aic_gain > 0
        coefs[active[accepted]], rss[active[accepted]] = (
            trial_coefs[accepted],
            trial_rss[accepted],
        )
        damping[active] *= np.where(accepted, 0.3, 5.0)
        active = active[
            np.isfinite(np.log(current_rss)) & ~(np.abs(aic_gain) < MIN_AIC_GAIN)
        ]
        if not len(active):
            break
    return active


def _jacobian_products(
    filtered: np.ndarray, residuals: np.ndarray, q: int
) -> np.ndarray:
    """Return the augmented normal-equation matrix ``[J.T @ J | J.T @ residuals]`` for each series.

    ``J`` is the negated Jacobian of the residuals. Its columns are the ``filtered`` regressors and, for the MA
    terms, lags of the filtered residuals.
    """
    n_series = len(filtered)
    n_linear = filtered.shape[1] - 1
    regressors = filtered[:, :-1, q:]
    residuals = residuals[:, None, q:]
    lags = sliding_window_view(filtered[:, -1, :-1], residuals.shape[2], axis=1)[
        :, ::-1
    ]
    result = np.empty((n_series, n_linear + q, n_linear + q + 1))
    result[:, :n_linear, :n_linear] = np.vecdot(
        regressors[:, :, None], regressors[:, None]
    )
    result[:, :n_linear, n_linear:-1] = cross_terms = np.vecdot(
        regressors[:, :, None], lags[:, None]
    )
    result[:, n_linear:, :n_linear] = cross_terms.mT
    result[:, n_linear:, n_linear:-1] = np.vecdot(lags[:, :, None], lags[:, None])
    result[:, :n_linear, -1], result[:, n_linear:, -1] = np.vecdot(
        regressors, residuals
    ), np.vecdot(lags, residuals)
    return result


def _compute_residuals(coefs: np.ndarray, signals: np.ndarray) -> np.ndarray:
    n_linear = signals.shape[1] - 1
    weights = np.ones((len(signals), 1, n_linear + 1))
    weights[:, 0, :-1] = -coefs[:, :n_linear]
    return _invert_ma(weights @ signals, coefs[:, n_linear:])[:, 0]


def _invert_ma(signals: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve ``y[t] = signal[t] - sum(ma[j] * y[t-j])`` for arrays of shape (series, signals, time).

    One matrix product solves every block from a zero initial state, and another adds the contribution of the
    previous block's final values. The small intermediate arrays put the series axis last to vectorise over it.
    """
    n_series, q = ma.shape
    if not q:
        return signals
    # Compute a block's response to each of the q preceding values. The last of these is the impulse response.
    basis = np.empty((q + BLOCK, q, n_series))
    feedback = np.ascontiguousarray(-ma.T[::-1])
    basis[:q] = np.eye(q)[..., None]
    for t in range(BLOCK):
        np.einsum("jis,js->is", basis[t : t + q], feedback, out=basis[t + q])
    impulse_response = np.zeros((n_series, BLOCK + 1))
    impulse_response[:, :-1] = basis[q - 1 : -1, -1].T
    y = signals.reshape(n_series, -1, BLOCK) @ impulse_response.take(DELAYS, axis=1)

    states = np.zeros((q, signals.shape[2] // BLOCK, signals.shape[1], n_series))
    states[:, 1:] = y.reshape(*signals.shape[:2], -1, BLOCK)[:, :, :-1, -q:].T
    _propagate_block_states(states[:, 1:], basis[-q:])
    y += np.ascontiguousarray(states.transpose(3, 0, 2, 1)).reshape(
        n_series, q, -1
    ).mT @ np.ascontiguousarray(basis[q:].T)
    return y.reshape(signals.shape)


def _propagate_block_states(states: np.ndarray, transition: np.ndarray) -> None:
    """Add the contribution of all earlier blocks to each block's final state, in place. Axis 1 indexes the blocks.

    A prefix scan merges pairs of blocks recursively, so the number of calls is logarithmic in the length.
    """
    if states.shape[1] < 2:
        return
    states[:, 1::2] += np.einsum("ijs,jbks->ibks", transition, states[:, :-1:2])
    _propagate_block_states(
        states[:, 1::2], np.einsum("ijs,jks->iks", transition, transition)
    )
    states[:, 2::2] += np.einsum("ijs,jbks->ibks", transition, states[:, 1:-1:2])


def _is_invertible(ma: np.ndarray) -> np.ndarray:
    """Return whether each MA polynomial is invertible, i.e. all reflection coefficients have magnitude below 1."""
    stable = np.ones(len(ma), dtype=bool)
    while ma.shape[1]:
        reflection, ma = ma[:, -1:], ma[:, :-1]
        stable &= np.abs(reflection[:, 0]) < 1
        ma = (ma - reflection * ma[:, ::-1]) / (1 - reflection**2)
    return stable
