"""Brute-force reference models, implemented from their definitions independently of the library."""

from datetime import date

import numpy as np

from kilocast.sources.series_sql import DAILY_POINTS_SQL
from tests.support import run_sql

EVAL_START = date(2020, 4, 1)


def load_series(source: str, rows_sql: str) -> dict[int, tuple[list, np.ndarray]]:
    """Load the times and values per key from a query that selects ``key``, ``time`` and ``value``."""
    sql = f"SELECT key, list(time ORDER BY time) AS t, list(value ORDER BY time) AS v FROM ({rows_sql}) GROUP BY key"
    return {
        row["key"]: (row["t"], np.array(row["v"]))
        for row in run_sql(source, sql).to_pylist()
    }


def daily_series(source: str) -> dict[int, tuple[list[date], np.ndarray]]:
    rows_sql = "SELECT DISTINCT zone_id AS key, times AS time, demand / 1e6 AS value FROM daily_demand"
    return load_series(source, f"{rows_sql} WHERE demand IS NOT NULL")


def feed_series(source: str) -> dict[int, tuple[list[date], np.ndarray]]:
    rows_sql = (
        "SELECT zone_id AS key, times AS time, demand / 1e6 AS value FROM newest_points"
    )
    return load_series(source, f"WITH {DAILY_POINTS_SQL} {rows_sql}")


def feeder_series(source: str) -> dict[int, tuple[list[int], np.ndarray]]:
    rows_sql = "SELECT feeder_id AS key, day_no AS time, load_mw::DOUBLE AS value FROM feeder_loads"
    return load_series(source, f"{rows_sql} WHERE load_mw IS NOT NULL")


def history_length(times: list[date]) -> int:
    return sum(time < EVAL_START for time in times)


def sliding_windows(values: np.ndarray, size: int) -> np.ndarray:
    return np.array(
        [values[end - size : end] for end in range(size, len(values) + 1)]
    ).reshape(-1, size)


def examples(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    windows = sliding_windows(values, size + 1)
    return windows[:, :-1], windows[:, -1]


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Return the least-squares intercept and weights, or None if there is no unique solution."""
    if len(x) == 0:
        return None
    solution, _, rank, _ = np.linalg.lstsq(add_intercept(x), y, rcond=1e-12)
    return solution if rank == len(solution) else None


def lag_features(times: list[date], values: np.ndarray) -> np.ndarray:
    """Build the day-of-week and 20 lag features, with NaN for missing lags."""
    lags = [
        [values[row - lag] if row >= lag else np.nan for lag in range(1, 21)]
        for row in range(len(values))
    ]
    return np.column_stack(
        [[time.isoweekday() % 7 + 1 for time in times], np.reshape(lags, (-1, 20))]
    )


def lasso(datasets: list[tuple[np.ndarray, np.ndarray]], l1: float) -> list[np.ndarray]:
    """Return the lasso intercept and weights for each dataset, fitted by batched coordinate descent."""
    std_devs = [
        np.where(np.ptp(x, axis=0) > 1e-12, x.std(axis=0), np.inf) for x, _ in datasets
    ]
    scaled = [
        ((x - x.mean(axis=0)) / sd, y - y.mean())
        for (x, y), sd in zip(datasets, std_devs)
    ]
    if l1 == 0:
        weights = [np.linalg.lstsq(z, y, rcond=1e-10)[0] for z, y in scaled]
    else:
        gram = np.array([z.T @ z / len(z) for z, _ in scaled])
        target_cov = np.array([z.T @ y / len(z) for z, y in scaled])
        weights, prev_weights = np.zeros_like(target_cov), np.inf
        while np.abs(weights - prev_weights).max() > 1e-15:
            prev_weights = weights.copy()
            for j in range(target_cov.shape[1]):
                rho = (
                    target_cov[:, j]
                    - (gram[:, j] * weights).sum(axis=1)
                    + gram[:, j, j] * weights[:, j]
                )
                weights[:, j] = np.sign(rho) * np.maximum(np.abs(rho) - l1, 0)
    unscaled = [coef / sd for coef, sd in zip(weights, std_devs)]
    return [
        np.append(y.mean() - x.mean(axis=0) @ coef, coef)
        for (x, y), coef in zip(datasets, unscaled)
    ]


def arma_residuals(z: np.ndarray, drift: float, ar, ma) -> np.ndarray:
    z, residuals = list(z), [0.0] * 5
    for t in range(5, len(z)):
        ar_prediction = drift + sum(a * z[t - i] for i, a in enumerate(ar, 1))
        residuals.append(
            z[t]
            - ar_prediction
            - sum(m * residuals[t - j] for j, m in enumerate(ma, 1))
        )
    return np.array(residuals[5:])


def load_saved_network(source: str, name: str) -> dict:
    sql = f"SELECT * FROM saved_networks WHERE model_name = '{name}' ORDER BY saved_at DESC, network_id DESC"
    return run_sql(source, sql).to_pylist()[0]


def network_output(layers: list[dict], x: np.ndarray, scale: float = 1) -> np.ndarray:
    """Run a forward pass to forecast each window in ``x``, with examples on axis 0 and time on axis 1."""
    for layer in layers:
        kernel, recurrent, bias = (
            np.array(layer[param]) for param in ("kernel", "recurrent", "bias")
        )
        if layer["kind"] == "dense":
            x = (x if x.ndim == 2 else x[:, -1]) @ kernel + bias
            x = x if layer is layers[-1] else np.maximum(x, 0)
        elif layer["kind"] == "conv":
            padded = np.pad(x, ((0, 0), (len(kernel) - 1, 0)))
            steps = [
                padded[:, t : t + len(kernel)] @ kernel + bias
                for t in range(x.shape[1])
            ]
            x = np.maximum(np.stack(steps, axis=1), 0)
        elif layer["kind"] == "rnn":
            states = [np.zeros((len(x), len(bias)))]
            for step in np.atleast_3d(x).swapaxes(0, 1):
                states.append(np.tanh(step @ kernel + states[-1] @ recurrent + bias))
            x = np.stack(states[1:], axis=1)
        elif layer["kind"] == "lstm":
            lstm_input, x = x, _lstm(x, kernel, recurrent, bias)
        else:
            x = np.concatenate(
                [x, _lstm(lstm_input[:, ::-1], kernel, recurrent, bias)[:, ::-1]],
                axis=2,
            )
    return x[:, 0] * scale


def _lstm(
    x: np.ndarray, kernel: np.ndarray, recurrent: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-z))

    cell = np.zeros((len(x), len(recurrent)))
    outputs = [cell]
    for step in x.swapaxes(0, 1):
        i, f, g, o = np.split(step @ kernel + outputs[-1] @ recurrent + bias, 4, axis=1)
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        outputs.append(sigmoid(o) * np.tanh(cell))
    return np.stack(outputs[1:], axis=1)
