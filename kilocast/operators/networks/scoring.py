"""Batch inference over input windows with a single network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kilocast.operators.networks.layers import Room
from kilocast.operators.networks.model import Architecture, Network

# Inference batch sizes, chosen so that a layer's activations fit in the CPU cache.
SEQUENCE_BATCH = 128
DENSE_BATCH = 1024


def forecast(network: Network, window_col: str) -> Column:
    """Forecast the value following ``window_col`` in double precision, or return null if the window is too short.

    Networks with an output per time step use the last one. The weights are serialized in the task closure,
    since their size is fixed by the architecture.
    """
    architecture = network.architecture
    parameters = network.parameters

    @F.arrow_udf("double")
    def network_forecast(windows: pa.Array) -> pa.Array:
        forecasts = np.full(len(windows), np.nan)
        is_full = windows.value_lengths().to_numpy() == architecture.window
        matrix = (
            windows.filter(is_full)
            .flatten()
            .to_numpy()
            .reshape(-1, architecture.window)
        )
        forecasts[is_full] = score_windows(architecture, parameters, matrix)
        return pa.array(forecasts, mask=np.isnan(forecasts))

    return network_forecast(window_col)


def score_windows(
    architecture: Architecture, parameters: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return a forecast for each row of ``windows``. Runs on executors."""
    weights = architecture.split(parameters)
    workspace = Room(np.float64)
    batch_size = SEQUENCE_BATCH if architecture.reads_sequences else DENSE_BATCH
    forecasts = np.empty(len(windows))
    for i in range(0, len(windows), batch_size):
        forecasts[i : i + batch_size] = architecture.forecast(
            weights, windows[i : i + batch_size].T, workspace
        )
    return forecasts
