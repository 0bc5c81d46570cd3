"""Test neural network scoring and training jobs against a brute-force reference if exact, else by holdout error."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from kilocast.plans import scoring
from kilocast.sources.tables import (
    CSV_FILES,
    DAILY_DEMAND,
    DAILY_PAYLOADS,
    FEEDER_LOADS,
    SAVED_NETWORKS,
)
from tests import brute_force as brute
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("job", "name", "read", "scale"),
    [
        (scoring.rnn_batch_score, "rnn", brute.daily_series, 1),
        (scoring.conv_lstm_batch_score, "conv_lstm", brute.feeder_series, 200),
        (scoring.conv_bilstm_batch_score, "conv_bilstm", brute.feeder_series, 200),
    ],
)
def test_saved_network_scores_match_reference(spark, source, job, name, read, scale):
    network = brute.load_saved_network(source, name)
    expected = []
    for key, (times, values) in read(source).items():
        scores = brute.network_output(
            network["layers"], brute.sliding_windows(values, 30), scale
        )
        expected += [
            (key, time, network["network_id"], score)
            for time, score in zip(times[29:], scores)
        ]
    assert_rows_equal(job(spark, source), expected)


def full_batch_history(source):
    windows = np.vstack(
        [
            brute.sliding_windows(values, 31)
            for _, values in brute.daily_series(source).values()
        ]
    )
    x, y = windows[:, :-1], windows[:, -1:]
    layers = brute.load_saved_network(source, "dense")["layers"]
    parameters = [
        np.array(layer[param_name])
        for layer in layers
        for param_name in ("kernel", "bias")
    ]
    velocities = [0.0] * 4
    for epoch in range(10):
        hidden = np.maximum(x @ parameters[0] + parameters[1], 0)
        errors = hidden @ parameters[2] + parameters[3] - y
        yield epoch, len(y), np.mean(errors**2), np.abs(errors).mean()
        output_grad = 2 * errors / len(y)
        hidden_grad = output_grad @ parameters[2].T * (hidden > 0)
        gradients = [
            x.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad,
            output_grad.sum(axis=0),
        ]
        velocities = [
            0.9 * velocity - 0.001 * gradient
            for velocity, gradient in zip(velocities, gradients)
        ]
        parameters = [
            parameter + velocity for parameter, velocity in zip(parameters, velocities)
        ]
