import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from kilocast.operators.networks import model
from kilocast.operators.networks.descent import MomentumTrainer, TrainingConfig
from kilocast.operators.networks.layers import LAYERS, Room
from kilocast.operators.networks.model import Network
from kilocast.operators.networks.scoring import score_windows
from kilocast.operators.series import Layout, with_position
from kilocast.sources.models import ModelStore
from tests import brute_force as brute

ARCHITECTURES = {
    "linear": model.linear_unit(4),
    "dense": model.dense(4),
    "rnn": model.stacked_rnn(5, 3, head_units=4),
    "scaled rnn": model.stacked_rnn(5, 3, output_scale=3.0),
    "conv lstm": model.conv_lstm(6, taps=3, units=3),
    "conv bilstm": model.conv_lstm(6, taps=4, bidirectional=True, units=2),
}
LAYOUT = Layout(("key",), "time")
SERIES = {
    1: np.sin(np.arange(700) / 3),
    2: np.cos(np.arange(41.0)),
    3: np.ones(5),
    4: np.ones(4),
}
RECIPE = TrainingConfig(batch_size=4, rate=0.01, sync_every=10)


@pytest.mark.parametrize("loss", ["squared", "huber"])
@pytest.mark.parametrize("name", ARCHITECTURES)
def test_gradients_match_finite_differences(name, loss):
    architecture = ARCHITECTURES[name]
    config = TrainingConfig(loss)
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, architecture.size)
    examples = rng.normal(size=(architecture.window + 1, 5))
    trainer = MomentumTrainer(
        architecture, config, parameters, np.zeros_like(parameters)
    )
    trainer.errors(examples, with_gradient=True)

    def compute_loss(point: np.ndarray) -> float:
        return config.losses(
            MomentumTrainer(architecture, config, point, point).errors(examples)
        ).mean()

    steps = np.eye(len(parameters)) * 1e-6
    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    assert trainer.gradient == pytest.approx(
        numerical_gradient, abs=1e-7 * np.abs(numerical_gradient).max()
    )


def test_lstm_weight_initialization():
    architecture = ARCHITECTURES["conv lstm"]
    layer = architecture.layers[1]
    weights = architecture.split(architecture.initial_parameters(1))[1]
    kernel, recurrent, bias = layer.parts(weights)
    assert np.abs(kernel).max() <= np.sqrt(6 / 15)
    assert recurrent @ recurrent.T == pytest.approx(np.eye(3))
    assert list(bias[0]) == [0] * 3 + [1] * 3 + [0] * 6


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_network_save_load_round_trip_is_exact(spark, tmp_path, name):
    store = ModelStore(spark, str(tmp_path))
    architecture = ARCHITECTURES[name]
    assert store.load_network("own") is None
    parameters, velocity = np.random.default_rng(1).normal(size=(2, architecture.size))
    network = Network(
        architecture,
        parameters,
        velocity,
        (model.EpochMetrics(0, 0.1, 7, None, None),),
        last_batch=3,
    )
    store.save_network("own", Network.untrained(model.dense(9), 1))
    store.save_network("own", network)
    loaded = store.load_network("own")
    assert (loaded.architecture, loaded.history, loaded.last_batch) == (
        architecture,
        network.history,
        3,
    )
    assert np.array_equal([loaded.parameters, loaded.velocity], [parameters, velocity])


def measure_peak_bytes(action) -> int:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_warm_step_bytes(
    architecture: model.Architecture, batch_size: int, *stack_shape: int
) -> int:
    parameters = np.tile(
        architecture.initial_parameters(1).astype(np.float32), (*stack_shape, 1)
    )
    trainer = MomentumTrainer(
        architecture,
        TrainingConfig(max_gradient=1e9),
        parameters,
        np.zeros_like(parameters),
    )
    examples = np.random.default_rng(0).random(
        (*stack_shape, architecture.window + 1, batch_size), np.float32
    )
    trainer.step(examples, 1e-8)
    return measure_peak_bytes(lambda: trainer.step(examples, 1e-8))


def test_bidirectional_network_reuses_buffers_across_batches():
    assert (
        measure_warm_step_bytes(model.conv_lstm(30, taps=5, bidirectional=True), 128)
        < 3e6
    )


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_no_state_leaks_between_batches(name):
    architecture = ARCHITECTURES[name]
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, architecture.size)
    reused = MomentumTrainer(architecture, RECIPE, parameters, parameters)
    for batch_size in (5, 2, 9, 1, 9):
        examples = rng.normal(size=(architecture.window + 1, batch_size))
        fresh = MomentumTrainer(architecture, RECIPE, parameters, parameters)
        assert np.array_equal(
            *(
                trainer.errors(examples, with_gradient=True)
                for trainer in (reused, fresh)
            )
        )
        assert np.array_equal(reused.gradient, fresh.gradient)


def test_dense_network_stack_step_does_not_copy_gradients():
    architecture, num_networks = model.dense(30), 64
    assert (
        measure_warm_step_bytes(architecture, 16, num_networks)
        < num_networks * architecture.size * 4 / 2
    )


def test_network_stack_clips_only_gradients_above_max_norm():
    trainer = MomentumTrainer(
        model.linear_unit(1),
        TrainingConfig(max_gradient=1.0),
        *np.zeros((2, 3, 2), np.float32)
    )
    with np.errstate(over="ignore"):
        trainer.update(np.array([[0.3, 0.4], [3, 4], [3e30, 4e30]], np.float32), 1.0)
    assert -trainer.parameters == pytest.approx(
        np.array([[0.3, 0.4], [0.6, 0.8], [0.6, 0.8]])
    )


def test_dead_unit_velocity_decays_to_zero():
    trainer = MomentumTrainer(
        model.linear_unit(1), RECIPE, *np.ones((2, 2), np.float32)
    )
    for _ in range(1200):
        trainer.update(np.array([0, 1e-9], np.float32), 1.0)
    assert trainer.velocity[0] == 0 and trainer.velocity[1] == pytest.approx(-1e-8)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("level", [1.0, 1e6])
def test_lstm_scoring_bounds_memory_and_matches_reference_even_with_saturated_gates(
    level,
):
    network = Network.untrained(model.conv_lstm(30, taps=5, bidirectional=True), 1)
    windows = np.random.default_rng(0).normal(0, level, (300, 30))
    scores = []
    assert (
        measure_peak_bytes(
            lambda: scores.extend(
                score_windows(network.architecture, network.parameters, windows)
            )
        )
        < 6e6
    )
    with np.errstate(over="ignore"):
        assert scores == pytest.approx(
            brute.network_output(network.to_document()["layers"], windows, 200),
            abs=1e-9,
        )


def test_rnn_step_does_not_copy_hidden_states():
    window, units, batch_size = 20, 40, 128
    assert (
        measure_warm_step_bytes(model.stacked_rnn(window, units), batch_size)
        < window * units * batch_size * 4 / 2
    )


@pytest.mark.parametrize(("kind", "blocks"), [("rnn", 1), ("lstm", 4)])
def test_recurrent_layer_allocates_buffers_on_first_batch_only(
    monkeypatch, kind, blocks
):
    rng = np.random.default_rng(0)
    buffers = Room(np.float64)
    requested = []
    get_buffer = Room.__call__
    weights = rng.normal(size=(2, 3 + 4 + 1, blocks * 4))
    x = rng.normal(size=(6, 2, 3, 5))

    def run_step() -> list[np.ndarray]:
        (y, backward), gradient = LAYERS[kind](weights, x, buffers), np.zeros_like(
            weights
        )
        return [y.copy(), backward(np.ones_like(y), gradient, True).copy(), gradient]

    first_result = run_step()
    monkeypatch.setattr(
        Room,
        "__call__",
        lambda self, name, *shape: requested.append(name)
        or get_buffer(self, name, *shape),
    )
    assert all(map(np.array_equal, first_result, run_step())) and not requested


def test_lstm_stack_timestep_outputs_and_input_gradient_are_contiguous():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(2, 3 + 4 + 1, 4 * 4))
    x = rng.normal(size=(6, 2, 3, 5))
    y, backward = LAYERS["lstm"](weights, x, Room(np.float64))
    for values in (*y, backward(np.ones_like(y), np.zeros_like(weights), True)):
        start, end = np.lib.array_utils.byte_bounds(values)
        assert end - start == values.nbytes


@pytest.mark.parametrize("batch_size", [2, 3, 4, 32])
def test_lstm_stack_matches_single_network_errors_and_gradient_even_for_small_batches(
    batch_size,
):
    architecture = model.conv_lstm(30, taps=3)
    parameters = np.array([architecture.initial_parameters(seed) for seed in range(3)])
    examples = np.random.default_rng(0).normal(
        size=(3, architecture.window + 1, batch_size)
    )
    stacked, single = (
        MomentumTrainer(architecture, RECIPE, weights, weights)
        for weights in (parameters, parameters[1])
    )
    assert np.array_equal(
        stacked.errors(examples, with_gradient=True)[1],
        single.errors(examples[1], with_gradient=True),
    )
    assert np.array_equal(stacked.gradient[1], single.gradient)
