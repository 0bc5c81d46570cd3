"""Neural network model: architecture, flat parameter vector and training state."""

import hashlib
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kilocast.operators.networks.layers import LAYERS, Room, forward_inference

# Pretrained networks do not store their window size or output scale, so they rely on these defaults.
PRETRAINED_WINDOW = 30
CONV_OUTPUT_SCALE = 200.0

# Maps each layer kind to its entries in the serialized layer list.
SAVED_KINDS = {
    "linear": ("dense",),
    "relu": ("dense",),
    "causal_conv": ("conv",),
    "rnn": ("rnn",),
    "rnn_last": ("rnn",),
    "lstm": ("lstm",),
    "bilstm": ("lstm", "lstm_backward"),
}
HISTORY_SCHEMA = "epoch int, lr double, examples bigint, loss double, mae double"


class Layer(NamedTuple):
    """Layer specification: ``kind``, number of ``inputs`` (kernel size for a convolution), ``units`` per direction."""

    kind: str
    inputs: int
    units: int

    @property
    def state(self) -> int:
        """The hidden state size, or 0 for a non-recurrent layer."""
        return self.units if self.kind in ("rnn", "rnn_last", "lstm", "bilstm") else 0

    @property
    def shape(self) -> tuple[int, ...]:
        """The shape of the layer's weight array."""
        directions = (2,) if self.kind == "bilstm" else ()
        return (
            *directions,
            self.inputs + self.state + 1,
            self.units * (4 if "lstm" in self.kind else 1),
        )

    def parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split ``weights`` into views of the kernel, the recurrent weights and the bias (a single row)."""
        return np.split(weights, [self.inputs, self.inputs + self.state], axis=-2)


@dataclass(frozen=True)
class Architecture:
    """A stack of layers over ``window`` inputs, oldest first, with its output multiplied by ``output_scale``."""

    layers: tuple[Layer, ...]
    window: int
    output_scale: float = 1.0

    @property
    def size(self) -> int:
        """The number of parameters."""
        return sum(math.prod(layer.shape) for layer in self.layers)

    @property
    def reads_sequences(self) -> bool:
        """Whether the input window is treated as a sequence of time steps rather than a feature vector."""
        return self.layers[0].kind not in ("linear", "relu")

    def split(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Split ``parameters`` into per-layer views, preserving the leading axes of stacked networks."""
        parts = np.split(
            parameters,
            np.cumsum([math.prod(layer.shape) for layer in self.layers]),
            axis=-1,
        )
        return [
            part.reshape(*parameters.shape[:-1], *layer.shape)
            for layer, part in zip(self.layers, parts)
        ]

    def forward(
        self, weights: Sequence[np.ndarray], windows: np.ndarray, workspace: Room
    ) -> tuple[np.ndarray, Callable[[np.ndarray, Sequence[np.ndarray]], None]]:
        """Run the forward pass from (window, examples) to (outputs, examples), with one output or one per step.

        Also returns a backward function that takes the output gradient and writes the weight gradients in place.
        """
        x, backward_fns = self._inputs(windows), []
        for layer_number, (layer, layer_weights) in enumerate(
            zip(self.layers, weights), 1
        ):
            x, backward_fn = LAYERS[layer.kind](
                layer_weights, x, workspace.annex(layer_number)
            )
            backward_fns.append(backward_fn)
        per_step = x.ndim > windows.ndim

        def backward(d_outputs: np.ndarray, gradients: Sequence[np.ndarray]) -> None:
            dy = (
                _as_sequence(d_outputs) if per_step else d_outputs
            ) * self.output_scale
            for backward_fn, layer_gradients in zip(
                reversed(backward_fns), reversed(gradients)
            ):
                dy = backward_fn(
                    dy, layer_gradients, backward_fn is not backward_fns[0]
                )

        return (
            np.moveaxis(x[..., 0, :], 0, -2) if per_step else x
        ) * self.output_scale, backward

    def forecast(
        self, weights: Sequence[np.ndarray], windows: np.ndarray, workspace: Room
    ) -> np.ndarray:
        """Return the last output of :meth:`forward` using an inference-only pass."""
        x = self._inputs(windows)
        for layer_number, (layer, layer_weights) in enumerate(
            zip(self.layers, weights), 1
        ):
            last_step = not any(
                downstream.state for downstream in self.layers[layer_number:]
            )
            x = forward_inference(
                layer.kind,
                layer_weights,
                x,
                workspace.annex(layer_number),
                last_step=last_step,
            )
        return x.reshape(-1, windows.shape[-1])[-1] * self.output_scale

    def _inputs(self, windows: np.ndarray) -> np.ndarray:
        return _as_sequence(windows) if self.reads_sequences else windows

    def initial_parameters(
        self, seed: int, input_scale: float = 1.0, forget_bias: float = 1.0
    ) -> np.ndarray:
        """Initialise Glorot-uniform kernels, orthogonal recurrent weights, and zero biases except in forget gates.

        The first kernel is divided by ``input_scale`` so that large inputs do not saturate the activations.
        """
        rng = np.random.default_rng(seed)
        parameters = np.zeros(self.size)
        for layer, weights in zip(self.layers, self.split(parameters)):
            kernel, recurrent, bias = layer.parts(weights)
            fan_out = kernel.shape[-1] * (
                layer.inputs if layer.kind == "causal_conv" else 1
            )
            limit = math.sqrt(6 / (layer.inputs + fan_out))
            kernel[...] = rng.uniform(-limit, limit, kernel.shape) / (
                input_scale if layer is self.layers[0] else 1
            )
            if layer.state:
                q, r = np.linalg.qr(rng.standard_normal(recurrent.mT.shape))
                recurrent[...] = q.mT * np.sign(np.linalg.diagonal(r))[..., None]
            if "lstm" in layer.kind:
                bias[..., layer.units : 2 * layer.units] = forget_bias
        return parameters


def linear_unit(window: int) -> Architecture:
    """Build a linear autoregressive model."""
    return Architecture((Layer("linear", window, 1),), window)


def dense(window: int) -> Architecture:
    """Build a dense network with one hidden layer of ``2 * window + 1`` ReLU units."""
    units = 2 * window + 1
    return Architecture(
        (Layer("relu", window, units), Layer("linear", units, 1)), window
    )


def stacked_rnn(
    window: int, units: int, *, head_units: int = 0, output_scale: float = 1.0
) -> Architecture:
    """Build a two-layer RNN that predicts from its final state, with an optional ReLU head of ``head_units``."""
    head = [Layer("relu", units, head_units)] if head_units else []
    layers = (
        Layer("rnn", 1, units),
        Layer("rnn_last", units, units),
        *head,
        Layer("linear", head_units or units, 1),
    )
    return Architecture(layers, window, output_scale)


def conv_lstm(
    window: int, taps: int, *, bidirectional: bool = False, units: int = 32
) -> Architecture:
    """Build a causal convolution followed by two LSTM layers, with an output at every time step."""
    kind, width = ("bilstm", 2 * units) if bidirectional else ("lstm", units)
    recurrent = (Layer(kind, units, units), Layer(kind, width, units))
    layers = (Layer("causal_conv", taps, units), *recurrent, Layer("linear", width, 1))
    return Architecture(layers, window, CONV_OUTPUT_SCALE)


class EpochMetrics(NamedTuple):
    """Metrics for one training epoch. ``loss`` and ``mae`` are None if training diverged."""

    epoch: int
    lr: float
    examples: int
    loss: float | None
    mae: float | None


@dataclass(frozen=True, eq=False)
class Network:
    """A network and the state needed to resume training it.

    Attributes:
        architecture: The layer configuration.
        parameters: All weights and biases.
        velocity: The momentum of each parameter.
        history: Metrics for each completed epoch.
        network_id: ID of the saved version the network was loaded from.
        last_batch: ID of the last micro-batch trained on, for streaming training.
        origin: Identifies an unfinished run's starting point and training data, so a matching run can resume it.
    """

    architecture: Architecture
    parameters: np.ndarray
    velocity: np.ndarray
    history: tuple[EpochMetrics, ...] = ()
    network_id: int | None = None
    last_batch: int | None = None
    origin: str | None = None

    def digest(self) -> str:
        """Hash the weights to distinguish networks, even if two stores assign them the same ID."""
        return hashlib.sha256(self.parameters.tobytes()).hexdigest()[:16]

    @classmethod
    def untrained(
        cls, architecture: Architecture, seed: int, **init_kwargs: float
    ) -> "Network":
        """Create a network with seeded random weights from :meth:`Architecture.initial_parameters`."""
        return cls(
            architecture,
            architecture.initial_parameters(seed, **init_kwargs),
            np.zeros(architecture.size),
        )

    @classmethod
    def from_document(cls, document: Mapping) -> "Network":
        """Deserialize the output of :meth:`to_document` or a row of the pretrained networks table."""
        layers, parameters = _read_layers(document["layers"])
        input_layer = layers[0]
        architecture = Architecture(
            layers,
            document.get(
                "window",
                (
                    input_layer.inputs
                    if input_layer.kind in ("linear", "relu")
                    else PRETRAINED_WINDOW
                ),
            ),
            document.get(
                "output_scale",
                CONV_OUTPUT_SCALE if input_layer.kind == "causal_conv" else 1.0,
            ),
        )
        if len(parameters) != architecture.size:
            raise ValueError("The saved weights do not fit the shapes of their layers")
        velocity = np.array(document.get("velocity", np.zeros_like(parameters)))
        history = tuple(EpochMetrics(**epoch) for epoch in document.get("history", ()))
        metadata = (
            document.get(name) for name in ("network_id", "last_batch", "origin")
        )
        return cls(architecture, parameters, velocity, history, *metadata)

    def to_document(self) -> dict:
        """Serialize to plain Python types. ``layers`` follows the schema of the pretrained networks table."""
        layers = []
        for layer, weights in zip(
            self.architecture.layers, self.architecture.split(self.parameters)
        ):
            for kind, matrix in zip(
                SAVED_KINDS[layer.kind], weights.reshape(-1, *layer.shape[-2:])
            ):
                kernel, recurrent, bias = layer.parts(matrix)
                matrices = {
                    "kernel": kernel.tolist(),
                    "recurrent": recurrent.tolist() or None,
                }
                layers.append({"kind": kind, **matrices, "bias": bias.ravel().tolist()})
        return {
            "layers": layers,
            "window": self.architecture.window,
            "output_scale": self.architecture.output_scale,
            "velocity": self.velocity.tolist(),
            "history": [epoch._asdict() for epoch in self.history],
            "network_id": self.network_id,
            "last_batch": self.last_batch,
            "origin": self.origin,
        }


def _as_sequence(values: np.ndarray) -> np.ndarray:
    """Convert (steps, examples) to a time-major, single-feature sequence. Time precedes any stacked-network axis."""
    return np.ascontiguousarray(np.moveaxis(values, -2, 0))[..., None, :]


def _read_layers(entries: Sequence[Mapping]) -> tuple[tuple[Layer, ...], np.ndarray]:
    """Parse serialized layers. A kind can depend on the next entry: the final dense layer has no ReLU, for example."""
    layers, parameters = [], []
    for entry, next_entry in zip(entries, [*entries[1:], {"kind": None}]):
        match entry["kind"], next_entry["kind"]:
            case "lstm_backward", _:
                continue
            case "dense", None:
                kind = "linear"
            case "dense", _:
                kind = "relu"
            case "conv", _:
                kind = "causal_conv"
            case "rnn", "dense":
                kind = "rnn_last"
            case "lstm", "lstm_backward":
                kind = "bilstm"
            case (("rnn" | "lstm"), _):
                kind = entry["kind"]
            case unknown, _:
                raise ValueError(f"Unknown kind of layer: {unknown!r}")
        units = len(entry["recurrent"] or entry["bias"])
        layers.append(Layer(kind, len(entry["kernel"]), units))
        for saved in [entry, next_entry] if kind == "bilstm" else [entry]:
            parameters.append(
                np.ravel([*saved["kernel"], *(saved["recurrent"] or ()), saved["bias"]])
            )
    return tuple(layers), np.concatenate(parameters)
