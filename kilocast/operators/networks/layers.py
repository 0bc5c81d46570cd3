"""Forward and backward passes of the network layers, run on executors.

The last two array axes are (features, examples); sequences are time-major. A layer's weights are a single
matrix: one row per input, then one per hidden unit, then the bias. Each layer takes its weights, its input and
a buffer pool (``room``), and returns its output and a backward function. Given the output gradient, that function
writes the weight gradient in place and returns the input gradient, which it may skip unless ``needs_dx`` is set.
Both the output and the input gradient may be views of pooled buffers, valid only until the pool is reused.
"""

import math
from collections.abc import Callable
from itertools import zip_longest

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BackwardFn = Callable[[np.ndarray, np.ndarray, bool], np.ndarray | None]

# LSTM block order that keeps the three sigmoid gates contiguous, followed by the candidate.
GATE_ORDER = [0, 1, 3, 2]
CACHE_LINE = 64
# BLAS sums rows shorter than this in a different order if they are non-contiguous, as in stacked networks.
SHORT_ROW = 4


class Room:
    """A pool of buffers that a layer reuses across batches, aligned to cache lines for SIMD."""

    def __init__(self, dtype: np.dtype):
        self.one = np.array(1, dtype)
        self.half = np.array(0.5, dtype)
        self._memory = {}
        self._arrays = {}
        self._annexes = {}
        self._layer, self._shape = None, None

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        """Return the named buffer. It is zeroed on allocation but not on reuse, even with a different shape."""
        array = self._arrays.get(name)
        if array is None or array.shape != shape:
            nbytes = math.prod(shape) * self.one.itemsize
            if array is None or len(self._memory[name]) < nbytes:
                buffer = np.zeros(nbytes + CACHE_LINE, np.uint8)
                self._memory[name] = buffer[-buffer.ctypes.data % CACHE_LINE :]
            array = self._arrays[name] = (
                self._memory[name][:nbytes].view(self.one.dtype).reshape(shape)
            )
        return array

    def annex(self, name: str | int) -> "Room":
        """Get or create the named child buffer pool."""
        if name not in self._annexes:
            self._annexes[name] = Room(self.one.dtype)
        return self._annexes[name]

    def laid_out(
        self, layer_cls: type["_Recurrent"], shape: tuple[int, ...], units: int
    ) -> "_Recurrent":
        """Return the cached recurrent layer, rebuilding it only when the input ``shape`` changes."""
        if self._shape != shape:
            self._layer, self._shape = layer_cls(self, shape, units), shape
        return self._layer


def linear(
    weights: np.ndarray, x: np.ndarray, room: Room
) -> tuple[np.ndarray, BackwardFn]:
    """Apply a linear layer: ``input * kernel + bias``."""
    kernel, units, (*leading, features, batch_size) = (
        weights[..., :-1, :],
        weights.shape[-1],
        x.shape,
    )
    y = room("y", *leading, units, batch_size)
    if units > 1 and batch_size > 1:
        # Append a row of ones so that the matmul adds the bias, which is slow to broadcast over short rows.
        augmented = room("joined", *leading, features + 1, batch_size)
        augmented[..., :-1, :], augmented[..., -1, :] = x, room.one
        np.matmul(weights.mT, augmented, y)
    else:
        packed = (
            np.ascontiguousarray(x)
            if x.ndim > kernel.ndim and batch_size < SHORT_ROW
            else x
        )
        np.add(np.matmul(kernel.mT, packed, y), weights[..., -1, :, None], y)

    def backward(
        dy: np.ndarray, gradient: np.ndarray, needs_dx: bool
    ) -> np.ndarray | None:
        if x.ndim > kernel.ndim:
            gradient[..., :-1, :], gradient[..., -1, :] = _sum_products_over_time(
                x, dy
            ), dy.sum(0).sum(-1)
        else:
            np.matmul(x, dy.mT, out=gradient[..., :-1, :])
            np.add.reduce(dy, -1, out=gradient[..., -1, :])
        if not needs_dx:
            return None
        if units == 1 and x.ndim > kernel.ndim:
            # Per-step outputs come from a recurrent layer, which stores the stack axis after the row axis.
            tiled = room("spread", features, *leading[1:], batch_size)
            tiled[...] = np.moveaxis(kernel, -2, 0)
            return np.moveaxis(
                np.multiply(
                    tiled, np.moveaxis(dy, -2, 1), room("dx", len(x), *tiled.shape)
                ),
                1,
                -2,
            )
        dx = room("dx", *x.shape)
        # With a single unit this is an outer product, which is faster with einsum.
        return (
            np.einsum("...iu,...uj->...ij", kernel, dy, out=dx)
            if units == 1
            else np.matmul(kernel, dy, dx)
        )

    return y, backward


def relu(
    weights: np.ndarray, x: np.ndarray, room: Room
) -> tuple[np.ndarray, BackwardFn]:
    """Apply a linear layer followed by a ReLU activation."""
    y, linear_backward = linear(weights, x, room)
    # NumPy vectorises the maximum of two arrays, but not of an array and a scalar.
    np.maximum(y, room("zeros", *y.shape), out=y)

    def backward(
        dy: np.ndarray, gradient: np.ndarray, needs_dx: bool
    ) -> np.ndarray | None:
        return linear_backward(
            np.multiply(dy, y > 0, room("dz", *y.shape)), gradient, needs_dx
        )

    return y, backward


def causal_conv(
    weights: np.ndarray, x: np.ndarray, room: Room
) -> tuple[np.ndarray, BackwardFn]:
    """Apply a causal convolution with left zero-padding and a ReLU activation. Must be the first layer."""
    kernel_size = weights.shape[-2] - 1
    padded = np.concatenate([np.zeros((kernel_size - 1, *x.shape[1:]), x.dtype), x])[
        ..., 0, :
    ]
    return relu(weights, sliding_window_view(padded, kernel_size, axis=0).mT, room)


def rnn(
    weights: np.ndarray, x: np.ndarray, room: Room
) -> tuple[np.ndarray, BackwardFn]:
    """Apply a tanh recurrent layer (Elman 1990), returning the hidden state at every time step.

    The upstream gradient may cover only the final time steps.
    """
    layer = room.laid_out(_Rnn, x.shape, weights.shape[-1])
    return layer.forward(weights, x), layer.backward


def rnn_last(
    weights: np.ndarray, x: np.ndarray, room: Room
) -> tuple[np.ndarray, BackwardFn]:
    """Apply a tanh recurrent layer, returning only the final hidden state."""
    states, rnn_backward = rnn(weights, x, room)
    return states[-1], lambda dy, gradient, needs_dx: rnn_backward(
        dy[None], gradient, needs_dx
    )


def lstm(
    weights: np.ndarray, x: np.ndarray, room: Room
) -> tuple[np.ndarray, BackwardFn]:
    """Apply an LSTM (Hochreiter and Schmidhuber 1997) with weight blocks ordered input, forget, candidate, output."""
    layer = room.laid_out(_Lstm, x.shape, weights.shape[-1] // 4)
    return layer.forward(weights, x), layer.backward


def bilstm(
    weights: np.ndarray, x: np.ndarray, room: Room
) -> tuple[np.ndarray, BackwardFn]:
    """Apply a bidirectional LSTM and concatenate the outputs. Axis -3 of ``weights`` indexes the direction."""
    y_fwd, backprop_fwd = lstm(weights[..., 0, :, :], x, room.annex("forwards"))
    y_rev, backprop_rev = lstm(weights[..., 1, :, :], x[::-1], room.annex("backwards"))
    units = y_fwd.shape[-2]

    def backward(dy: np.ndarray, gradient: np.ndarray, needs_dx: bool) -> np.ndarray:
        dx = backprop_rev(dy[::-1, ..., units:, :], gradient[..., 1, :, :], needs_dx)[
            ::-1
        ]
        dx += backprop_fwd(dy[..., :units, :], gradient[..., 0, :, :], needs_dx)
        return dx

    return (
        np.concatenate(
            [y_fwd, y_rev[::-1]], -2, room("y", *x.shape[:-2], 2 * units, x.shape[-1])
        ),
        backward,
    )


def forward_inference(
    layer_type: str, weights: np.ndarray, x: np.ndarray, room: Room, *, last_step: bool
) -> np.ndarray:
    """Run an inference-only forward pass. With ``last_step``, an LSTM returns only the final time step."""
    if "lstm" not in layer_type:
        return LAYERS[layer_type](weights, x, room)[0]
    steps = 1 if last_step else len(x)
    units = weights.shape[-1] // 4
    y = room("y", steps, units if layer_type == "lstm" else 2 * units, x.shape[-1])
    if layer_type == "lstm":
        _run_lstm_inference(weights, x, y, room)
    else:
        _run_lstm_inference(weights[0], x, y[:, :units], room)
        _run_lstm_inference(weights[1], x[::-1][:steps], y[::-1, units:], room)
    return y


class _Recurrent:
    """Base class holding a recurrent layer's buffers and per-step views for a fixed input shape.

    Per-step arrays are so small that creating a view, or using a non-contiguous one, costs about as much as the
    arithmetic. Views are therefore precomputed, and the stack axis sits between the row and batch axes to keep
    each block of rows contiguous. Matrix multiplications use per-network views of the same memory.
    """

    def __init__(self, room: Room, shape: tuple[int, ...], units: int, columns: int):
        steps, *stack, features, batch_size = shape
        self.one, self.half = room.one, room.half
        self.kernel = room("kernel", *stack, features + units, columns)
        # In reverse time order, each input gradient is followed by the previous hidden state's gradient. The next
        # step consumes and then overwrites the latter, so only the input gradients need per-step storage.
        grads = room("d_joined", steps * features + units, *stack, batch_size)
        offsets = range(0, steps * features, features)
        self.d_states = [grads[offset : offset + units] for offset in offsets]
        self.d_inputs = [
            np.moveaxis(grads[offset : offset + features + units], 0, -2)
            for offset in offsets
        ]
        self.dx = np.moveaxis(
            grads[:-units].reshape(steps, features, *stack, batch_size), 1, -2
        )[::-1]


class _Rnn(_Recurrent):
    """Forward and backward passes for :func:`rnn`."""

    def __init__(self, room: Room, shape: tuple[int, ...], units: int):
        super().__init__(room, shape, units, units)
        steps, *stack, features, batch_size = shape
        # Keep the time and batch axes adjacent in memory so that the weight gradient is one matmul without a copy.
        augmented = room("joined", *stack, features + units + 1, steps + 1, batch_size)
        dz = room("dz", *stack, units, steps + 1, batch_size)
        self.given, self.slopes = (
            values[..., :-1, :].reshape(*values.shape[:-2], -1)
            for values in (augmented, dz)
        )
        inputs = np.moveaxis(augmented, -2, 0)
        inputs[0], inputs[..., -1, :] = 0, 1
        self.x = inputs[:-1, ..., :features, :]
        self.y = inputs[1:, ..., features:-1, :]
        self.transposed = room("turned", *stack, units, features + units + 1)
        self.z = room("z", units, *stack, batch_size)
        self.z_by_network, states = np.moveaxis(self.z, 0, -2), np.moveaxis(
            self.y, -2, 1
        )
        self.forwards = list(zip(inputs, states))
        dz_steps = np.moveaxis(dz, (-2, -3), (0, 1))[:-1]
        self.backwards = list(
            zip(states[::-1], dz_steps[::-1], self.d_states, self.d_inputs)
        )

    def forward(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        self.x[...], self.kernel[...], self.transposed[...] = (
            x,
            weights[..., :-1, :],
            weights.mT,
        )
        for xh, state in self.forwards:
            np.matmul(self.transposed, xh, self.z_by_network)
            state[...] = np.tanh(self.z, self.z)
        return self.y

    def backward(
        self, dy: np.ndarray, gradient: np.ndarray, needs_dx: bool
    ) -> np.ndarray:
        z = self.z
        self.d_states[0][...] = 0
        for (state, dz_t, d_state, d_input), dy_t in zip_longest(
            self.backwards, np.moveaxis(dy, -2, 1)[::-1]
        ):
            if dy_t is not None:
                d_state += dy_t
            z[...] = state
            dz_t[...] = np.multiply(
                np.subtract(self.one, np.square(z, z), z), d_state, z
            )
            np.matmul(self.kernel, self.z_by_network, d_input)
        np.matmul(self.given, self.slopes.mT, gradient)
        return self.dx


class _Lstm(_Recurrent):
    """Forward and backward passes for :func:`lstm`."""

    def __init__(self, room: Room, shape: tuple[int, ...], units: int):
        super().__init__(room, shape, units, 4 * units)
        steps, *stack, features, batch_size = shape
        block_shape = (units, *stack, batch_size)
        rows = features + units + 1
        augmented = room("joined", steps + 1, rows, *stack, batch_size)
        # Each step caches its three gates, followed by their operands: the candidate, the previous cell state and
        # the tanh of the new cell state. This lets one multiplication apply several gates.
        activations = room("records", steps + 1, 6, *block_shape)
        augmented[0], augmented[:, -1], activations[0, 4] = 0, 1, 0
        inputs = np.moveaxis(augmented, 1, -2)
        outputs = augmented[1:, features:-1]
        self.x = inputs[:-1, ..., :features, :]
        self.y = inputs[1:, ..., features:-1, :]
        self.blocks = room("blocks", 4, *stack, units, rows)
        self.by_example = room("turned", *stack, batch_size, rows)
        # All steps reuse ``z`` for the pre-activations and later their gradients, so it stays in the CPU cache.
        self.z = room("z", 4, *block_shape)
        self.pair = room("pair", 2, *block_shape)
        self.z_by_network, self.dz = np.moveaxis(self.z, 1, -2), np.moveaxis(
            self.z.reshape(-1, *stack, batch_size), 0, -2
        )
        self.totals = room("totals", 2, *stack, 4 * units, rows)
        self.forwards = [
            (
                xh,
                cache[:4],
                cache[:3],
                cache[:2],
                cache[3:5],
                cell,
                cache[5],
                cache[2],
                output,
            )
            for xh, cache, cell, output in zip(
                inputs, activations, activations[1:, 4], outputs
            )
        ]
        self.backwards = [
            (
                cache[:3],
                cache[3:],
                *cache[:4],
                cache[5],
                output,
                xh.mT,
                d_output,
                d_input,
            )
            for cache, output, xh, d_output, d_input in zip(
                activations[-2::-1],
                outputs[::-1],
                inputs[-2::-1],
                self.d_states,
                self.d_inputs,
            )
        ]

    def forward(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        one, half, blocks, gated, (gated_candidate, gated_cell) = (
            self.one,
            self.half,
            self.blocks,
            self.pair,
            self.pair,
        )
        self.x[...], self.kernel[...] = x, weights[..., :-1, :]
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so a single tanh covers all four blocks and cannot overflow.
        _copy_gate_weights(weights, blocks)[:3] *= half
        for (
            xh,
            activations,
            gates,
            cell_gates,
            cell_operands,
            cell,
            tanh_cell,
            o_gate,
            output,
        ) in self.forwards:
            np.matmul(blocks, xh, self.z_by_network)
            np.tanh(self.z, activations)
            gates += one
            gates *= half
            np.multiply(cell_gates, cell_operands, gated)
            np.multiply(
                o_gate,
                np.tanh(np.add(gated_cell, gated_candidate, cell), tanh_cell),
                output,
            )
        return self.y

    def backward(
        self, dy: np.ndarray, gradient: np.ndarray, needs_dx: bool
    ) -> np.ndarray:
        one = self.one
        kernel = self.kernel
        dz = self.dz
        xh_buffer = self.by_example
        d_gates, (d_i_gate, d_f_gate, d_candidate, d_o_gate) = self.z[:3], self.z
        (d_cell, scratch), (total_grad, step_grad) = self.pair, self.totals
        d_cell[...], total_grad[...], self.d_states[0][...] = 0, 0, 0
        for step, dy_t in zip(self.backwards, np.moveaxis(dy, -2, 1)[::-1]):
            (
                gates,
                operands,
                i_gate,
                f_gate,
                o_gate,
                candidate,
                tanh_cell,
                output,
                xh,
                d_output,
                d_input,
            ) = step
            d_output += dy_t
            np.subtract(one, gates, d_gates)
            d_gates *= gates
            d_gates *= operands
            # The third block holds the output gate's derivative; consume it before the candidate's overwrites it.
            np.multiply(d_output, d_candidate, d_o_gate)
            np.subtract(o_gate, np.multiply(output, tanh_cell, scratch), scratch)
            scratch *= d_output
            d_cell += scratch
            np.subtract(
                one, np.multiply(candidate, candidate, d_candidate), d_candidate
            )
            d_candidate *= i_gate
            d_candidate *= d_cell
            d_i_gate *= d_cell
            d_f_gate *= d_cell
            d_cell *= f_gate
            np.matmul(kernel, dz, d_input)
            xh_buffer[...] = xh
            total_grad += np.matmul(dz, xh_buffer, step_grad)
        gradient[...] = total_grad.mT
        return self.dx


def _run_lstm_inference(
    weights: np.ndarray, x: np.ndarray, y: np.ndarray, room: Room
) -> None:
    """Write an LSTM's final outputs to ``y``. All steps reuse the same buffers, which stay in the CPU cache."""
    (features, batch_size), units = x.shape[1:], y.shape[1]
    # Apply gates by dividing by 1 + exp(-z), half the cost of tanh in float64. Overflow just saturates a gate at 0.
    blocks = _copy_gate_weights(weights, room("blocks", 4, units, len(weights)))
    blocks[:3] *= -1
    xh = room("given", len(weights), batch_size)
    z = room("z", 4, units, batch_size)
    cell = room("cell", units, batch_size)
    x_buffer, state, denoms, (i_denom, f_denom, o_denom, candidate) = (
        xh[:features],
        xh[features:-1],
        z[:3],
        z,
    )
    state[...], cell[...], xh[-1] = 0, 0, 1
    with np.errstate(over="ignore"):
        for output_idx, x_t in enumerate(x, len(y) - len(x)):
            x_buffer[...] = x_t
            np.matmul(blocks, xh, z)
            np.add(np.exp(denoms, denoms), room.one, denoms)
            cell /= f_denom
            cell += np.divide(np.tanh(candidate, candidate), i_denom, candidate)
            np.divide(np.tanh(cell, state), o_denom, state)
            if output_idx >= 0:
                y[output_idx] = state


def _copy_gate_weights(weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Copy an LSTM's weights into four ``blocks`` with one row per unit, ordered by ``GATE_ORDER``."""
    units = blocks.shape[-2]
    for block, gate_idx in zip(blocks, GATE_ORDER):
        block[...] = weights[..., gate_idx * units : (gate_idx + 1) * units].mT
    return blocks


def _sum_products_over_time(x: np.ndarray, dy: np.ndarray) -> np.ndarray:
    x, dy = (
        np.moveaxis(steps, 0, -2).reshape(*steps.shape[1:-1], -1) for steps in (x, dy)
    )
    return x @ dy.mT


LAYERS = {
    layer.__name__: layer
    for layer in (linear, relu, causal_conv, rnn, rnn_last, lstm, bilstm)
}
