"""Training configuration, loss functions and the gradient descent step that runs on executors."""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np

from kilocast.operators.networks.layers import Room
from kilocast.operators.networks.model import Architecture

HUBER_DELTA = 1.0
LR_DECAY_FACTOR = 0.25
# Losses far below this are rounding error, so reducing them does not count as an improvement.
LOSS_EPSILON = 1e-10
# Recompute a gradient's squared norm in double precision if it exceeds this fraction of the squared clipping limit.
NEAR_LIMIT = 0.99
# The velocity of a dead unit decays into subnormal floats, which are much slower to process. Periodically
# flush it to zero wherever it is too small to change a weight.
STANDSTILL, STANDSTILL_UPDATES = 1e-30, 128


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for gradient descent with momentum and early stopping.

    The loss is checked after each evaluation interval: the fewest whole epochs covering ``patience`` consecutive
    updates. Training has plateaued when an interval's geometric mean loss is not ``tolerance`` below the best so far.

    Attributes:
        loss: Loss function to minimise.
        batch_size: Examples per update.
        rate: Initial learning rate.
        max_epochs: Maximum number of epochs, unless an explicit count is given.
        patience: Minimum number of updates per evaluation interval.
        tolerance: Minimum relative improvement in training loss per evaluation interval.
        rate_drops: Number of times a plateau scales the learning rate by ``LR_DECAY_FACTOR`` before one stops training.
        max_gradient: Gradient clipping norm, which prevents a single outlier from destabilising the weights.
        input_scale: Divisor for the initial input weights.
        forget_bias: Initial LSTM forget gate bias. Lower values give a shorter initial memory.
        sync_every: Approximate number of updates per shard between parameter averaging rounds of a shared network.
        min_shards: Minimum number of shards that train a shared network in parallel.
        shard_examples: Maximum average number of examples per shard. Larger datasets use more shards.
        momentum: Fraction of the velocity carried over to the next update.
        seed: Random seed for weight initialisation and example order.
    """

    loss: Literal["squared", "huber"] = "squared"
    batch_size: int = 16
    rate: float = 1e-3
    max_epochs: int = 4000
    patience: int = 2_000
    tolerance: float = 0.02
    rate_drops: int = 0
    max_gradient: float | None = None
    input_scale: float = 1.0
    forget_bias: float = 1.0
    sync_every: int = 2_500
    min_shards: int = 8
    shard_examples: int = 250_000
    momentum: float = 0.9
    seed: int = 51

    def epochs_per_stint(self, updates_per_epoch: int) -> int:
        """Return the number of epochs per evaluation interval."""
        return math.ceil(self.patience / updates_per_epoch)

    def log_loss(self, errors: np.ndarray) -> np.ndarray:
        """Return the log of the geometric mean of the batch losses, so that no single outlier dominates."""
        losses = self.losses(errors).mean(-2)
        offsets = np.arange(0, losses.shape[-1], self.batch_size)
        sizes = np.diff(offsets, append=losses.shape[-1])
        return np.average(
            np.log(np.add.reduceat(losses, offsets, axis=-1) / sizes + LOSS_EPSILON),
            -1,
            sizes,
        )

    def has_levelled_off(
        self, log_loss: np.ndarray, best_log_loss: np.ndarray
    ) -> np.ndarray:
        """Return whether an interval's :meth:`log_loss` fails to improve on ``best_log_loss`` by the tolerance."""
        return ~np.less(log_loss, best_log_loss + math.log1p(-self.tolerance))

    def losses(self, errors: np.ndarray) -> np.ndarray:
        """Compute the element-wise loss."""
        if self.loss == "squared":
            return errors * errors
        clipped = np.minimum(np.abs(errors), HUBER_DELTA)
        return clipped * (np.abs(errors) - clipped / 2)

    def slopes(self, errors: np.ndarray) -> np.ndarray:
        """Compute the gradient of the loss, averaged over the last two axes, with respect to each error."""
        count = errors.shape[-2] * errors.shape[-1]
        return (
            errors * (2 / count)
            if self.loss == "squared"
            else errors.clip(-HUBER_DELTA, HUBER_DELTA) / count
        )


class MomentumTrainer:
    """Train a network, or a stack of networks, in place using gradient descent with momentum.

    Each example is a column of ``window + 1`` consecutive values: the inputs followed by the target. For a
    network with one output per time step, the targets are the inputs shifted by one.
    """

    def __init__(
        self,
        architecture: Architecture,
        config: TrainingConfig,
        parameters: np.ndarray,
        velocity: np.ndarray,
    ):
        self.architecture = architecture
        self.recipe = config
        self.parameters = parameters
        self.velocity = velocity
        self.gradient = np.zeros_like(parameters)
        self._weights, self._gradients = architecture.split(
            parameters
        ), architecture.split(self.gradient)
        self._room = Room(parameters.dtype)
        self._updates = 0

    def errors(
        self, examples: np.ndarray, *, with_gradient: bool = False
    ) -> np.ndarray:
        """Return outputs minus targets. With ``with_gradient``, store the mean loss gradient in ``gradient``."""
        outputs, backward = self.architecture.forward(
            self._weights, examples[..., :-1, :], self._room
        )
        outputs -= examples[..., -outputs.shape[-2] :, :]
        if with_gradient:
            backward(self.recipe.slopes(outputs), self._gradients)
        return outputs

    def step(self, examples: np.ndarray, learning_rate: float) -> np.ndarray:
        """Update the parameters from one batch and return its errors before the update."""
        errors = self.errors(examples, with_gradient=True)
        self.update(self.gradient, learning_rate)
        return errors

    def update(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply a momentum update with optional gradient clipping. Modifies ``gradient`` in place."""
        if max_norm := self.recipe.max_gradient:
            clip_mask = np.vecdot(gradient, gradient) > NEAR_LIMIT * max_norm**2
            if np.count_nonzero(clip_mask):
                grad_fp64 = gradient[clip_mask].astype(np.float64)
                grad_fp64 *= max_norm / np.sqrt(
                    np.maximum(np.vecdot(grad_fp64, grad_fp64)[:, None], max_norm**2)
                )
                gradient[clip_mask] = grad_fp64
        gradient *= learning_rate
        self.velocity *= self.recipe.momentum
        self.velocity -= gradient
        self.parameters += self.velocity
        self._updates += 1
        if self._updates % STANDSTILL_UPDATES == 0:
            self.velocity *= np.abs(self.velocity) >= STANDSTILL
