"""A feed-forward regression network with data-parallel training.

Each shard runs mini-batch Adam from the shared weights, and the results are averaged, weighted by row count
(Zinkevich et al., 2010), several times per epoch. Only model state is exchanged. Sharding depends on the data alone,
so the trained network is independent of cluster size. Each task trains several shards and returns only their sum.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.columns import IS_TRAIN, IS_VAL, SEED
from rentlens.features.scaling import element_moments
from rentlens.features.vectors import DENSE_FEATURES_SQL
from rentlens.operators.batches import to_numpy
from rentlens.operators.frames import project, totals
from rentlens.operators.partitions import (
    reduce_single_stage,
    for_many_passes,
    partition_tables,
    choose_task_count,
)
from rentlens.storage import get_shared_root

# Shard count and size both scale with the square root of the row count: n shards hold n * SHARD_GROWTH rows each.
SHARD_GROWTH = 250
MAX_SHARD_VALUES = 50_000_000
# Weights are averaged roughly every STEPS_PER_SYNC steps, subject to the (min, max) bounds in SYNCS_PER_EPOCH.
STEPS_PER_SYNC = 32
SYNCS_PER_EPOCH = (2, 16)
# Exponential decay rates for Adam's first and second moment estimates.
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999


class _PackedInputs:
    """A matrix with bit-packed binary columns, since each sync round loads the whole matrix but uses only a subset."""

    def __init__(self, matrix: np.ndarray):
        mins = matrix.min(axis=0, initial=np.inf)
        maxs = matrix.max(axis=0, initial=-np.inf)
        is_binary = ((matrix == mins) | (matrix == maxs)).all(axis=0)
        self._flag_values = np.column_stack([mins, maxs])[is_binary]
        self._bits = np.packbits((matrix == maxs).compress(is_binary, axis=1), axis=1)
        self._others = matrix.compress(~is_binary, axis=1)
        self._places = np.argsort(np.argsort(is_binary, kind="stable"))

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        count = len(self._flag_values)
        flags = self._flag_values.take(
            np.unpackbits(self._bits[rows], axis=1, count=count) + 2 * np.arange(count)
        )
        return np.hstack([self._others[rows], flags]).take(self._places, axis=1)


# (first property_id, (standardized train inputs, train labels), (standardized validation inputs, validation labels))
Shard = tuple[int, tuple[_PackedInputs, np.ndarray], tuple[_PackedInputs, np.ndarray]]


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters.

    The learning rate halves after ``halve_after`` epochs without an improvement in validation loss, and training
    stops early after ``stop_after`` such epochs.
    """

    hidden: Sequence[int] = (256, 128, 64)
    dropout: Sequence[float] = (0.3, 0.2, 0.1)
    rate: float = 0.001
    batch_rows: int = 32
    halve_after: int = 5
    stop_after: int = 10
    max_passes: int = 100
    seed: int = SEED


@dataclass(frozen=True)
class Network:
    """A trained network: layer ``sizes``, flattened ``weights`` and input standardization statistics."""

    sizes: Sequence[int]
    weights: Sequence[float]
    means: Sequence[float]
    deviations: Sequence[float]

    def function(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to predictions."""
        layers = _layer_views(np.array(self.weights), self.sizes)
        means = np.array(self.means)
        stddevs = np.array(self.deviations)
        return lambda features: _forward_pass(layers, (features - means) / stddevs)[-1][
            :, 0
        ]

    def after_first_layer(
        self,
    ) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Split the network after its first layer.

        Returns that layer's weights and biases for mean-centered features, and a function that maps its
        pre-activations to predictions.
        """
        first_layer, *remaining_layers = _layer_views(
            np.array(self.weights), self.sizes
        )

        def forward_remaining(pre_activations: np.ndarray) -> np.ndarray:
            for layer in remaining_layers:
                pre_activations = pre_activations.clip(0, np.inf) @ layer[:-1]
                pre_activations += layer[-1]
            return pre_activations[:, 0]

        return (
            first_layer[:-1] / np.array(self.deviations)[:, None],
            first_layer[-1],
            forward_remaining,
        )

    def predict(self, frame: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column computed from each row's ``features``."""
        predict_fn = self.function()

        @F.arrow_udf("double")
        def forward(features: pa.Array) -> pa.Array:
            return pa.array(predict_fn(to_numpy(features)))

        return frame.withColumn(
            output_col, forward.asNondeterministic()(F.expr(DENSE_FEATURES_SQL))
        )


def fit_network(
    rows: DataFrame, settings: NetworkSettings
) -> tuple[Network, list[dict]]:
    """Fit on the training split; return the network with the lowest validation loss and the per-epoch loss history.

    Falls back to the training loss if there are no validation rows.
    """
    train_df = rows.filter(IS_TRAIN)
    stats = totals(train_df, rows="count(*)", mean="avg(label)")
    if not stats["rows"]:
        raise ValueError("There are no labeled train rows to learn from.")
    means, stddevs = element_moments(train_df, DENSE_FEATURES_SQL)
    sizes = [len(means), *settings.hidden, 1]
    num_shards = math.ceil(
        max(
            math.sqrt(stats["rows"] / SHARD_GROWTH),
            stats["rows"] * len(means) / MAX_SHARD_VALUES,
        )
    )
    steps_per_epoch = stats["rows"] / num_shards / settings.batch_rows
    num_rounds = int(
        np.clip(math.ceil(steps_per_epoch / STEPS_PER_SYNC), *SYNCS_PER_EPOCH)
    )
    num_tasks = choose_task_count(
        rows.sparkSession, stats["rows"] * len(means), 1, MAX_SHARD_VALUES
    )
    shards = _build_scaled_shards(rows, means, stddevs, num_shards, num_tasks)

    def sum_over_shards(shard_fn: Callable[..., dict], *args: object) -> dict:
        results = shards.mapPartitions(
            lambda partition: [
                _sum_by_key(shard_fn(shard, *args) for shard in partition)
            ]
        )
        return reduce_single_stage(results, _sum_by_key)

    rate, history = settings.rate, []
    best_loss = np.inf
    best_weights = None
    stale_epochs = 0
    state = _initial_state(sizes, stats["mean"], settings.seed)
    while len(history) < settings.max_passes and stale_epochs < settings.stop_after:
        train_loss = 0.0
        for round_idx in range(num_rounds):
            sums = sum_over_shards(
                _train_local_round,
                state,
                sizes,
                settings,
                len(history),
                (round_idx, num_rounds),
                rate,
            )
            state = (
                (sums["state"] / sums["rows"]).astype(np.float32)
                if sums["rows"]
                else state
            )
            train_loss += sums["error"] / stats["rows"]
        val_sums = sum_over_shards(_compute_val_error, state[0], sizes)
        val_loss = (
            val_sums["error"] / val_sums["rows"] if val_sums["rows"] else train_loss
        )
        history.append(
            {
                "pass": len(history) + 1,
                "rate": rate,
                "train_loss": train_loss,
                "val_loss": val_loss,
            }
        )
        stale_epochs += 1
        if best_weights is None or val_loss < best_loss:
            best_loss = val_loss
            best_weights = state[0]
            stale_epochs = 0
        elif stale_epochs % settings.halve_after == 0:
            rate /= 2
    shards.unpersist()
    return Network(sizes, best_weights.tolist(), means, stddevs), history


def _build_scaled_shards(
    rows: DataFrame,
    means: Sequence[float],
    stddevs: Sequence[float],
    count: int,
    num_tasks: int,
) -> RDD[Shard]:
    """Partition the training and validation rows into standardized shards, sorted so that runs are reproducible."""

    def build_shard(table: pa.Table) -> Shard:
        table = table.sort_by("property_id")
        inputs = ((to_numpy(table["features"]) - means) / stddevs).astype(np.float32)
        labels = to_numpy(table["label"]).astype(np.float32)
        is_train = to_numpy(table["trains"])
        return table["property_id"][0].as_py(), *(
            (_PackedInputs(inputs[mask]), labels[mask])
            for mask in (is_train, ~is_train)
        )

    get_shared_root(rows.sparkSession)
    input_df = project(
        rows.filter(f"{IS_TRAIN} OR {IS_VAL}"),
        "property_id",
        "label",
        features=DENSE_FEATURES_SQL,
        trains=IS_TRAIN,
    )
    shards = partition_tables(input_df.repartition(count, "property_id")).map(
        build_shard
    )
    return for_many_passes(shards.coalesce(num_tasks) if num_tasks < count else shards)


def _sum_by_key(results: Iterable[dict]) -> dict:
    """Merge dicts by summing the values for each key."""
    sums = {}
    for result in results:
        sums |= {key: sums.get(key, 0) + value for key, value in result.items()}
    return sums


def _layer_views(weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Return views of the flat weights: one matrix per layer, with the biases in its last row."""
    ends = np.cumsum([(fan_in + 1) * units for fan_in, units in pairwise(sizes)])
    return [
        part.reshape(-1, units)
        for part, units in zip(np.split(weights, ends[:-1]), sizes[1:], strict=True)
    ]


def _initial_state(sizes: Sequence[int], mean_label: float, seed: int) -> np.ndarray:
    """Return Glorot-uniform weights, with the output bias set to the mean label, and Adam's two zeroed moments."""
    state = np.zeros(
        (3, sum((fan_in + 1) * units for fan_in, units in pairwise(sizes))), np.float32
    )
    rng = np.random.default_rng(seed)
    for layer in _layer_views(state[0], sizes):
        layer[:-1] = rng.uniform(-1, 1, layer[:-1].shape) * np.sqrt(
            6 / sum(layer[:-1].shape)
        )
    state[0, -1] = mean_label
    return state


def _forward_pass(
    layers: list[np.ndarray], inputs: np.ndarray, masks: Sequence[np.ndarray] = ()
) -> list[np.ndarray]:
    """Return the inputs followed by each layer's activations. ``masks`` apply dropout during training."""
    activations = [inputs]
    for depth, layer in enumerate(layers):
        output = activations[-1] @ layer[:-1] + layer[-1]
        if depth < len(layers) - 1:
            output = np.maximum(output, 0) * (masks[depth] if masks else 1)
        activations.append(output)
    return activations


def _compute_val_error(shard: Shard, weights: np.ndarray, sizes: Sequence[int]) -> dict:
    _, _, (inputs, labels) = shard
    errors = _forward_pass(_layer_views(weights, sizes), inputs[:])[-1][:, 0] - labels
    return {"rows": len(labels), "error": float(np.square(errors).sum(dtype=float))}


def _train_local_round(
    shard: Shard,
    start: np.ndarray,
    sizes: Sequence[int],
    settings: NetworkSettings,
    number: int,
    leg_of_pass: tuple[int, int],
    rate: float,
) -> dict:
    """Train from state ``start`` on one sync round's slice of the shard in epoch ``number``.

    ``leg_of_pass`` is (round index, rounds per epoch). The results can be summed across shards.
    """
    (shard_key, (inputs, labels), _), (round_idx, num_rounds) = shard, leg_of_pass
    state = start.copy()
    gradient = np.zeros_like(state[0])
    layers = _layer_views(state[0], sizes)
    grads = _layer_views(gradient, sizes)
    seeds = [settings.seed, number, shard_key % 2**63]
    indices = np.random.default_rng(seeds).permutation(len(labels))[
        round_idx::num_rounds
    ]
    inputs = inputs[indices]
    labels = labels[indices]
    rng = np.random.default_rng([*seeds, round_idx + 1])
    batch_offsets = range(0, len(indices), settings.batch_rows)
    squared_error = 0.0
    for step, offset in enumerate(
        batch_offsets, (number * num_rounds + round_idx) * len(batch_offsets) + 1
    ):
        batch = slice(offset, min(offset + settings.batch_rows, len(indices)))
        masks = [
            (rng.random((batch.stop - offset, units), np.float32) >= dropout_rate)
            / np.float32(1 - dropout_rate)
            for units, dropout_rate in zip(
                settings.hidden, settings.dropout, strict=True
            )
        ]
        squared_error += _backpropagate(
            layers, grads, inputs[batch], labels[batch], masks
        )
        _adam_step(state, gradient, step, rate)
    return {
        "state": state * np.float64(len(indices)),
        "rows": len(indices),
        "error": squared_error,
    }


def _backpropagate(
    layers: list[np.ndarray],
    grads: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    masks: list[np.ndarray],
) -> float:
    """Write the gradient of the mean squared error into ``grads``; return the sum of squared errors."""
    activations = _forward_pass(layers, inputs, masks)
    errors = activations[-1] - labels[:, None]
    delta = errors * (2 / len(labels))
    for depth in reversed(range(len(layers))):
        np.matmul(activations[depth].T, delta, out=grads[depth][:-1])
        grads[depth][-1] = delta.sum(axis=0)
        if depth:
            delta = (
                (delta @ layers[depth][:-1].T)
                * masks[depth - 1]
                * (activations[depth] > 0)
            )
    return float(np.square(errors).sum())


def _adam_step(state: np.ndarray, gradient: np.ndarray, step: int, rate: float) -> None:
    """Update the weights and both moment estimates in place (Kingma and Ba, 2015). Overwrites ``gradient``."""
    weights, first_moment, second_moment = state
    # A tiny offset keeps the moments of zero-gradient weights from decaying into subnormal floats, which are slow.
    gradient += 1e-15
    update = gradient - first_moment
    first_moment += np.multiply(update, 1 - _ADAM_BETA1, out=update)
    np.subtract(np.square(gradient, out=update), second_moment, out=update)
    second_moment += np.multiply(update, 1 - _ADAM_BETA2, out=update)
    corrected_rate = rate * (1 - _ADAM_BETA2**step) ** 0.5 / (1 - _ADAM_BETA1**step)
    denominator = np.add(np.sqrt(second_moment, out=gradient), 1e-7, out=gradient)
    weights -= np.divide(
        np.multiply(first_moment, corrected_rate, out=update), denominator, out=update
    )
