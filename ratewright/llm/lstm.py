"""A small bidirectional LSTM in NumPy for binary sequence labeling.

A batch of sequences is passed as feature rows plus sequence offsets. All sequences and both directions are
processed together, one timestep at a time. Finished sequences leave the batch, so no padding is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ratewright.llm.arrays import lengths_to_offsets, concat_ranges
from ratewright.llm.ordinal import sigmoid

_DIRECTIONS = np.arange(2)[:, None]
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class BiLstm:
    """A bidirectional LSTM that predicts each element's label from its embedding and both hidden states."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, n_features: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Create a network with random weights and a forget gate bias of 1, so that it initially retains state."""
        gate_bias = np.zeros((2, 1, 4 * hidden_size))
        gate_bias[..., hidden_size : 2 * hidden_size] = 1
        weights = {
            "embed": rng.normal(0, 0.05, (n_features, hidden_size)),
            "embed_bias": np.zeros(hidden_size),
            "gates": rng.normal(
                0, (2 * hidden_size) ** -0.5, (2, 2 * hidden_size, 4 * hidden_size)
            ),
            "gate_bias": gate_bias,
            "label": rng.normal(0, hidden_size**-0.5, 3 * hidden_size),
            "label_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for every element."""
        return (
            self._read(features, offsets, None) @ self.weights["label"]
            + self.weights["label_bias"]
        )

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        weights, tape = self.weights, []
        outputs = self._read(features, offsets, tape)
        d_logits = (
            sigmoid(outputs @ weights["label"] + weights["label_bias"]) - labels
        ) / len(labels)
        d_embedded, *d_states = np.split(
            np.outer(d_logits, weights["label"]), 3, axis=1
        )
        d_states = np.stack(d_states)
        hidden_size = d_embedded.shape[1]
        d_gates = np.zeros_like(weights["gates"])
        d_gate_bias = np.zeros_like(weights["gate_bias"])
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(offsets) - 1, hidden_size), outputs.dtype
        )
        for rows, inputs, gates, candidate, prev_cell, tanh_cell in reversed(tape):
            n_active = rows.shape[1]
            input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
            d_state = d_states[_DIRECTIONS, rows] + d_state_next[:, :n_active]
            d_cell = (
                d_state * output_gate * (1 - tanh_cell**2) + d_cell_next[:, :n_active]
            )
            d_activations = np.concatenate(
                (d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell), axis=2
            )
            d_preactivations = np.concatenate(
                (
                    d_activations * gates * (1 - gates),
                    d_cell * input_gate * (1 - candidate**2),
                ),
                axis=2,
            )
            d_gates += inputs.mT @ d_preactivations
            d_gate_bias += d_preactivations.sum(axis=1, keepdims=True)
            d_inputs = d_preactivations @ weights["gates"].mT
            for direction in range(2):
                d_embedded[rows[direction]] += d_inputs[direction, :, :hidden_size]
            d_state_next[:, :n_active], d_cell_next[:, :n_active] = (
                d_inputs[..., hidden_size:],
                d_cell * forget_gate,
            )
        d_embedded *= 1 - outputs[:, :hidden_size] ** 2
        return {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "gates": d_gates,
            "gate_bias": d_gate_bias,
            "label": d_logits @ outputs,
            "label_bias": d_logits.sum(keepdims=True),
        }

    def _read(
        self, features: np.ndarray, offsets: np.ndarray, tape: list | None
    ) -> np.ndarray:
        """Run the forward pass and return each element's embedding, forward state and backward state, concatenated."""
        embedded = np.tanh(
            features @ self.weights["embed"] + self.weights["embed_bias"]
        )
        hidden_size = embedded.shape[1]
        states = np.zeros((2, *embedded.shape), embedded.dtype)
        state = cell = np.zeros((2, len(offsets) - 1, hidden_size), embedded.dtype)
        for rows in _iter_timestep_rows(offsets):
            inputs = np.concatenate((embedded[rows], state[:, : rows.shape[1]]), 2)
            prev_cell = cell[:, : rows.shape[1]]
            preactivations = inputs @ self.weights["gates"] + self.weights["gate_bias"]
            gates = sigmoid(preactivations[..., : 3 * hidden_size])
            candidate = np.tanh(preactivations[..., 3 * hidden_size :])
            cell = (
                gates[..., :hidden_size] * candidate
                + gates[..., hidden_size : 2 * hidden_size] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            states[_DIRECTIONS, rows] = state = (
                gates[..., 2 * hidden_size :] * tanh_cell
            )
            if tape is not None:
                tape.append((rows, inputs, gates, candidate, prev_cell, tanh_cell))
        return np.concatenate((embedded, *states), axis=1)


def train(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    epochs: int,
    seed: int,
) -> BiLstm:
    """Train a network with Adam on mini-batches of sequences of similar length."""
    rng = np.random.default_rng(seed)
    network = BiLstm.untrained(features.shape[1], hidden_size, rng)
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in network.weights.items()
    }
    lengths, batches = np.diff(offsets), []
    for _ in range(epochs):
        length_order = np.argsort(lengths * rng.uniform(0.7, 1.3, len(lengths)))
        epoch_batches = np.array_split(length_order, -(-len(lengths) // _BATCH_SIZE))
        batches += [
            epoch_batches[index] for index in rng.permutation(len(epoch_batches))
        ]

    for step, batch in enumerate(batches, 1):
        rows = concat_ranges(offsets[batch], lengths[batch])
        gradients = network.gradients(
            features[rows].astype(np.float32),
            lengths_to_offsets(lengths[batch]),
            labels[rows],
        )
        clip_divisor = max(
            1.0,
            sum(float((g**2).sum()) for g in gradients.values()) ** 0.5
            / _MAX_GRADIENT_NORM,
        )
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / len(batches)))
        for name, values in network.weights.items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradients[name] / clip_divisor - first_moment)
            second_moment += 0.01 * (
                (gradients[name] / clip_divisor) ** 2 - second_moment
            )
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            values -= learning_rate * (update + _WEIGHT_DECAY * values)
    return network


def _iter_timestep_rows(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices of the active sequences at each timestep, longest sequence first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start_rows = np.stack((offsets[:-1][order], offsets[1:][order] - 1))
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, n_active in enumerate(active_counts.tolist()):
        yield start_rows[:, :n_active] + step * (1 - 2 * _DIRECTIONS)
