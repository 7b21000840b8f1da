"""A NumPy bidirectional LSTM for binary sequence labelling."""

from collections.abc import Iterator, Sequence

import numpy as np

# Sequences are batched by similar length. These cap the total padded time steps per batch.
PREDICTION_CELLS = 16_384
TRAINING_CELLS = 768


class BiLstm:
    """A dense embedding layer and a bidirectional LSTM, concatenated into a sigmoid output layer.

    Arrays are time-major: (step, direction if present, sequence, ...). The backward direction reads
    each sequence reversed within its own length, so padding always comes last and has no effect.
    """

    def __init__(
        self, input_size: int, embedding: int = 48, hidden: int = 24, seed: int = 0
    ):
        self._random = np.random.default_rng(seed)
        forget_bias = np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden), (2, 1, 1))
        shapes = {
            "embed": (input_size, embedding),
            "input": (2, embedding, 4 * hidden),
            "recur": (2, hidden, 4 * hidden),
            "output": (embedding + 2 * hidden, 1),
        }
        weights = {
            name: self._random.normal(0, shape[-2] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "embed_bias": np.zeros(embedding),
            "bias": forget_bias,
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def predict(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the positive-class probability at each step of each sequence."""
        results = [np.empty(0)] * len(sequences)
        for batch in _iter_batches(sequences, PREDICTION_CELLS):
            inputs, lengths = _pad_sequences([sequences[i] for i in batch])
            probabilities = _sigmoid(self._forward(inputs, lengths)[0])
            for column, (i, length) in enumerate(zip(batch, lengths)):
                results[i] = probabilities[:length, column]
        return results

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        epochs: int,
        learning_rate: float = 0.02,
        weight_decay: float = 0.02,
    ) -> None:
        """Train with AdamW, decaying the learning rate linearly to zero."""
        batches = list(_iter_batches(sequences, TRAINING_CELLS))
        batch_order = np.concatenate(
            [self._random.permutation(len(batches)) for _ in range(epochs)]
        )
        moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in self.weights.items()
        }
        for step, batch_idx in enumerate(batch_order, start=1):
            batch = batches[batch_idx]
            _, gradients = self.loss_and_slopes(
                [sequences[i] for i in batch], [labels[i] for i in batch]
            )
            current_lr = learning_rate * (1 - (step - 1) / len(batch_order))
            for name, (exp_avg, exp_avg_sq) in moments.items():
                exp_avg += 0.1 * (gradients[name] - exp_avg)
                exp_avg_sq += 0.01 * (gradients[name] ** 2 - exp_avg_sq)
                update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
                )
                self.weights[name] -= current_lr * (
                    update + weight_decay * self.weights[name]
                )

    def loss_and_slopes(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute a batch's mean cross-entropy loss and gradients (backpropagation through time)."""
        weights, (inputs, lengths), (targets, _) = (
            self.weights,
            _pad_sequences(sequences),
            _pad_sequences(labels),
        )
        cache = []
        logits, features, lstm_inputs, states = self._forward(inputs, lengths, cache)
        loss_weights = (
            (np.arange(len(inputs))[:, None] < lengths) / lengths.sum()
        ).astype(logits.dtype)
        loss = ((np.logaddexp(0, logits) - targets * logits) * loss_weights).sum()

        d_logits = ((_sigmoid(logits) - targets) * loss_weights)[..., None]
        embedding_size = lstm_inputs.shape[-1]
        d_embedded, d_lstm_outputs = np.split(
            d_logits * weights["output"].T, [embedding_size], axis=-1
        )
        d_forward, d_backward = np.split(d_lstm_outputs, 2, axis=-1)
        d_states = np.stack(
            [d_forward, _reverse_sequences(d_backward, lengths)], axis=1
        )
        d_gates = self._back_through_time(d_states, cache)

        d_lstm_inputs = d_gates @ weights["input"].mT
        d_embedded = (
            d_embedded
            + d_lstm_inputs[:, 0]
            + _reverse_sequences(d_lstm_inputs[:, 1], lengths)
        )
        d_embedded *= 1 - lstm_inputs[:, 0] ** 2
        return loss, {
            "embed": _sum_outer_products(inputs, d_embedded),
            "embed_bias": d_embedded.sum(axis=(0, 1)),
            "input": np.stack(
                [_sum_outer_products(lstm_inputs[:, i], d_gates[:, i]) for i in (0, 1)]
            ),
            "recur": np.stack(
                [_sum_outer_products(states[:-1, i], d_gates[1:, i]) for i in (0, 1)]
            ),
            "bias": d_gates.sum(axis=(0, 2))[:, None],
            "output": _sum_outer_products(features, d_logits),
            "output_bias": d_logits.sum(axis=(0, 1)),
        }

    def _forward(
        self, inputs: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        hidden = weights["recur"].shape[1]
        embedded = np.tanh(
            np.tensordot(inputs, weights["embed"], 1) + weights["embed_bias"]
        )
        lstm_inputs = np.stack(
            [embedded, _reverse_sequences(embedded, lengths)], axis=1
        )
        states = np.zeros((*lstm_inputs.shape[:3], hidden), lstm_inputs.dtype)
        state = cell = np.zeros_like(states[0])
        for step, input_projection in enumerate(
            lstm_inputs @ weights["input"] + weights["bias"]
        ):
            preactivations = input_projection + state @ weights["recur"]
            gates, candidate = _sigmoid(preactivations[..., :-hidden]), np.tanh(
                preactivations[..., -hidden:]
            )
            input_gate, forget_gate, output_gate = (
                gates[..., i * hidden : (i + 1) * hidden] for i in range(3)
            )
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[step] = state = output_gate * cell_tanh
            if cache is not None:
                cache.append(
                    (
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        prev_cell,
                        cell_tanh,
                    )
                )
        features = np.concatenate(
            [embedded, states[:, 0], _reverse_sequences(states[:, 1], lengths)], axis=-1
        )
        return (
            (features @ weights["output"] + weights["output_bias"])[..., 0],
            features,
            lstm_inputs,
            states,
        )

    def _back_through_time(self, d_states: np.ndarray, cache: list) -> np.ndarray:
        input_gate, forget_gate, output_gate, candidate, prev_cell, cell_tanh = map(
            np.array, zip(*cache)
        )
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            prev_cell * forget_gate * (1 - forget_gate),
            cell_tanh * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, axis=-1)
        d_state_d_cell = output_gate * (1 - cell_tanh**2)
        recurrent_weights = self.weights["recur"].mT.copy()
        d_recurrent = 0
        d_cell = 0
        for step in reversed(range(len(d_states))):
            d_state = d_states[step] + d_recurrent
            d_cell = d_cell + d_state * d_state_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=-1)
            d_recurrent = d_gates[step] @ recurrent_weights
            d_cell = d_cell * forget_gate[step]
        return d_gates


def _iter_batches(
    sequences: Sequence[np.ndarray], max_padded_steps: int
) -> Iterator[list[int]]:
    batch = []
    for length, i in sorted(
        (len(sequence), i) for i, sequence in enumerate(sequences) if len(sequence)
    ):
        if batch and (len(batch) + 1) * length > max_padded_steps:
            yield batch
            batch = []
        batch.append(i)
    if batch:
        yield batch


def _pad_sequences(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(sequence) for sequence in sequences])
    padded = np.zeros(
        (lengths.max(), len(sequences), *sequences[0].shape[1:]), np.float32
    )
    for column, sequence in enumerate(sequences):
        padded[: len(sequence), column] = sequence
    return padded, lengths


def _reverse_sequences(padded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return padded[
        lengths - 1 - np.arange(len(padded))[:, None], np.arange(len(lengths))
    ]


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.tensordot(left, right, ([0, 1], [0, 1]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
