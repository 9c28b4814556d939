"""A bidirectional GRU that classifies every byte of fixed-width windows.

Arrays are laid out as (position, direction, unit, window), so one time step in both directions for thousands of windows
takes a few matrix products. The cell follows Cho et al. (EMNLP 2014), with the reset gate applied after the product.
Gates and candidate states use the softsign activation, x / (1 + |x|), which is much cheaper than an exponential.
"""

from typing import NamedTuple

import numpy as np

EMBEDDING_SIZE = 8
BATCH_WINDOWS = 96
TRAINING_BYTES = 48
LEARNING_RATE = 0.03


class Network(NamedTuple):
    """GRU weights. The first component of every embedding is initialized to one and serves as the gate bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_label: np.ndarray

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> "Network":
        shapes = (
            (256, EMBEDDING_SIZE),
            (2, 3 * units, EMBEDDING_SIZE),
            (2, 3 * units, units),
            (2, num_labels, units),
        )
        network = cls(
            *(
                rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )
        network.embedding[:, 0] = 1
        network.from_input[:, : 2 * units, 0] = 1
        return network

    def probabilities(
        self, windows: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run the forward pass on rows of bytes and return label probabilities shaped (position, label, window).

        If ``tape`` is given, the activations that :meth:`gradients` needs are appended to it at every step.
        """
        (batch_size, width), (_, num_labels, units) = windows.shape, self.to_label.shape
        state = np.zeros((2, units, batch_size), self.embedding.dtype)
        scores = np.zeros((width, num_labels, batch_size), self.embedding.dtype)
        for position, byte_ids in enumerate(_stack_bidirectional(windows.T)):
            inputs = self.embedding.take(byte_ids, axis=0)
            input_proj = self.from_input @ inputs.mT
            hidden_proj = self.from_state @ state
            gates = input_proj[:, : 2 * units]
            candidate = input_proj[:, 2 * units :]
            gates += hidden_proj[:, : 2 * units]
            _softsign_in_place(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[:, :units] * hidden_proj[:, 2 * units :]
            _softsign_in_place(candidate)
            prev_state, state = state, state - candidate
            state *= gates[:, units:]
            state += candidate
            forward_logits, backward_logits = self.to_label @ state
            scores[position] += forward_logits
            scores[-1 - position] += backward_logits
            if tape is not None:
                tape.append(
                    (
                        byte_ids,
                        inputs,
                        gates,
                        hidden_proj[:, 2 * units :],
                        candidate,
                        prev_state,
                        state,
                    )
                )
        for position in scores:
            position -= position.max(axis=0)
            np.exp(position, out=position)
            position /= position.sum(axis=0)
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean cross-entropy loss by backpropagation through time.

        Every position uses its window's label as the target.
        """
        tape = []
        grad_logits = self.probabilities(windows, tape)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits = _stack_bidirectional(grad_logits / windows.size)
        byte_ids, inputs, gates, hidden_proj, candidate, prev_states, states = map(
            np.stack, zip(*tape)
        )
        reset_gate, update_gate = np.split(gates, 2, axis=2)

        # Derivatives of each new state with respect to its reset gate, update gate and candidate pre-activations.
        reset_slope, update_slope = np.split(
            2 * np.minimum(gates, 1 - gates) ** 2, 2, axis=2
        )
        candidate_deriv = (1 - update_gate) * (1 - np.abs(candidate)) ** 2
        gate_derivs = [
            candidate_deriv * hidden_proj * reset_slope,
            (prev_states - candidate) * update_slope,
        ]
        grad_input_proj = np.stack([*gate_derivs, candidate_deriv], axis=2)
        grad_hidden_proj = np.stack(
            [*gate_derivs, candidate_deriv * reset_gate], axis=2
        )
        proj_shape = (len(tape), 2, -1, len(windows))

        grad_state = self.to_label.mT @ grad_logits
        for step in range(len(tape) - 1, 0, -1):
            step_grad = (grad_hidden_proj[step] * grad_state[step][:, None]).reshape(
                proj_shape[1:]
            )
            grad_state[step - 1] += (
                grad_state[step] * update_gate[step] + self.from_state.mT @ step_grad
            )
        grad_input_proj, grad_hidden_proj = (
            (deriv * grad_state[:, :, None]).reshape(proj_shape)
            for deriv in (grad_input_proj, grad_hidden_proj)
        )

        grad_inputs = np.moveaxis(self.from_input.mT @ grad_input_proj, 2, 0)
        grad_embedding = np.stack(
            [np.bincount(byte_ids.ravel(), grad.ravel(), 256) for grad in grad_inputs],
            axis=1,
        )
        per_step_grads = (
            grad_input_proj @ inputs,
            grad_hidden_proj @ prev_states.mT,
            grad_logits @ states.mT,
        )
        return Network(grad_embedding, *(grad.sum(axis=0) for grad in per_step_grads))


def train(
    excerpts: list[bytes], labels: np.ndarray, units: int, steps: int, seed: int = 0
) -> Network:
    """Train a network with Adam on random windows of non-empty ``excerpts``, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = Network.random(units, len(label_counts), rng)
    data = np.frombuffer(b"".join(excerpts), np.uint8)
    lengths = np.array([len(excerpt) for excerpt in excerpts])
    starts = np.cumsum(lengths) - lengths
    batches = rng.choice(
        len(labels),
        (steps, BATCH_WINDOWS),
        p=1 / label_counts[labels] / len(label_counts),
    )

    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch_indices in enumerate(batches, 1):
        window_starts = rng.integers(
            np.maximum(lengths[batch_indices] - TRAINING_BYTES, 0) + 1
        )
        positions = (window_starts[:, None] + np.arange(TRAINING_BYTES)) % lengths[
            batch_indices, None
        ]
        gradients = network.gradients(
            data[starts[batch_indices, None] + positions], labels[batch_indices]
        )
        clip_divisor = max(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients)), 1
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * ((gradient / clip_divisor) ** 2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([sequence, sequence[::-1]], axis=1))


def _softsign_in_place(values: np.ndarray) -> None:
    divisors = np.abs(values)
    divisors += 1
    values /= divisors
