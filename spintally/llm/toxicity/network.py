"""Bidirectional GRU with attention pooling, including the backward pass.

Inputs have shape (steps, windows, features). Internally, windows are on the last axis and both directions are
computed together, so each time step is a few vectorised operations on long contiguous rows.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int,
    hidden_size: int,
    rng: np.random.Generator,
    n_toxic_features: int = 0,
) -> Weights:
    """Randomly initialise the network weights.

    The rows of ``input``, ``recurrent`` and ``bias`` are ordered as reset gate, update gate, candidate state.
    The first ``n_toxic_features`` features get positive weights, so they initially increase attention and the score.
    """
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape)
        for name, shape in shapes.items()
    }
    for values in (
        weights["attention"],
        weights["input"][:, -hidden_size:, :n_toxic_features],
    ):
        np.abs(values, out=values)
    weights |= {
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "output": weights["attention"],
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Forward pass over a batch of windows. ``word_mask`` is true for words and false for padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        word_mask: np.ndarray,
        learning: bool = False,
    ):
        self.weights = weights
        self.inputs = inputs
        self.steps = []
        (seq_len, n_windows, _), hidden_size = (
            inputs.shape,
            weights["recurrent"].shape[-1],
        )

        self.states = np.empty((seq_len, 2 * hidden_size, n_windows), inputs.dtype)
        state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
        for step in range(seq_len):
            input_proj = (
                weights["input"] @ self._read_at(step).transpose(0, 2, 1)
                + weights["bias"]
            )
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            if learning:
                self.steps.append(
                    (state, reset, update, hidden_proj[:, -hidden_size:], candidate)
                )
            state = candidate + update * (state - candidate)
            self.states[step, :hidden_size], self.states[-1 - step, hidden_size:] = (
                state
            )

        attn_scores = np.where(word_mask, weights["attention"] @ self.states, -1e4)
        exp_scores = np.exp(attn_scores - attn_scores.max(axis=0))
        self.attention = exp_scores / exp_scores.sum(axis=0)
        self.votes = weights["output"] @ self.states
        self.logits = (self.attention * self.votes).sum(axis=0) + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights = self.weights
        hidden_size = self.weights["recurrent"].shape[-1]
        d_step_logits = d_logits * self.attention
        d_attn_scores = d_step_logits * (self.votes - self.logits + weights["offset"])
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_attn_scores[:, None]
        )
        d_weights = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "bias")
        } | {
            "attention": np.einsum("thw,tw->h", self.states, d_attn_scores),
            "output": np.einsum("thw,tw->h", self.states, d_step_logits),
            "offset": d_logits.sum(keepdims=True),
        }

        d_inputs, d_state = np.zeros_like(self.inputs), 0
        for step, (prev_state, reset, update, hidden_proj, candidate) in reversed(
            list(enumerate(self.steps))
        ):
            d_state = d_state + np.stack(
                [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )

            d_weights["input"] += d_input_proj @ self._read_at(step)
            d_weights["recurrent"] += d_hidden_proj @ prev_state.transpose(0, 2, 1)
            d_weights["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = d_input_proj.transpose(0, 2, 1) @ weights["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = (
                d_state * update
                + weights["recurrent"].transpose(0, 2, 1) @ d_hidden_proj
            )
        return d_weights, d_inputs

    def _read_at(self, step: int) -> np.ndarray:
        return self.inputs[[step, -1 - step]]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.updates = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def update(self, gradients: Weights, learning_rate: float) -> None:
        self.updates += 1
        corrected_rate = (
            learning_rate * (1 - 0.99**self.updates) ** 0.5 / (1 - 0.9**self.updates)
        )
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                corrected_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-6)
            )
