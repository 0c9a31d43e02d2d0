"""A bidirectional GRU (Cho et al., 2014) with attention pooling (Yang et al., 2016), in NumPy.

Inputs have shape (step, feature, window). Both directions are computed together, stacked along the
leading axis of the weights; the second direction processes the steps in reverse.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weight matrices scaled by fan-in, and zero biases."""

    def init_matrix(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_matrix(2, 3 * n_hidden, n_inputs),
        "recurrent": init_matrix(2, 3 * n_hidden, n_hidden),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "key": init_matrix(n_hidden, 2 * n_hidden),
        "query": init_matrix(1, n_hidden),
        "output": init_matrix(1, 2 * n_hidden),
        "output_bias": np.zeros((1, 1), np.float32),
    }


class ForwardPass:
    """A forward pass over a batch of windows. ``word_mask`` (step, window) is False for padding."""

    def __init__(self, weights: Weights, inputs: np.ndarray, word_mask: np.ndarray):
        self._weights, self._inputs = weights, inputs
        n_steps, _, n_windows = inputs.shape
        n_hidden = weights["recurrent"].shape[-1]

        state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
        self._steps = []
        self._states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
        for step in range(n_steps):
            input_proj = (
                weights["input"] @ inputs[[step, -1 - step]] + weights["gate_bias"]
            )
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, n_hidden:] + hidden_proj[:, n_hidden:])
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            candidate = np.tanh(
                input_proj[:, :n_hidden] + reset * hidden_proj[:, :n_hidden]
            )
            self._steps.append(
                (state, update, reset, candidate, hidden_proj[:, :n_hidden])
            )
            state = candidate + update * (state - candidate)
            self._states[step, :n_hidden], self._states[-1 - step, n_hidden:] = state

        self._keys = np.tanh(weights["key"] @ self._states)
        scores = np.where(word_mask[:, None], weights["query"] @ self._keys, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("sw,sfw->fw", self._attention[:, 0], self._states)
        self.logits = (weights["output"] @ self._pooled + weights["output_bias"])[0]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient from the logits to the weights and inputs."""
        weights = self._weights
        attention = self._attention
        states = self._states
        n_hidden = weights["recurrent"].shape[-1]
        grads = {name: np.zeros_like(values) for name, values in weights.items()}

        grads["output"] += self._pooled @ grad_logits
        grads["output_bias"] += grad_logits.sum()
        grad_pooled = weights["output"].T * grad_logits
        grad_scores = attention * ((states - self._pooled) * grad_pooled).sum(
            axis=1, keepdims=True
        )
        grads["query"] += (self._keys * grad_scores).sum(axis=(0, 2))
        grad_keys = weights["query"].T * grad_scores * (1 - self._keys**2)
        grads["key"] += (grad_keys @ states.mT).sum(axis=0)
        grad_states = attention * grad_pooled + weights["key"].T @ grad_keys

        grad_inputs = np.zeros_like(self._inputs)
        grad_state = 0
        for step in reversed(range(len(states))):
            prev_state, update, reset, candidate, hidden_proj = self._steps[step]
            grad_state = grad_state + np.stack(
                [grad_states[step, :n_hidden], grad_states[-1 - step, n_hidden:]]
            )
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj = np.concatenate(
                [grad_candidate, grad_update, grad_reset], axis=1
            )
            grad_hidden_proj = np.concatenate(
                [grad_candidate * reset, grad_update, grad_reset], axis=1
            )

            grads["input"] += grad_input_proj @ self._inputs[[step, -1 - step]].mT
            grads["recurrent"] += grad_hidden_proj @ prev_state.mT
            grads["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            grad_forward, grad_backward = weights["input"].mT @ grad_input_proj
            grad_inputs[step] += grad_forward
            grad_inputs[-1 - step] += grad_backward
            grad_state = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj
            )
        return grads, grad_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with decoupled weight decay."""

    def __init__(self, weights: Weights, learning_rate: float, decay: float):
        self._weights = weights
        self._rate = learning_rate
        self._decay = decay
        self._n_steps = 0
        self._moments = {
            name: np.zeros_like([param, param]) for name, param in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step, updating the weights in place."""
        self._n_steps += 1
        bias_correction = (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] *= 1 - self._rate * self._decay
            self._weights[name] -= (
                self._rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
