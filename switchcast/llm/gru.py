"""A GRU language model in NumPy, with a class-factored output softmax.

The next token's probability is P(class) * P(token | class) (Goodman, 2001), both conditioned on the
hidden state. Tokens are packed into parallel sequences (lanes, the batch dimension) and processed
one window of time steps at a time. The hidden state carries over between windows and is reset only
at the start of a document; backpropagation through time is truncated at window boundaries.

Arrays are shaped (step, feature, lane), so that each gate is contiguous within a step.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

# End-of-document token. As an input, it marks the start of the next document.
END_TOKEN_ID = 0
_MAX_LANES = 512
_MIN_LANES, _MIN_UPDATES = 8, 128


@dataclass(frozen=True, eq=False)
class GruNetwork:
    """The model architecture. Weights are passed as one flat vector, so they are easy to average.

    The leading classes have a softmax over their tokens: class ``c`` contains the token IDs in
    ``[class_starts[c], class_starts[c + 1])``. The rest are predicted at class level only.
    """

    class_of: np.ndarray
    class_starts: np.ndarray
    hidden: int
    window: int

    def initial_weights(
        self, class_counts: np.ndarray, token_counts: np.ndarray, seed: int
    ) -> np.ndarray:
        """Initialise the recurrent weights randomly and the output biases to log frequencies."""
        params = np.zeros(
            sum(np.prod(shape) for shape in self._shapes().values()), np.float32
        )
        weights = self._named(params)
        rng = np.random.default_rng(seed)
        for name in ("embedding", "input", "recurrent"):
            weights[name][:] = rng.normal(0, self.hidden**-0.5, weights[name].shape)
        # Spread the update gate biases to cover both short and long timescales.
        weights["gate_bias"][: self.hidden, 0] = np.linspace(-2, 3, self.hidden)
        weights["class_bias"][:, 0] = np.log(class_counts / class_counts.sum())
        weights["symbol_bias"][:, 0] = np.log(token_counts / token_counts.sum())
        return params

    def train(
        self, params: np.ndarray, tokens: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Run one epoch of Adam over the tokens of whole documents and return the new weights."""
        num_lanes = int(
            np.clip(len(tokens) // (self.window * _MIN_UPDATES), _MIN_LANES, _MAX_LANES)
        )
        num_steps = -(-len(tokens) // num_lanes)
        # Pad the last lane by wrapping around to the first tokens.
        targets = np.resize(tokens, (num_lanes, num_steps)).T
        inputs = np.resize(np.roll(tokens, 1), (num_lanes, num_steps)).T
        params, first_moment, second_moment = (
            params.copy(),
            np.zeros_like(params),
            np.zeros_like(params),
        )
        state = np.zeros((self.hidden, num_lanes), params.dtype)
        for iteration, start in enumerate(range(0, num_steps, self.window), 1):
            span = slice(start, start + self.window)
            _, gradient, state = self.gradient(
                params, inputs[span], targets[span], state
            )
            gradient /= max(np.linalg.norm(gradient), 1)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            params -= (
                learning_rate
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**iteration)) + 1e-4)
            )
        return params

    def log_likelihoods(self, params: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each document's natural log likelihood. Documents are not split across lanes."""
        ends = np.flatnonzero(tokens == END_TOKEN_ID) + 1
        lengths = np.diff(ends, prepend=0)
        lane, first_step = _assign_lanes(lengths)
        step = np.arange(len(tokens)) + np.repeat(
            first_step - (ends - lengths), lengths
        )
        token_positions = step, np.repeat(lane, lengths)
        batch = np.full((step.max() + 2, lane.max() + 1), END_TOKEN_ID, tokens.dtype)
        inputs, targets = batch[:-1], batch[1:]
        targets[token_positions] = tokens

        weights = self._named(params)
        log_probs = np.empty(targets.shape, params.dtype)
        state = np.zeros((self.hidden, batch.shape[1]), params.dtype)
        window = self.window * _MAX_LANES // batch.shape[1]
        for start in range(0, len(targets), window):
            span = slice(start, start + window)
            states = self._recur(weights, inputs[span], state)[0]
            state = states[-1]
            log_probs[span] = self._predict(weights, states, targets[span])[0]
        return np.add.reduceat(
            log_probs[token_positions], ends - lengths, dtype=np.float64
        )

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Backpropagate through one window. Return the mean loss, gradient and final state."""
        flat_gradient = np.zeros_like(params)
        weights = self._named(params)
        gradient = self._named(flat_gradient)
        hidden_size = self.hidden
        states, prev_states, embedded, gates, hidden_proj = self._recur(
            weights, inputs, state
        )
        log_probs, d_states = self._predict(weights, states, targets, gradient)

        d_gates = np.empty_like(gates)
        d_hidden_proj = np.empty_like(gates)
        d_state = np.zeros_like(state)
        carry_mask = inputs != END_TOKEN_ID
        for step in reversed(range(len(inputs))):
            update, reset, candidate = gates[step].reshape(3, hidden_size, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, hidden_size, -1)
            d_state += d_states[step]
            d_new = d_state * (1 - update)
            np.multiply(d_new, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_new * update, prev_states[step] - candidate, out=d_update)
            d_gated = np.multiply(
                d_candidate, reset, out=d_hidden_proj[step, 2 * hidden_size :]
            )
            np.multiply(
                d_gated * hidden_proj[step, 2 * hidden_size :], 1 - reset, out=d_reset
            )
            d_hidden_proj[step, : 2 * hidden_size] = d_gates[step, : 2 * hidden_size]
            d_state *= update
            d_state += weights["recurrent"].T @ d_hidden_proj[step]
            d_state *= carry_mask[step]

        gradient["recurrent"][:] = (d_hidden_proj @ prev_states.transpose(0, 2, 1)).sum(
            axis=0
        )
        gradient["input"][:] = (d_gates @ embedded).sum(axis=0)
        gradient["gate_bias"][:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_embedded = weights["input"].T @ d_gates
        input_ids = inputs.ravel().astype(np.intp)
        for feature in range(hidden_size):
            d_feature = d_embedded[:, feature].ravel()
            gradient["embedding"][:, feature] = np.bincount(
                input_ids, d_feature, len(self.class_of)
            )
        return -log_probs.mean(), flat_gradient / inputs.size, states[-1]

    def _recur(self, weights: dict, inputs: np.ndarray, state: np.ndarray) -> tuple:
        """Return the states after and before each step, plus activations for backpropagation."""
        hidden_size = self.hidden
        carry_mask = (inputs != END_TOKEN_ID).astype(state.dtype)
        embedded = weights["embedding"].take(inputs, axis=0)
        gates = weights["input"] @ embedded.transpose(0, 2, 1)
        gates += weights["gate_bias"]
        hidden_proj = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step in range(len(inputs)):
            state = np.multiply(state, carry_mask[step], out=prev_states[step])
            step_proj = np.matmul(weights["recurrent"], state, out=hidden_proj[step])
            sigmoid_gates = gates[step, : 2 * hidden_size]
            candidate = gates[step, 2 * hidden_size :]
            sigmoid_gates += step_proj[: 2 * hidden_size]
            sigmoid_gates[:] = 0.5 + 0.5 * np.tanh(0.5 * sigmoid_gates)
            candidate += sigmoid_gates[hidden_size:] * step_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[:hidden_size] * (state - candidate),
                out=states[step],
            )
        return states, prev_states, embedded, gates, hidden_proj

    def _predict(
        self,
        weights: dict,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: dict | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, optionally, the hidden state gradients.

        Gradients are computed only if ``gradient`` is given; its output layers are filled in place.
        """

        def apply_softmax(
            layer: str, rows: slice, features: np.ndarray, labels: np.ndarray
        ) -> tuple:
            layer_weights = weights[layer][rows]
            label_indices = (labels, np.arange(len(labels)))
            logits = layer_weights @ features.T
            logits += weights[f"{layer}_bias"][rows]
            logits -= logits.max(axis=0)
            label_logits = logits[label_indices]
            probs = np.exp(logits, out=logits)
            normaliser = probs.sum(axis=0)
            if gradient is None:
                return label_logits - np.log(normaliser), None
            probs *= 1 / normaliser
            probs[label_indices] -= 1
            gradient[layer][rows] = probs @ features
            gradient[f"{layer}_bias"][rows, 0] = probs.sum(axis=1)
            return label_logits - np.log(normaliser), probs.T @ layer_weights

        features = states.transpose(0, 2, 1).reshape(-1, self.hidden)
        tokens = targets.ravel()
        classes = self.class_of[tokens]
        log_probs, d_features = apply_softmax("class", slice(None), features, classes)
        sort_order = np.argsort(classes, kind="stable")
        class_offsets = np.searchsorted(
            classes[sort_order], np.arange(len(self.class_starts))
        )
        for class_id in np.flatnonzero(
            (np.diff(self.class_starts) > 1) & (np.diff(class_offsets) > 0)
        ):
            members = sort_order[class_offsets[class_id] : class_offsets[class_id + 1]]
            rows = slice(self.class_starts[class_id], self.class_starts[class_id + 1])
            token_log_probs, d_member_features = apply_softmax(
                "symbol",
                rows,
                features.take(members, axis=0),
                tokens[members] - rows.start,
            )
            log_probs[members] += token_log_probs
            if gradient is not None:
                d_features[members] = (
                    d_features.take(members, axis=0) + d_member_features
                )
        if gradient is not None:
            d_features = d_features.reshape(*targets.shape, -1).transpose(0, 2, 1)
        return log_probs.reshape(targets.shape), d_features

    def _shapes(self) -> dict[str, tuple[int, int]]:
        hidden_size = self.hidden
        num_classes = int(self.class_of.max()) + 1
        num_output_tokens = self.class_starts[-1]
        return {
            "embedding": (len(self.class_of), hidden_size),
            "input": (3 * hidden_size, hidden_size),
            "recurrent": (3 * hidden_size, hidden_size),
            "gate_bias": (3 * hidden_size, 1),
            "class": (num_classes, hidden_size),
            "class_bias": (num_classes, 1),
            "symbol": (num_output_tokens, hidden_size),
            "symbol_bias": (num_output_tokens, 1),
        }

    def _named(self, params: np.ndarray) -> dict[str, np.ndarray]:
        views, start = {}, 0
        for name, (rows, columns) in self._shapes().items():
            views[name] = params[start : start + rows * columns].reshape(rows, columns)
            start += rows * columns
        return views


def _assign_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's lane and first step, assigning longest first to the shortest lane."""
    num_lanes = min(-(-lengths.sum() // lengths.max()), _MAX_LANES)
    lane_heap = [(0, lane) for lane in range(num_lanes)]
    lanes, first_steps = np.empty((2, len(lengths)), np.int64)
    for doc_index in np.argsort(-lengths, kind="stable"):
        first_steps[doc_index], lanes[doc_index] = lane_length, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (lane_length + int(lengths[doc_index]), lane))
    return lanes, first_steps
