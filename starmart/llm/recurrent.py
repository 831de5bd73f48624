"""A GRU language model that predicts the next symbol with a two-level (class, then member) hierarchical softmax.

Documents are concatenated into parallel lanes, which form the batch dimension. The network processes one window
of time steps at a time and carries its hidden state over; the state is reset after each document's `END` symbol.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from starmart.llm.arrays import sizes_to_offsets, split_rows
from starmart.llm.optimizer import (
    Adam,
    Shapes,
    unflatten_vector,
    sigmoid,
    allocate_flat_vector,
)

END = 0
TRAINING_WINDOW = 16
MOST_TRAINING_LANES = 256
FEWEST_UPDATES = 100
MOST_SCORING_LANES = 512
SYMBOLS_PER_SCORING_WINDOW = 8192
UNUSED_SYMBOL_MASS = 1e-9
# Logits up to this magnitude can be exponentiated in float32 without subtracting the maximum first.
SAFE_LOGIT = 40


@dataclass(frozen=True)
class NetworkLayout:
    """The network dimensions. Symbol `s` is member `s % class_size` of class `s // class_size`."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def shapes(self) -> Shapes:
        """The parameter shapes by name. The three gates are ordered update, reset, candidate."""
        return {
            "embedding": (self.symbols, self.hidden),
            "from_input": (3, self.hidden, self.hidden),
            "from_state": (3, self.hidden, self.hidden),
            "gate_bias": (3, 1, self.hidden),
            "to_class": (self.classes, self.hidden),
            "class_bias": (self.classes, 1),
            "to_member": (self.classes, self.class_size, self.hidden),
            "member_bias": (self.classes, self.class_size, 1),
        }


class Network:
    """A GRU whose weights are views into a flat parameter vector, which training updates in place."""

    def __init__(self, layout: NetworkLayout, parameters: np.ndarray):
        self.layout, self.parameters = layout, parameters
        self.weights = unflatten_vector(parameters, layout.shapes)

    @classmethod
    def of_frequencies(
        cls, layout: NetworkLayout, frequencies: np.ndarray, seed: int = 0
    ) -> "Network":
        """Create an untrained network that predicts each symbol in proportion to its frequency."""
        network = cls(layout, allocate_flat_vector(layout.shapes))
        rng = np.random.default_rng(seed)
        weights = network.weights
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(layout.hidden), matrix.shape)
        # Initialize the update gate biases for memory timescales from 2 to about 50 symbols.
        weights.gate_bias[0] = np.linspace(0, 4, layout.hidden)
        freqs_by_class = np.maximum(frequencies, UNUSED_SYMBOL_MASS).reshape(
            weights.member_bias.shape
        )
        weights.class_bias[:] = np.log(
            freqs_by_class.sum(axis=1) / freqs_by_class.sum()
        )
        weights.member_bias[:] = np.log(
            freqs_by_class / freqs_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def train(self, symbols: np.ndarray, learning_rate: float) -> None:
        """Run one epoch of truncated backpropagation over whole documents, decaying the learning rate to zero."""
        n_lanes = int(
            np.clip(
                len(symbols) // (TRAINING_WINDOW * FEWEST_UPDATES),
                1,
                MOST_TRAINING_LANES,
            )
        )
        n_steps = math.ceil(len(symbols) / n_lanes)
        inputs, targets = (
            np.resize(stream, (n_lanes, n_steps)).T
            for stream in (np.roll(symbols, 1), symbols)
        )
        optimizer = Adam(self.parameters)
        state = np.zeros((n_lanes, self.layout.hidden), np.float32)
        for start in range(0, n_steps, TRAINING_WINDOW):
            window = slice(start, start + TRAINING_WINDOW)
            gradient, state = self.gradient(inputs[window], targets[window], state)
            optimizer.step(gradient, learning_rate * (1 - start / n_steps))

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-likelihood (natural log) of each document."""
        sizes = np.diff(offsets)
        n_lanes = int(np.clip(len(symbols) // sizes.max(), 1, MOST_SCORING_LANES))
        lane_ids, start_steps = _assign_lanes(sizes, n_lanes)
        n_steps = int((start_steps + sizes).max())
        doc_slices = list(
            zip(lane_ids, map(slice, start_steps, start_steps + sizes), strict=True)
        )
        targets = np.full((n_lanes, n_steps), END, symbols.dtype)
        for doc_slice, document in zip(
            doc_slices, split_rows(symbols, offsets), strict=True
        ):
            targets[doc_slice] = document
        inputs = np.roll(targets, 1, axis=1)
        log_probs = np.empty(targets.shape, np.float32)

        state = np.zeros((n_lanes, self.layout.hidden), np.float32)
        window_size = SYMBOLS_PER_SCORING_WINDOW // n_lanes
        for start in range(0, n_steps, window_size):
            window = slice(start, start + window_size)
            states = self._read(inputs[:, window].T, state).after
            log_probs[:, window] = (
                self._predict(states, targets[:, window].T).reshape(-1, n_lanes).T
            )
            state = states[-1]
        return np.array(
            [log_probs[doc_slice].sum(dtype=np.float64) for doc_slice in doc_slices]
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over a (steps, lanes) window, and the final hidden state."""
        weights = self.weights
        hidden_size = self.layout.hidden
        flat_gradient = np.zeros_like(self.parameters)
        gradient = unflatten_vector(flat_gradient, self.layout.shapes)
        cache = self._read(inputs, state)
        d_states = np.empty_like(cache.after)
        self._predict(cache.after, targets, gradient, d_states.reshape(-1, hidden_size))

        update, reset, candidate = cache.gates
        candidate_deriv = (1 - update) * (1 - candidate * candidate)
        d_gates = np.empty_like(cache.gates)
        d_gates[0] = (cache.after - candidate) * (1 - update)
        d_gates[1] = candidate_deriv * cache.recalled * (1 - reset)
        d_gates[2] = candidate_deriv * reset
        d_prev_state = np.zeros_like(state)
        recurrent_weights_t = weights.from_state.mT.copy()
        for step in reversed(range(len(inputs))):
            d_states[step] += d_prev_state
            d_gates[:, step] *= d_states[step]
            d_prev_state = sum(
                d_gates[:, step] @ recurrent_weights_t, d_states[step] * update[step]
            )
            d_prev_state[inputs[step] == END] = 0

        d_gates_flat = d_gates.reshape(3, -1, hidden_size)
        gradient.from_state[:] = cache.before.reshape(-1, hidden_size).T @ d_gates_flat
        np.multiply(candidate_deriv, d_states, out=d_gates[2])
        input_ids = inputs.ravel().astype(np.int64)
        gradient.from_input[:] = (
            weights.embedding.take(input_ids, axis=0).T @ d_gates_flat
        )
        gradient.gate_bias[:, 0] = (
            np.ones(len(input_ids), d_gates_flat.dtype) @ d_gates_flat
        )
        d_inputs = sum(d_gates_flat @ weights.from_input.mT.copy())
        np.add.at(
            gradient.embedding.ravel(),
            (input_ids[:, None] * hidden_size + np.arange(hidden_size)).ravel(),
            d_inputs.ravel(),
        )
        return flat_gradient / inputs.size, cache.after[-1]

    def _read(self, inputs: np.ndarray, state: np.ndarray) -> SimpleNamespace:
        """Run the forward pass, caching the gate activations and the hidden states before and after each step."""
        weights = self.weights
        gates = (weights.embedding @ weights.from_input + weights.gate_bias).take(
            inputs, axis=1
        )
        prev_states, next_states, gated_recurrent = np.empty_like(gates)
        for step, is_doc_start in enumerate(inputs == END):
            prev_state = prev_states[step]
            sigmoid_gates = gates[:2, step]
            candidate = gates[2, step]
            prev_state[:] = state
            prev_state[is_doc_start] = 0
            recurrent = prev_state @ weights.from_state
            sigmoid_gates += recurrent[:2]
            update, reset = sigmoid(sigmoid_gates, out=sigmoid_gates)
            candidate += np.multiply(reset, recurrent[2], out=gated_recurrent[step])
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, update * (prev_state - candidate), out=next_states[step]
            )
        return SimpleNamespace(
            gates=gates, before=prev_states, after=next_states, recalled=gated_recurrent
        )

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: SimpleNamespace | None = None,
        d_states: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each target's log-probability. Also fill in the output layer's `gradient` and `d_states` if given."""
        weights = self.weights
        hidden_size = self.layout.hidden
        classes, members = np.divmod(targets.ravel(), self.layout.class_size)
        order = np.argsort(classes, kind="stable")
        offsets = sizes_to_offsets(
            np.bincount(classes, minlength=self.layout.classes)
        ).tolist()
        class_slices = [slice(*bounds) for bounds in pairwise(offsets)]

        # Sort the states by class and append a column of ones, so that each matmul also adds the bias.
        sorted_states = np.ones((len(order), hidden_size + 1), states.dtype)
        sorted_states[:, :-1] = states.reshape(-1, hidden_size).take(order, axis=0)
        class_logits = (
            np.hstack([weights.to_class, weights.class_bias]) @ sorted_states.T
        )
        member_logits = np.empty((self.layout.class_size, len(order)), states.dtype)
        for layer, class_slice in zip(
            np.dstack([weights.to_member, weights.member_bias]),
            class_slices,
            strict=True,
        ):
            np.matmul(
                layer, sorted_states[class_slice].T, out=member_logits[:, class_slice]
            )

        log_probs = np.empty(len(order), states.dtype)
        needs_gradient = gradient is not None
        class_log_probs = _log_softmax_at(
            class_logits, classes[order], leave_errors=needs_gradient
        )
        log_probs[order] = class_log_probs + _log_softmax_at(
            member_logits, members[order], leave_errors=needs_gradient
        )
        if needs_gradient:
            d_class_weights = class_logits @ sorted_states
            d_sorted_states = class_logits.T @ weights.to_class
            d_member_weights = np.array(
                [
                    member_logits[:, class_slice] @ sorted_states[class_slice]
                    for class_slice in class_slices
                ]
            )
            gradient.to_class[:], gradient.class_bias[:] = (
                d_class_weights[:, :-1],
                d_class_weights[:, -1:],
            )
            gradient.to_member[:], gradient.member_bias[:] = (
                d_member_weights[..., :-1],
                d_member_weights[..., -1:],
            )
            for layer, class_slice in zip(weights.to_member, class_slices, strict=True):
                d_sorted_states[class_slice] += member_logits[:, class_slice].T @ layer
            d_states[order] = d_sorted_states
        return log_probs


def _log_softmax_at(
    logits: np.ndarray, targets: np.ndarray, leave_errors: bool
) -> np.ndarray:
    """Return each column's log-softmax at its target row. Overwrites `logits` (with the gradient if `leave_errors`)."""
    target_idx = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    max_logits = logits.max(axis=0)
    if abs(max_logits).max() > SAFE_LOGIT:
        logits -= max_logits
    target_logits = logits.take(target_idx)
    sum_exp = np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
    if leave_errors:
        logits *= 1 / sum_exp
        logits.ravel()[target_idx] -= 1
    return target_logits - np.log(sum_exp)


def _assign_lanes(sizes: np.ndarray, n_lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign documents, longest first, to the least loaded lane. Return each document's lane and start step."""
    heap = [(0, lane) for lane in range(n_lanes)]
    start_steps, lane_ids = np.zeros((2, len(sizes)), np.int64)
    for doc_idx in np.argsort(-sizes, kind="stable"):
        start_steps[doc_idx], lane_ids[doc_idx] = load, shortest_lane = heap[0]
        heapq.heapreplace(heap, (load + int(sizes[doc_idx]), shortest_lane))
    return lane_ids, start_steps
