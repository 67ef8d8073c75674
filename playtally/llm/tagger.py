"""A character-level BiLSTM-CRF sequence tagger, with training and inference in NumPy.

Inputs are batches of equal-length windows. Arrays are laid out as [time, ..., window], so each time
step takes a few vectorised row operations. Tags use the BIO scheme: 0 is outside any span (O), and
span kind k begins with tag 2k + 1 (B) and continues with tag 2k + 2 (I).
"""

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits, whitespace
from typing import NamedTuple

import numpy as np

# The vocabulary is the ASCII codes, plus one symbol for non-ASCII characters and one for padding.
NON_ASCII, PADDING = 128, 129

# Similar symbols share part of their embedding, so that rare ones behave like their class.
_CHAR_CLASSES = (
    ascii_lowercase + chr(NON_ASCII),
    ascii_uppercase,
    digits,
    whitespace + chr(PADDING),
)
_SYMBOL_TO_CLASS = np.array(
    [
        next((n + 1 for n, c in enumerate(_CHAR_CLASSES) if chr(s) in c), 0)
        for s in range(PADDING + 1)
    ]
)
_FORBIDDEN_SCORE = -1e4
_BATCH_WINDOWS = 32
_LEARNING_RATE = 0.03


class _LstmStep(NamedTuple):
    """Activations for one time step in both directions. Gate order: input, forget, output, candidate."""

    inputs: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class Tagger:
    """A BiLSTM-CRF model for ``kinds`` span kinds, with its parameters stored in ``weights``."""

    def __init__(self, kinds: int, hidden: int, embedding: int, seed: int) -> None:
        normal = np.random.default_rng(seed).normal
        tags = np.arange(2 * kinds + 1)
        lstm = normal(0, 0.3, (2, 4 * hidden, hidden + embedding + 1))
        lstm[:, hidden : 2 * hidden, -1] += 1
        weights = {
            "symbols": normal(0, 0.2, (embedding, PADDING + 1)),
            "classes": normal(0, 1, (embedding, len(_CHAR_CLASSES) + 1)),
            "lstm": lstm,
            "output": normal(0, 0.1, (2, len(tags), hidden)),
            "bias": 2.0 * (tags == 0)[:, None],
            "transitions": np.zeros((len(tags), len(tags))),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        is_inside = (tags > 0) & (tags % 2 == 0)
        kind = (tags + 1) // 2
        self.forbidden = np.float32(_FORBIDDEN_SCORE) * (
            is_inside & (kind[:, None] != kind)
        )

    def fit(self, symbols: np.ndarray, tags: np.ndarray, steps: int, seed: int) -> None:
        """Maximise the likelihood of the windows' ``tags`` using Adam with learning rate decay."""
        rng = np.random.default_rng(seed)
        first_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch = rng.integers(symbols.shape[1], size=_BATCH_WINDOWS)
            _, gradients = self.loss(symbols[:, batch], tags[:, batch])
            norm = max(sum(float((g * g).sum()) for g in gradients.values()) ** 0.5, 1)
            lr = _LEARNING_RATE * min(1, 2.5 * (steps - step + 1) / steps)
            lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in gradients.items():
                first_moment[name] += 0.1 * (gradient / norm - first_moment[name])
                second_moment[name] += 0.01 * (
                    (gradient / norm) ** 2 - second_moment[name]
                )
                self.weights[name] -= (
                    lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
                )

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's most likely tags and their emission margins over the O tag."""
        scores = self._span_scores(symbols)
        transitions = self.weights["transitions"] + self.forbidden
        tags = np.zeros(symbols.shape, np.int8)
        margins = np.zeros(symbols.shape, np.float32)
        candidates = np.flatnonzero(_may_contain_span(scores, transitions))
        if len(candidates):
            scores = np.pad(scores.take(candidates, axis=2), [(0, 0), (1, 0), (0, 0)])
            tags[:, candidates] = best_tags = viterbi(scores, transitions)
            margins[:, candidates] = np.take_along_axis(scores, best_tags[:, None], 1)[
                :, 0
            ]
        return tags, margins

    def loss(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean negative log likelihood of ``tags`` per window, and its gradients."""
        weights = self.weights
        steps = list(self._run(symbols))
        hidden = np.stack([step.hidden for step in steps])
        transitions = weights["transitions"] + self.forbidden
        loss, d_scores, d_transitions = _crf_loss(
            self._emissions(hidden), transitions, tags
        )
        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_lstm, d_inputs = self._run_backward(steps, weights["output"].mT @ d_outputs)
        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        flat_symbols = symbols.ravel()
        d_symbols = np.array(
            [np.bincount(flat_symbols, d.ravel(), PADDING + 1) for d in d_embedded]
        )
        return loss, {
            "symbols": d_symbols,
            "classes": d_symbols @ np.eye(len(_CHAR_CLASSES) + 1)[_SYMBOL_TO_CLASS],
            "lstm": d_lstm,
            "output": (d_outputs @ hidden.mT).sum(axis=0),
            "bias": d_scores.sum(axis=(0, 2))[:, None],
            "transitions": d_transitions,
        }

    def _embed(self, symbols: np.ndarray) -> np.ndarray:
        table = self.weights["symbols"] + self.weights["classes"][:, _SYMBOL_TO_CLASS]
        return table.take(symbols, axis=1, mode="clip").swapaxes(0, 1)

    def _run(self, symbols: np.ndarray) -> Iterator[_LstmStep]:
        """Run the LSTM in both directions, yielding the activations needed for backpropagation."""
        lstm = self.weights["lstm"]
        embedded = self._embed(symbols)
        hidden_size = lstm.shape[1] // 4
        batch_size = symbols.shape[1]
        hidden = cell = np.zeros((2, hidden_size, batch_size), lstm.dtype)
        bias_input = np.ones((2, 1, batch_size), lstm.dtype)
        for step_embeddings in np.stack([embedded, embedded[::-1]], axis=1):
            inputs = np.concatenate([hidden, step_embeddings, bias_input], axis=1)
            gates = (lstm @ inputs).reshape(2, 4, hidden_size, batch_size)
            gates[:, :3], gates[:, 3] = (1 + np.tanh(gates[:, :3] / 2)) / 2, np.tanh(
                gates[:, 3]
            )
            prev_cell = cell
            cell = gates[:, 0] * gates[:, 3] + gates[:, 1] * cell
            tanh_cell = np.tanh(cell)
            hidden = gates[:, 2] * tanh_cell
            yield _LstmStep(inputs, gates, prev_cell, tanh_cell, hidden)

    def _emissions(self, hidden: np.ndarray) -> np.ndarray:
        """Return each tag's emission score at each time step, summed over both directions."""
        scores = self.weights["output"] @ hidden
        return scores[:, 0] + scores[::-1, 1] + self.weights["bias"]

    def _span_scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission scores of the B and I tags relative to the O tag.

        This is the same network as ``_run``, optimised for inference: it works in place, activates
        all gates with one tanh call, and stores the sigmoid gates and hidden state scaled by 2.
        """
        embedded = self._embed(symbols)
        bias = self.weights["bias"]
        (seq_len, batch_size), num_span_tags = symbols.shape, len(bias) - 1
        scores = _aligned_zeros(seq_len, num_span_tags, batch_size)
        for direction, lstm, output in zip(
            (1, -1), self.weights["lstm"], self.weights["output"]
        ):
            hidden_size = output.shape[1]
            w_gates = lstm.copy()
            w_emit = np.zeros((num_span_tags, lstm.shape[1]), np.float32)
            w_gates[: 3 * hidden_size] /= 2
            w_gates[:, :hidden_size] /= 2
            w_emit[:, :hidden_size], w_emit[:, -1:] = (output[1:] - output[0]) / 2, (
                bias[1:] - bias[0]
            ) / 2
            inputs = _aligned_zeros(len(w_gates.T), batch_size)
            emissions = _aligned_zeros(num_span_tags, batch_size)
            input_gate, forget_gate, output_gate, _, cell = state = _aligned_zeros(
                5, hidden_size, batch_size
            )
            gates, hidden, inputs[-1] = (
                state[:4].reshape(-1, batch_size),
                inputs[:hidden_size],
                1,
            )
            sigmoid_gates = state[:3]
            input_forget_gates = state[:2]
            candidate_and_cell = state[3:]
            for step_embeddings, score in zip(
                embedded[::direction], scores[::direction]
            ):
                inputs[hidden_size:-1] = step_embeddings
                np.tanh(np.matmul(w_gates, inputs, out=gates), out=gates)
                sigmoid_gates += 1
                input_forget_gates *= candidate_and_cell
                np.add(input_gate, forget_gate, out=cell)
                cell *= 0.5
                np.multiply(np.tanh(cell, out=hidden), output_gate, out=hidden)
                score += np.matmul(w_emit, inputs, out=emissions)
        return scores

    def _run_backward(
        self, steps: list[_LstmStep], d_hidden: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate through time and return gradients for the LSTM weights and embedded inputs."""
        inputs, gates, prev_cell, tanh_cell, _ = map(np.stack, zip(*steps))
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        d_gates = gates * (1 - gates)
        d_gates[:, :, 3] = 1 - candidate**2
        d_gates *= np.stack([candidate, prev_cell, tanh_cell, input_gate], axis=2)
        dh_dc = output_gate * (1 - tanh_cell**2)
        seq_len, _, hidden_size, batch_size = d_hidden.shape
        d_gates_flat = d_gates.reshape(seq_len, 2, 4 * hidden_size, batch_size)
        lstm = self.weights["lstm"].mT
        d_recurrent = d_cell = 0
        for t in reversed(range(seq_len)):
            d_state = d_hidden[t] + d_recurrent
            d_cell = d_cell + d_state * dh_dc[t]
            d_gates[t, :, :2] *= d_cell[:, None]
            d_gates[t, :, 2] *= d_state
            d_gates[t, :, 3] *= d_cell
            d_recurrent = lstm[:, :hidden_size] @ d_gates_flat[t]
            d_cell = d_cell * forget_gate[t]
        return (d_gates_flat @ inputs.mT).sum(axis=0), lstm[
            :, hidden_size:-1
        ] @ d_gates_flat


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag paths given ``scores`` [time, tag, window] and ``transitions`` [from, to]."""
    best_scores = scores.copy()
    for t in range(1, len(best_scores)):
        best_scores[t] += (best_scores[t - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(best_scores), best_scores.shape[2]), np.intp)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for t in reversed(range(len(best_scores) - 1)):
        tags[t] = (best_scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
    return tags


def _may_contain_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False for windows whose span scores prove that the best path has only O tags.

    Computes an upper bound by running the Viterbi recurrence with all B tags merged into one state
    and all I tags into another, taking the maximum score within each group.
    """
    transitions, groups = transitions - transitions[0, 0], (
        slice(0, 1),
        slice(1, None, 2),
        slice(2, None, 2),
    )
    merged = np.array(
        [[transitions[src, dst].max() for dst in groups] for src in groups]
    )[:, :, None]
    best_scores = np.zeros((3, scores.shape[2]), scores.dtype)
    for t, score in enumerate(scores.reshape(len(scores), -1, 2, scores.shape[2])):
        if t:
            best_scores = (best_scores[:, None] + merged).max(axis=0)
        best_scores[1:] += score.max(axis=0)
    return best_scores.max(axis=0) > 0


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a zeroed float32 array aligned to a cache line for faster SIMD operations."""
    size = math.prod(shape)
    buffer = np.zeros(size + 16, np.float32)
    return buffer[-buffer.ctypes.data % 64 // 4 :][:size].reshape(shape)


def _crf_loss(scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray) -> tuple:
    """Return the CRF loss and its score and transition gradients, using scaled forward-backward."""
    seq_len, num_tags, batch_size = scores.shape
    shifted_scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted_scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty((seq_len, 1, batch_size))
    for t in range(seq_len):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    exp_scores /= scale
    for t in reversed(range(seq_len - 1)):
        backward[t] = exp_transitions @ (exp_scores[t + 1] * backward[t + 1])
    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(np.float64)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (one_hot * shifted_scores).sum()
        - (observed_counts * transitions).sum()
    )
    d_scores = ((forward * backward - one_hot) / batch_size).astype(scores.dtype)
    return loss / batch_size, d_scores, (expected_counts - observed_counts) / batch_size
