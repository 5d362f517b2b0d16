"""A small bidirectional LSTM with a CRF output layer, in NumPy (Huang, Xu and Yu, 2015).

Arrays have shape (time step, feature, batch), so each step is a few vectorized operations over the
whole batch. Both directions run together along an additional axis of length two.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardlake.llm.ragged import lengths_to_offsets

# Small transition scores force the LSTM to rule out plain text from emissions alone, which lets
# ``viterbi_decode`` skip those positions.
MAX_TRANSITION = 0.5


class BiLstmCrf(NamedTuple):
    """Model weights. For each direction, ``gates`` maps a symbol's embedding, the previous hidden
    state and a constant 1 to the input, forget and output gates and the candidate cell state.
    ``transitions[a, b]`` is the score of tag ``b`` following tag ``a``.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls,
        vocab_size: int,
        num_tags: int,
        embed_dim: int,
        hidden_dim: int,
        rng: np.random.Generator,
    ) -> BiLstmCrf:
        """Initialize random weights with a positive forget gate bias."""
        input_dim = embed_dim + hidden_dim + 1
        gates = rng.normal(0, input_dim**-0.5, (2, 4 * hidden_dim, input_dim))
        gates[:, hidden_dim : 2 * hidden_dim, -1] = 0.5
        embedding = rng.normal(0, 0.3, (embed_dim, vocab_size))
        readout = rng.normal(0, hidden_dim**-0.5, (2, num_tags, hidden_dim))
        params = (
            embedding,
            gates,
            readout,
            np.zeros((num_tags, 1)),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the emission score of each tag at each position of ``symbols``.

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        (seq_len, batch_size), embed_dim, hidden_dim = (
            symbols.shape,
            len(self.embedding),
            self.readout.shape[2],
        )
        inputs = np.zeros((2, embed_dim + hidden_dim + 1, batch_size), self.gates.dtype)
        inputs[:, -1] = 1
        hidden = inputs[:, embed_dim:-1]
        cell = np.zeros_like(hidden)
        scores = np.empty((seq_len, 2, len(self.bias), batch_size), inputs.dtype)
        for step in range(seq_len):
            self.embedding.take(symbols[step], 1, inputs[0, :embed_dim], "clip")
            self.embedding.take(symbols[-1 - step], 1, inputs[1, :embed_dim], "clip")
            gates = self.gates @ inputs
            np.tanh(gates, out=gates)
            # (tanh(z) + 1) / 2 equals sigmoid(2z).
            sigmoid_gates = gates[:, : 3 * hidden_dim]
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            in_gate, forget_gate, out_gate, candidate = gates.reshape(
                2, 4, hidden_dim, batch_size
            ).swapaxes(0, 1)
            prev_state = None if cache is None else (inputs.copy(), cell)
            cell = forget_gate * cell
            cell += in_gate * candidate
            cell_tanh = np.tanh(cell)
            np.multiply(out_gate, cell_tanh, out=hidden)
            np.matmul(self.readout, hidden, out=scores[step])
            if cache is not None:
                cache.append(
                    (*prev_state, in_gate, forget_gate, out_gate, candidate, cell_tanh)
                )
        return scores[:, 0] + scores[::-1, 1] + self.bias

    def gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, BiLstmCrf]:
        """Compute the negative log-likelihood of ``tags`` and its gradient by backpropagation."""
        cache, embed_dim = [], len(self.embedding)
        scores = self.emissions(symbols, cache)
        loss, d_emissions, d_transitions = _crf_loss(scores, self.transitions, tags)
        d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_gates = np.zeros_like(self.gates)
        d_readout = np.zeros_like(self.readout)
        d_embedded_inputs = np.empty((embed_dim, 2, *symbols.shape), d_gates.dtype)
        d_hidden = d_cell = 0
        for step in reversed(range(len(cache))):
            inputs, prev_cell, in_gate, forget_gate, out_gate, candidate, cell_tanh = (
                cache[step]
            )
            d_readout += d_scores[step] @ (out_gate * cell_tanh).swapaxes(1, 2)
            d_hidden = d_hidden + self.readout.swapaxes(1, 2) @ d_scores[step]
            d_cell = d_cell + d_hidden * out_gate * (1 - cell_tanh**2)
            gate_grads = [
                d_cell * candidate * 2 * in_gate * (1 - in_gate),
                d_cell * prev_cell * 2 * forget_gate * (1 - forget_gate),
                d_hidden * cell_tanh * 2 * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            ]
            d_preactivations = np.concatenate(gate_grads, axis=1)
            d_gates += d_preactivations @ inputs.swapaxes(1, 2)
            d_inputs = self.gates.swapaxes(1, 2) @ d_preactivations
            d_embedded_inputs[:, :, step] = d_inputs[:, :embed_dim].swapaxes(0, 1)
            d_hidden = d_inputs[:, embed_dim:-1]
            d_cell = d_cell * forget_gate
        symbol_ids = np.stack([symbols, symbols[::-1]]).ravel()
        vocab_size = self.embedding.shape[1]
        d_embedding = [
            np.bincount(symbol_ids, row.ravel(), vocab_size)
            for row in d_embedded_inputs
        ]
        d_bias = d_emissions.sum(axis=(0, 2))[:, None]
        return loss, BiLstmCrf(
            np.array(d_embedding), d_gates, d_readout, d_bias, d_transitions
        )


def train(
    model: BiLstmCrf,
    symbols: np.ndarray,
    tags: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> BiLstmCrf:
    """Train ``model`` in place with Adam. Each row of ``symbols`` and ``tags`` is one sequence."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(symbols), size=batch_size)
        _, grads = model.gradient(symbols[batch_indices].T, tags[batch_indices].T)
        grad_norm = np.sqrt(sum(np.sum(grad**2) for grad in grads))
        step_size = learning_rate * min(1, 2 * (1 - step / (num_steps + 1)))
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, m, v in zip(model, grads, first_moments, second_moments):
            grad = grad / max(grad_norm, batch_size)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        model.transitions.clip(-MAX_TRANSITION, MAX_TRANSITION, out=model.transitions)
    return model


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path of each sequence, given ``scores`` concatenated column-wise.

    Where tag 0 leads by more than any transitions could offset, the best path must use it. These
    positions split a sequence into independent segments, and only those need the recurrence. All
    segments are decoded together, so a long text does not need a long loop. The result is exact.
    """
    entry_gain = transitions - transitions[:, :1]
    exit_gain = transitions - transitions[0]
    max_gain = entry_gain.max(axis=0) + exit_gain.max(axis=1)
    is_ambiguous = (scores[1:] + max_gain[1:, None]).max(axis=0) >= scores[0]
    positions = np.flatnonzero(is_ambiguous)
    is_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
        positions, lengths_to_offsets(lengths)
    )
    sizes = np.diff(np.flatnonzero(is_start), append=len(positions))
    longest_first = np.argsort(-sizes)
    starts = positions[is_start][longest_first]
    sizes = sizes[longest_first]

    # Treat each sequence as padded with tag 0 on both sides, like the segments within it.
    best_scores = np.tile(transitions[0], (len(starts), 1))
    backpointers = []
    for step, num_active in enumerate(
        np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    ):
        path_scores = (
            best_scores[:num_active] + scores[:, starts[:num_active] + step].T
        )[:, :, None] + transitions
        best_scores = path_scores.max(axis=1)
        backpointers.append(path_scores.argmax(axis=1))
    tags = np.zeros(scores.shape[1], np.uint8)
    next_tags = np.zeros(len(starts), int)
    for step, pointers in reversed(list(enumerate(backpointers))):
        num_active = len(pointers)
        next_tags[:num_active] = pointers[np.arange(num_active), next_tags[:num_active]]
        tags[starts[:num_active] + step] = next_tags[:num_active]
    return tags


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its score and transition gradients (expected minus observed counts)."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        unnormalized = exp_scores[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        normalizers[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / normalizers[step]
    exp_scores /= normalizers
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        scores.dtype
    )
    sum_axes = ([0, 2], [0, 2])
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], (exp_scores * backward)[1:], sum_axes
    )
    observed_counts = np.tensordot(one_hot_tags[:-1], one_hot_tags[1:], sum_axes)
    loss = (
        np.log(normalizers).sum()
        - np.sum(scores * one_hot_tags)
        - np.sum(transitions * observed_counts)
    )
    return loss, forward * backward - one_hot_tags, expected_counts - observed_counts
