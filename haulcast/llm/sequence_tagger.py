"""A bidirectional LSTM with a CRF output layer (Lample et al., 2016), for batches of windows.

Arrays are time-major with the window (batch) axis last, so each time step is a few operations on
contiguous rows. Both directions are computed in the same step, stacked along an axis of size 2.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from haulcast.llm.learning import Adam, Weights

# Windows per decoding batch, sized so that one time step's arrays fit in a CPU core's cache.
STEP_WINDOWS = 496


class _LstmState(NamedTuple):
    """The state after one time step; `gates` stacks the input, forget, output and candidate gates."""

    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def initial_weights(
    symbols: int, tags: int, embedding: int, hidden: int, seed: int
) -> Weights:
    shapes = {
        "embedding": (symbols, embedding),
        "gates": (2, 4 * hidden, embedding + hidden + 1),
        "emission": (2, tags, hidden),
        "transition": (tags, tags),
    }
    weights = Weights.random(
        shapes, {"embedding": 0.5, "gates": 0.15, "emission": 0.2}, seed
    )
    # Use a positive forget gate bias so that gradients flow back from the start of training.
    weights["gates"][:, hidden : 2 * hidden, -1] = 0.5
    return weights


def decode(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the most likely tag sequence for each window.

    The LSTM runs on every window. Viterbi decoding is skipped where an upper bound proves that no
    path scores higher than tag 0 at every position.
    """
    transition = weights["transition"]
    candidate_indices = []
    candidate_scores = []
    for start in range(0, symbols.shape[1], STEP_WINDOWS):
        batch = symbols[:, start : start + STEP_WINDOWS]
        scores = _emissions(weights, batch, _steps(weights, batch))
        indices = np.flatnonzero(_may_contain_entity(scores, transition))
        candidate_indices.append(start + indices)
        candidate_scores.append(scores.take(indices, axis=2))
    tags = np.zeros(symbols.shape, np.uint8)
    tags[:, np.concatenate(candidate_indices)] = _viterbi(
        np.concatenate(candidate_scores, axis=2), transition
    )
    return tags


def fit(
    weights: Weights,
    symbols: np.ndarray,
    tags: np.ndarray,
    steps: int,
    batch: int,
    seed: int,
) -> None:
    """Update `weights` in place to maximise the conditional likelihood of the windows' tags."""
    optimizer = Adam(weights.vector)
    rng = np.random.default_rng(seed)
    for step in range(steps):
        indices = rng.integers(symbols.shape[1], size=batch)
        gradient = loss_and_gradient(weights, symbols[:, indices], tags[:, indices])[
            1
        ].vector
        clipped = gradient / max(float(np.linalg.norm(gradient)), batch)
        optimizer.descend(clipped, 0.04 * min(1.0, 2 * (1 - step / steps)))


def loss_and_gradient(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the summed negative log-likelihood and its gradient, by backpropagation through time."""
    states = [_LstmState(*map(np.copy, state)) for state in _steps(weights, symbols)]
    gradient = Weights(weights.shapes)
    scores = _emissions(weights, symbols, iter(states))
    loss, d_scores, gradient["transition"] = _crf_loss_and_gradients(
        scores, weights["transition"], tags
    )

    inputs, gates, cells, hidden = map(np.stack, zip(*states, strict=True))
    d_scores = _stack_bidirectional(d_scores)
    gradient["emission"] = (d_scores @ hidden.mT).sum(axis=0)
    d_hidden = weights["emission"].mT @ d_scores

    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    tanh_cells = np.tanh(cells)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    d_hidden_d_cell = output_gate * (1 - tanh_cells**2)
    d_gates = 2 * gates * (1 - gates)
    d_gates[:, :, 3] = 1 - candidate**2
    d_gates *= np.stack([candidate, prev_cells, tanh_cells, input_gate], axis=2)

    embedding_dim = weights.shapes["embedding"][1]
    d_preactivations = d_gates.reshape(len(states), 2, -1, symbols.shape[1])
    d_inputs = np.empty_like(inputs)
    d_hidden_next = d_cell_next = 0
    for t in reversed(range(len(states))):
        d_output = d_hidden[t] + d_hidden_next
        d_cell = d_output * d_hidden_d_cell[t] + d_cell_next
        d_gates[t] *= np.stack([d_cell, d_cell, d_output, d_cell], axis=1)
        np.matmul(weights["gates"].mT, d_preactivations[t], out=d_inputs[t])
        d_hidden_next = d_inputs[t, :, embedding_dim:-1]
        d_cell_next = d_cell * forget_gate[t]

    gradient["gates"] = (d_preactivations @ inputs.mT).sum(axis=0)
    symbol_ids = _stack_bidirectional(symbols).ravel()
    for index, column in enumerate(gradient["embedding"].T):
        column[:] = np.bincount(symbol_ids, d_inputs[:, :, index].ravel(), len(column))
    return loss, gradient


def _may_contain_entity(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Flag windows where a span of non-zero tags could outscore tag 0, using a per-step upper bound."""
    gains = transition - transition[0, 0]
    max_enter = gains[0, 1:].max()
    max_stay = gains[1:, 1:].max()
    max_exit = gains[1:, 0].max()
    margin = scores[:, 1:].max(axis=1) - scores[:, 0]
    for t in range(1, len(margin)):
        margin[t] += np.maximum(margin[t - 1] + max_stay, max_enter)
    return (margin[:-1] >= -max_exit).any(axis=0) | (margin[-1] >= 0)


def _viterbi(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return the highest-scoring path for each window. Overwrites `scores`."""
    for t in range(1, len(scores)):
        scores[t] += (scores[t - 1][:, None] + transition[:, :, None]).max(axis=0)
    tags = np.empty((len(scores), scores.shape[2]), np.uint8)
    tags[-1] = best_tags = scores[-1].argmax(axis=0)
    for t in reversed(range(len(scores) - 1)):
        tags[t] = best_tags = (scores[t] + transition[:, best_tags]).argmax(axis=0)
    return tags


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([values, values[::-1]], axis=1))


def _steps(weights: Weights, symbols: np.ndarray) -> Iterator[_LstmState]:
    """Yield the LSTM state at each time step. The next step overwrites the yielded buffers."""
    embedding = weights["embedding"]
    gate_weights = weights["gates"]
    embedding_dim = embedding.shape[1]
    hidden_size = gate_weights.shape[1] // 4
    n_windows = symbols.shape[1]
    inputs, next_inputs = _aligned_zeros(
        2, 2, embedding_dim + hidden_size + 1, n_windows
    )
    inputs[:, -1] = next_inputs[:, -1] = 1
    gate_buffer, (cell, tmp) = _aligned_zeros(
        2, 4 * hidden_size, n_windows
    ), _aligned_zeros(2, 2, hidden_size, n_windows)
    gates = gate_buffer.reshape(2, 4, hidden_size, n_windows)
    sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
        :, :3
    ], gates.swapaxes(0, 1)
    for symbol_ids in _stack_bidirectional(symbols):
        inputs[:, :embedding_dim] = embedding.take(symbol_ids, axis=0).mT
        # A sigmoid is a rescaled tanh, so one tanh call activates all four gates.
        np.tanh(np.matmul(gate_weights, inputs, out=gate_buffer), out=gate_buffer)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=tmp)
        hidden = np.multiply(
            np.tanh(cell, out=tmp), output_gate, out=next_inputs[:, embedding_dim:-1]
        )
        yield _LstmState(inputs, gates, cell, hidden)
        inputs, next_inputs = next_inputs, inputs


def _emissions(
    weights: Weights, symbols: np.ndarray, states: Iterator[_LstmState]
) -> np.ndarray:
    emission = weights["emission"]
    scores = _aligned_zeros(len(symbols), emission.shape[1], symbols.shape[1])
    forward, backward = step_scores = _aligned_zeros(2, *scores.shape[1:])
    for t, state in enumerate(states):
        np.matmul(emission, state.hidden, out=step_scores)
        scores[t] += forward
        scores[-1 - t] += backward
    return scores


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a zeroed array aligned to a 64-byte cache line for faster SIMD operations."""
    size = math.prod(shape)
    padded = np.zeros(size + 16, np.float32)
    return padded[-padded.ctypes.data % 64 // 4 :][:size].reshape(shape)


def _crf_loss_and_gradients(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its emission and transition gradients, using scaled forward-backward."""
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transition = np.exp(transition, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transition.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in reversed(range(len(exp_scores) - 1)):
        backward[t] = exp_transition @ (exp_scores[t + 1] * backward[t + 1])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transition))[:, None]).astype(
        np.float32
    )
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_transitions = exp_transition * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot_tags).sum()
        - (transition * observed_transitions).sum()
    )
    # Round so that near-zero probabilities do not become subnormal floats, which are slow.
    d_scores = (forward * backward - one_hot_tags).round(9).astype(np.float32)
    return float(loss), d_scores, expected_transitions - observed_transitions
