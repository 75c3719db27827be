"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one tanh layer. The output is a two-level hierarchical softmax that
predicts a token group and then a member of that group (Goodman, 2001). It is exactly normalised
and its cost scales with the square root of the vocabulary size.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from haulcast.llm.arrays import sizes_to_offsets
from haulcast.llm.learning import Weights


class _Activations(NamedTuple):
    """Forward-pass state with targets sorted by group; `order` holds their original indices."""

    order: np.ndarray
    groups: list[tuple[int, slice]]
    context: np.ndarray
    hidden: np.ndarray
    choices: tuple[np.ndarray, np.ndarray]
    probabilities: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-token model defined by its context radius and layer sizes.

    Methods take one token id sequence per row and predict all but `reach` tokens at each end.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    groups: int = 64
    members: int = 64

    @property
    def tokens(self) -> int:
        return self.groups * self.members

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> Weights:
        """Initialize weights to predict the unigram distribution regardless of context."""
        shapes = {
            "embedding": (self.tokens, self.embedding),
            "hidden": (2 * self.reach * self.embedding, self.hidden),
            "group": (self.hidden, self.groups),
            "member": (self.groups, self.hidden, self.members),
        }
        weights = Weights.random(shapes, {"embedding": 0.1, "hidden": 0.2}, seed)
        freq_table = frequencies.reshape(self.members, self.groups).T
        weights["group"][-1] = np.log(freq_table.sum(axis=1) / freq_table.sum())
        weights["member"][:, -1] = np.log(
            freq_table / freq_table.sum(axis=1, keepdims=True)
        )
        return weights

    def log_probabilities(self, weights: Weights, sequences: np.ndarray) -> np.ndarray:
        """Return each target's log-probability given its context, flattened in sequence order."""
        state = self._forward(weights, sequences)
        rows = np.arange(len(state.order))
        log_probs = np.zeros(len(rows))
        for labels, probabilities in zip(
            state.choices, state.probabilities, strict=True
        ):
            log_probs[state.order] += np.log(
                probabilities[rows, labels] + np.float64(1e-45)
            )
        return log_probs

    def gradient(
        self, weights: Weights, sequences: np.ndarray, ignored: int
    ) -> Weights:
        """Return the gradient of the summed negative log-likelihood, skipping `ignored` targets."""
        state = self._forward(weights, sequences)
        gradient = Weights(weights.shapes)
        ignored_rows = np.flatnonzero(self._targets(sequences)[state.order] == ignored)
        for labels, d_logits in zip(state.choices, state.probabilities, strict=True):
            d_logits[np.arange(len(labels)), labels] -= 1
            d_logits[ignored_rows] = 0
        d_group_logits, d_member_logits = state.probabilities

        gradient["group"] = state.hidden.T @ d_group_logits
        w_member = weights["member"]
        d_member = gradient["member"]
        d_hidden = state.hidden.copy()
        for group, rows in state.groups:
            np.matmul(state.hidden[rows].T, d_member_logits[rows], out=d_member[group])
            np.matmul(d_member_logits[rows], w_member[group].T, out=d_hidden[rows])
        d_hidden += d_group_logits @ weights["group"].T
        d_hidden *= 1 - state.hidden**2
        d_preactivation = np.empty_like(d_hidden)
        d_preactivation[state.order] = d_hidden

        gradient["hidden"] = state.context.T @ d_preactivation
        d_embedded = np.zeros((self.embedding, *sequences.shape), np.float32)
        context_shape = (2 * self.reach, self.embedding, len(sequences), -1)
        d_context = (weights["hidden"] @ d_preactivation.T).reshape(context_shape)
        for cols, grad in zip(self._neighbours(sequences), d_context, strict=True):
            d_embedded[:, :, cols] += grad
        for column, grad in zip(gradient["embedding"].T, d_embedded, strict=True):
            column[:] = np.bincount(sequences.ravel(), grad.ravel(), self.tokens)
        return gradient

    def _targets(self, sequences: np.ndarray) -> np.ndarray:
        return sequences[:, self.reach : -self.reach].ravel()

    def _neighbours(self, sequences: np.ndarray) -> list[slice]:
        n_targets = sequences.shape[1] - 2 * self.reach
        shifts = (shift for shift in range(2 * self.reach + 1) if shift != self.reach)
        return [slice(shift, shift + n_targets) for shift in shifts]

    def _forward(self, weights: Weights, sequences: np.ndarray) -> _Activations:
        member, group = np.divmod(
            self._targets(sequences).astype(np.uint16), np.uint16(self.groups)
        )
        order = np.argsort(group, kind="stable")
        bounds = pairwise(sizes_to_offsets(np.bincount(group)).tolist())
        groups = [
            (index, slice(*span))
            for index, span in enumerate(bounds)
            if span[0] < span[1]
        ]

        context_ids = np.stack(
            [sequences[:, cols] for cols in self._neighbours(sequences)], axis=-1
        )
        context = weights["embedding"].take(context_ids, axis=0).reshape(len(order), -1)
        hidden = np.tanh(context @ weights["hidden"]).take(order, axis=0)
        # Fix the last hidden unit at 1 so its weights act as the output biases.
        hidden[:, -1] = 1
        w_member = weights["member"]
        member_logits = np.empty((len(order), self.members), np.float32)
        for index, rows in groups:
            np.matmul(hidden[rows], w_member[index], out=member_logits[rows])
        probabilities = (_softmax(hidden @ weights["group"]), _softmax(member_logits))
        labels = (group[order], member[order])
        return _Activations(order, groups, context, hidden, labels, probabilities)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax in place. Clipping avoids overflow more cheaply than subtracting row maxima."""
    np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    logits *= 1 / (logits @ np.ones((logits.shape[1], 1), np.float32))
    return logits
