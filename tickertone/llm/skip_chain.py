"""Loopy belief propagation on a skip-chain graph: a linear chain of words with additional long-range edges."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_SWEEPS = 100
_CONVERGENCE_TOLERANCE = 0.02


class Edges(NamedTuple):
    """Edges that share a potential table. Each word is the tail of at most one edge and the head of at most one."""

    tails: np.ndarray
    heads: np.ndarray


class BeliefPropagation:
    """Sum-product message passing in log space. ``scores`` has one row per label and one column per word.

    After the first sweep, only words whose belief has changed resend messages, so later sweeps scale with the number
    of entities. Messages are initialised as if every sender had label 0, as nearly all do. On an acyclic graph the
    marginals are exact up to ``tolerance``. With cycles, messages may not converge; ``unsettled`` lists the words whose
    beliefs were still changing after ``max_sweeps`` sweeps.
    """

    def __init__(
        self,
        scores: np.ndarray,
        edges: Sequence[Edges],
        tables: np.ndarray,
        tolerance: float = _CONVERGENCE_TOLERANCE,
        max_sweeps: int = MAX_SWEEPS,
    ):
        tables = tables.astype(np.float32)
        # A lane is one direction of an edge type: 2n holds the forward edges of type n and 2n + 1 the backward edges.
        self._lanes = [
            lane
            for (tails, heads), log_potentials in zip(edges, tables)
            for lane in (
                (tails, heads, log_potentials),
                (heads, tails, log_potentials.T),
            )
        ]
        self._beliefs = np.array(scores, np.float32, order="C")
        self._messages = []
        for _, receivers, log_potentials in self._lanes:
            self._messages.append(
                np.repeat(
                    (log_potentials[0] - log_potentials[0, 0])[:, None],
                    len(receivers),
                    axis=1,
                )
            )
            _add_columns(self._beliefs, receivers, self._messages[-1])

        stale = np.ones((len(self._lanes), scores.shape[1]), bool)
        for _ in range(max_sweeps):
            for lane_idx in range(len(self._lanes)):
                self._send(lane_idx, stale, tolerance)
            if not stale.any():
                break
        self.unsettled = np.flatnonzero(stale.any(axis=0))

    def marginals(self) -> np.ndarray:
        return _softmax(self._beliefs)

    def pair_totals(self, edge_type: int) -> np.ndarray:
        """Return the expected count of each label pair over the edges of the given type."""
        all_edges = np.arange(len(self._lanes[2 * edge_type][0]))
        tail_probs, head_probs = (
            self._outgoing(lane_idx, all_edges)
            for lane_idx in (2 * edge_type, 2 * edge_type + 1)
        )
        potentials = np.exp(self._lanes[2 * edge_type][2])
        return potentials * (
            tail_probs
            / (tail_probs * (potentials @ head_probs)).sum(axis=0)
            @ head_probs.T
        )

    def _outgoing(self, lane_idx: int, edge_indices: np.ndarray) -> np.ndarray:
        """Return each sender's cavity distribution: its belief excluding the message from the receiver."""
        senders = self._lanes[lane_idx][0][edge_indices]
        return _softmax(
            self._beliefs.take(senders, axis=1)
            - self._messages[lane_idx ^ 1].take(edge_indices, axis=1)
        )

    def _send(self, lane_idx: int, stale: np.ndarray, tolerance: float) -> None:
        senders, receivers, log_potentials = self._lanes[lane_idx]
        active_edges = np.flatnonzero(stale[lane_idx][senders])
        stale[lane_idx] = False
        if len(active_edges):
            new_messages = np.log(
                np.exp(log_potentials.T) @ self._outgoing(lane_idx, active_edges)
            )
            delta = (
                new_messages
                - new_messages[0]
                - self._messages[lane_idx].take(active_edges, axis=1)
            )
            _add_columns(self._messages[lane_idx], active_edges, delta)
            _add_columns(self._beliefs, receivers[active_edges], delta)
            changed_words = receivers[
                active_edges[np.abs(delta).max(axis=0) > tolerance]
            ]
            stale[
                np.ix_(
                    [idx for idx in range(len(stale)) if idx != lane_idx ^ 1],
                    changed_words,
                )
            ] = True


def _add_columns(target: np.ndarray, columns: np.ndarray, deltas: np.ndarray) -> None:
    for row, delta in zip(target, deltas):
        row[columns] += delta


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)
