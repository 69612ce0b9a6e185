"""Closed-form deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1995).

In each round a queue is credited its quantum, sends as many whole tokens as its credit allows, and
carries the remainder over as its deficit. The number of tokens sent after any round is therefore
the floor of its cumulative credit. Each task can compute this for any round without coordinating
with earlier tasks, and gets exactly the same deficits as a single sequential pass.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

import numpy as np

# Fixed-point scale for quanta and credits, in units per token.
TOKEN_SCALE = 1 << 16


def compute_quanta(
    weights: Sequence[float], backlogs: Sequence[int], window: int
) -> list[int]:
    """Allocate a window across the backlogged queues in proportion to their weights.

    Zero-weight queues wait until the others are drained, then split it in proportion to backlog.
    """
    shares = [
        Fraction(weight) if backlog > 0 else 0
        for weight, backlog in zip(weights, backlogs)
    ]
    if not any(shares):
        shares = [Fraction(max(backlog, 0)) for backlog in backlogs]
    total_shares = sum(shares)
    return [ceil(window * TOKEN_SCALE * share / total_shares) for share in shares]


class RoundRobinScheduler:
    """Interleaves queues of ``totals`` tokens into a single stream, one window per round.

    The quanta change only when a queue is drained, so there are at most as many phases as queues.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        self._totals, self._window = list(totals), window
        first_rounds = [0]
        credits = [[0] * len(totals)]
        phase_quanta = []
        while (
            max(
                backlogs := [
                    total * TOKEN_SCALE - credit
                    for total, credit in zip(totals, credits[-1])
                ]
            )
            > 0
        ):
            quanta = compute_quanta(weights, backlogs, window)
            n_rounds = min(
                -(-backlog // quantum)
                for backlog, quantum in zip(backlogs, quanta)
                if quantum
            )
            phase_quanta.append(quanta)
            first_rounds.append(first_rounds[-1] + n_rounds)
            credits.append(
                [
                    credit + n_rounds * quantum
                    for credit, quantum in zip(credits[-1], quanta)
                ]
            )
        self._first_rounds = np.array(first_rounds, np.int64)
        self._credits = np.array(credits, np.int64).T
        self._quanta = np.array([*phase_quanta, [0] * len(totals)], np.int64).T

    def place(self, queue: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a queue's tokens between the first and last of ``bounds`` into segments.

        A segment ends at each bound, at each window boundary, and wherever another queue is served.
        Returns the segments' start offsets in the queue and in the output stream.
        """
        start, end = bounds[0], bounds[-1]
        first_round, last_round = self._round_of(queue, np.array([start, end - 1]))
        if last_round - first_round < end - start:
            rounds = np.arange(first_round, last_round + 1)
            rounds = rounds[self._sent(queue, rounds) < self._sent(queue, rounds + 1)]
        else:
            rounds = np.unique(self._round_of(queue, np.arange(start, end)))
        round_starts = self._sent(queue, rounds)
        sent_by_others = np.zeros_like(round_starts)
        for other_queue in range(len(self._totals)):
            if other_queue != queue:
                sent_by_others += self._sent(
                    other_queue, rounds + (other_queue < queue)
                )

        switch_points = round_starts[1:][np.diff(sent_by_others) > 0]
        window_ends = round_starts + -(round_starts + sent_by_others) % self._window
        window_ends = window_ends[window_ends < np.append(round_starts[1:], end)]
        segment_starts = np.union1d(
            bounds[:-1], np.append(switch_points, window_ends[window_ends > start])
        )
        return (
            segment_starts,
            segment_starts
            + sent_by_others[
                np.searchsorted(round_starts, segment_starts, "right") - 1
            ],
        )

    def _sent(self, queue: int, n_rounds: np.ndarray) -> np.ndarray:
        phases = np.searchsorted(self._first_rounds, n_rounds, "right") - 1
        accrued_credit = (n_rounds - self._first_rounds[phases]) * self._quanta[queue][
            phases
        ]
        return np.minimum(
            (self._credits[queue][phases] + accrued_credit) // TOKEN_SCALE,
            self._totals[queue],
        )

    def _round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        required_credit = (token_offsets + 1) * TOKEN_SCALE
        phases = np.searchsorted(self._credits[queue], required_credit) - 1
        missing_credit = required_credit - self._credits[queue][phases]
        return (
            self._first_rounds[phases]
            + (missing_credit - 1) // self._quanta[queue][phases]
        )
