"""Find the maximal scoring segments of a sequence and estimate their statistical significance.

The search follows Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring
subsequences" (1999). The statistics follow Karlin and Altschul (1990, 1993).
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open range of positions ``[start, end)`` and its total score."""

    start: int
    end: int
    score: float


class _OpenSegment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    next_lower: int


def maximal_segments(
    hits: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Return all maximal scoring segments in order, in time linear in the number of ``hits``.

    Args:
        hits: ``(position, score)`` pairs for the positive scores, in ascending position order.
        background_score: The negative score assigned to every other position.
    """
    stack: list[_OpenSegment] = []
    running_total, end = 0.0, 0
    for position, score in hits:
        start = position
        total_before = running_total + background_score * (position - end)
        running_total = total_before + score
        end = position + 1
        while True:
            lower_idx = len(stack) - 1
            while lower_idx >= 0 and stack[lower_idx].total_before >= total_before:
                lower_idx = stack[lower_idx].next_lower
            if lower_idx < 0 or stack[lower_idx].total_after >= running_total:
                break
            start = stack[lower_idx].start
            total_before = stack[lower_idx].total_before
            del stack[lower_idx:]
        stack.append(_OpenSegment(start, end, total_before, running_total, lower_idx))
    return [Segment(s.start, s.end, s.total_after - s.total_before) for s in stack]


@dataclass(frozen=True)
class ExtremeValues:
    """Karlin-Altschul null model for segment scores.

    The expected number of segments scoring at least x in a background sequence of length n is
    ``rate * n * exp(-decay * (x - floor))``, where ``floor`` is the minimum segment score. The
    maximum score then follows a Gumbel distribution whose mode grows with log n.
    """

    rate: float
    decay: float
    floor: float = 0.0

    @classmethod
    def fit(
        cls,
        n_positions: float,
        n_segments: float,
        total_score: float,
        floor: float = 0.0,
    ) -> "ExtremeValues":
        """Fit by maximum likelihood, adding one pseudo-segment with the decay of true log-odds."""
        excess = total_score - n_segments * floor
        return cls(
            (n_segments + 1) / (n_positions + 1), (n_segments + 1) / (excess + 1), floor
        )

    def surprise(self, score: float, n_positions: int) -> float:
        """Return the negative log E-value (expected number of chance segments scoring this high)."""
        return self.decay * (score - self.floor) - math.log(self.rate * n_positions)

    def p_value(self, score: float, n_positions: int) -> float:
        """Return the null probability that a sequence this long has a segment scoring this high."""
        return -math.expm1(-math.exp(-self.surprise(score, n_positions)))

    def evidence(self, scores: Iterable[float], n_positions: int) -> float:
        """Sum the negative log E-values of the segments with an E-value below 1."""
        return sum(
            (max(self.surprise(score, n_positions), 0.0) for score in scores), 0.0
        )
