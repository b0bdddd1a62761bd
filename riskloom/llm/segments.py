"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    start: int
    stop: int
    # Cumulative score before the first element and after the last element.
    low: float
    high: float
    # Index of the nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, ordered by position.

    Uses the linear-time algorithm of Ruzzo and Tompa (1999), iterating over positive scores only.
    """
    positions = np.flatnonzero(scores > 0)
    prefix_sums = np.cumsum(scores)[positions]
    candidates: list[_Candidate] = []
    for position, score, high in zip(
        positions.tolist(), scores[positions].tolist(), prefix_sums.tolist()
    ):
        start = position
        low = high - score
        prev_idx = len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].low >= low:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].high >= high:
                break
            merged = candidates[prev_idx]
            del candidates[prev_idx:]
            start = merged.start
            low = merged.low
            prev_idx = merged.lower
        candidates.append(_Candidate(start, position + 1, low, high, prev_idx))
    return [Segment(c.start, c.stop, c.high - c.low) for c in candidates]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """The null distribution of segment scores.

    A random sequence of ``n`` elements is expected to contain ``n * exp(log_rate - decay * s)``
    segments scoring at least ``s``. The maximum score then follows a Gumbel distribution (Karlin
    and Altschul, 1990).
    """

    decay: float
    log_rate: float

    @classmethod
    def fit(
        cls, elements: int, segments: int, total: float, squares: float
    ) -> ExtremeValueDistribution:
        """Fit a shifted exponential tail to null segment scores by the method of moments.

        Adds one pseudo-observation with mean and variance 1, the theoretical values for log-odds.
        """
        mean = (total + 1) / (segments + 1)
        stddev = math.sqrt(max((squares + 2) / (segments + 1) - mean**2, 1e-6))
        return cls(
            1 / stddev, math.log((segments + 1) / (elements + 1)) + mean / stddev - 1
        )

    def surprise(self, score: float, elements: int) -> float:
        """Return the negative log E-value (the expected count of random segments scoring this high)."""
        return self.decay * score - self.log_rate - math.log(elements)

    def evidence(
        self, scores: Iterable[float], elements: int, max_e_value: float
    ) -> float:
        """Return the negative log p-value of a sequence's segments.

        Uses either the top segment alone or its sum statistic with the next-best significant
        segments (Karlin and Altschul, 1993), whichever gives the smallest p-value.
        """
        normalized_scores = sorted(
            (self.surprise(score, elements) for score in scores), reverse=True
        )
        if not normalized_scores:
            return 0.0
        best = normalized_scores[0]
        neg_log_p_values = [
            best if best > 30 else -math.log(-math.expm1(-math.exp(min(-best, 30))))
        ]
        significant = [
            s for s in normalized_scores if s > max(0.0, -math.log(max_e_value))
        ]
        for count, total in enumerate(accumulate(significant), 1):
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            neg_log_p_values.append(
                total - (count - 1) * math.log(max(total, count)) + log_factorials
            )
        return max(neg_log_p_values)
