"""All maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, ISMB 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class _CandidateSegment(NamedTuple):
    """A candidate segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest preceding candidate with a lower ``before``, or -1 if there is none.
    """

    first: int
    last: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], gap: float
) -> list[tuple[int, int, float]]:
    """Return ``(first, last, score)`` for the top-scoring segment and, recursively, those to its left and right.

    ``hits`` holds the ``(position, score)`` pairs with a positive score, in position order. Every other
    position scores ``gap``, which is negative, so the scan only needs to visit the hits.
    """
    candidates: list[_CandidateSegment] = []
    cumulative_score, prev_position = 0.0, -1
    for position, score in hits:
        first = position
        before = cumulative_score + gap * (position - prev_position - 1)
        cumulative_score = before + score
        prev_position = position
        idx = len(candidates) - 1
        while idx >= 0 and (
            candidates[idx].before >= before or candidates[idx].after < cumulative_score
        ):
            candidate = candidates[idx]
            if candidate.before < before:
                first, before = candidate.first, candidate.before
                del candidates[idx:]
            idx = candidate.lower
        candidates.append(
            _CandidateSegment(first, position, before, cumulative_score, idx)
        )
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in candidates
    ]
