"""Banded global alignment and local alignment of two hash sequences."""

import math
from typing import NamedTuple

import numpy as np

STRIP_COLUMNS = 2048
MATCH, MISMATCH, GAP = 2, -1, -1
# Prevents floating-point rounding from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9


def count_banded_matches(
    a: np.ndarray, b: np.ndarray, min_matches: int, strip_columns: int = STRIP_COLUMNS
) -> int:
    """Count the matches in the best global alignment; counts below ``min_matches`` may be too low.

    An alignment that reaches ``min_matches`` has a limited number of gaps, which bounds its
    distance from the diagonal, so only that band is computed. The band is split into strips whose
    rows are integer bit vectors, following Crochemore et al., "A fast and practical bit-vector
    algorithm for the longest common subsequence problem" (2001). Memory use is linear in the
    sequence lengths.
    """
    columns, rows = a.tolist(), b.tolist()
    carries, matches = bytearray(len(rows)), 0
    for start in range(0, len(columns), strip_columns):
        strip = columns[start : start + strip_columns]
        width = len(strip)
        match_masks = dict.fromkeys(strip, 0)
        for position, value in enumerate(strip):
            match_masks[value] |= 1 << position
        unmatched = full_mask = (1 << width) - 1
        first_row = max(0, start - (len(columns) - min_matches))
        for row in range(
            first_row, min(len(rows), start + width + len(rows) - min_matches)
        ):
            match_bits = unmatched & match_masks.get(rows[row], 0)
            if match_bits or carries[row]:
                row_sum = unmatched + match_bits + carries[row]
                carries[row] = row_sum >> width
                unmatched = (row_sum | unmatched ^ match_bits) & full_mask
        matches += width - unmatched.bit_count()
    return matches


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())


def are_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether some alignment of matches and gaps reaches a match ratio of ``threshold``."""
    min_matches = math.ceil(threshold / (1 + threshold) * (len(a) + len(b)) - TOLERANCE)
    for _ in ("start", "end"):
        prefix_len = _common_prefix_length(a, b)
        a = a[prefix_len:][::-1]
        b = b[prefix_len:][::-1]
        min_matches = min_matches - prefix_len
    if min_matches <= 0:
        return True
    if min_matches > min(len(a), len(b)) or min_matches > np.isin(a, b).sum():
        return False
    return count_banded_matches(a, b, min_matches) >= min_matches


class LocalAlignment(NamedTuple):
    """The best local alignment score and the corresponding span of the passage."""

    score: int
    start: int
    end: int


def _find_best_end(query: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word in query:
        diagonal_scores = scores[:-1] + np.where(passage == word, MATCH, MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal_scores, scores[1:] + GAP), 0)
        # With a linear gap penalty, horizontal gaps reduce to a running maximum.
        scores = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        np.maximum(best_scores, scores, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> LocalAlignment:
    """Compute the best local alignment row by row, then find its start with a reverse pass."""
    score, end = _find_best_end(query, passage)
    _, length = _find_best_end(query[::-1], passage[:end][::-1])
    return LocalAlignment(score, end - length, end)
