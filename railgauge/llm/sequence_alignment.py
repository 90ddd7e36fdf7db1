"""Word-level template-to-text alignment: banded local alignment, followed by chaining across longer gaps."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from railgauge.llm.arrays import run_offsets

MATCH, _PENALTY = 2, 1
# Past _SHORT_GAP words, the gap penalty grows by only one per _GAP_STRETCH words.
_SHORT_GAP, _GAP_STRETCH = 10, 16


class AlignedBlock(NamedTuple):
    """A run of ``length`` matching words, starting at the given template and text positions."""

    in_template: int
    in_text: int
    length: int


def banded_alignment(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> dict[int, int]:
    """Map template positions to text positions for the matching words of the best local alignment.

    Template word ``i`` is only aligned with the text within ``band`` words of ``i + diagonal``.
    """
    text_positions = np.arange(len(template))[:, None] + np.arange(
        diagonal - band, diagonal + band + 1
    )
    is_match = (
        (text.take(text_positions, mode="clip") == template[:, None])
        & (text_positions >= 0)
        & (text_positions < len(text))
    )
    match_scores = np.where(is_match, MATCH, -_PENALTY)
    gap_penalties = _PENALTY * np.arange(2 * band + 1)
    scores = np.zeros((len(template) + 1, 2 * band + 2), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] - _PENALTY), 0
        )
        row[:-1] = (
            np.maximum.accumulate(candidate_scores + gap_penalties) - gap_penalties
        )

    alignment = {}
    row, col = map(int, np.unravel_index(scores.argmax(), scores.shape))
    while scores[row, col] > 0:
        if scores[row, col] == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if is_match[row, col]:
                alignment[row] = int(text_positions[row, col])
        elif scores[row, col] == scores[row - 1, col + 1] - _PENALTY:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return alignment


def gap_cost(gap_lengths: np.ndarray) -> np.ndarray:
    return _PENALTY * np.minimum(gap_lengths, _SHORT_GAP + gap_lengths / _GAP_STRETCH)


def chain_aligned_pairs(
    pairs: Iterable[tuple[int, int]],
) -> Iterator[tuple[float, list[AlignedBlock]]]:
    """Chain collinear (template, text) position pairs and yield ``(score, blocks)`` for each chain, best first.

    An inserted or deleted paragraph is penalized little more than a sentence, so it does not split a match.
    """
    diagonal, position = np.array(
        sorted(
            (text_pos - template_pos, template_pos) for template_pos, text_pos in pairs
        )
    ).T
    offsets = run_offsets(diagonal, position - np.arange(len(position)))
    order = np.argsort((position + diagonal)[offsets[:-1]], kind="stable")
    template_starts = position[offsets[order]]
    text_starts = (position + diagonal)[offsets[order]]
    lengths = np.diff(offsets)[order]
    # Limit the lookback window: no chain scores high enough to bridge a longer gap.
    window_starts = np.searchsorted(
        text_starts, text_starts - (MATCH * _GAP_STRETCH + 1) * (position.max() + 1)
    )

    scores = MATCH * lengths.astype(float)
    predecessors = np.full(len(text_starts), -1)
    trims = np.zeros(len(text_starts), np.int64)
    for block in np.flatnonzero(window_starts < np.arange(len(text_starts))).tolist():
        window = slice(window_starts[block], block)
        gaps = (
            np.stack(
                (
                    template_starts[block] - template_starts[window],
                    text_starts[block] - text_starts[window],
                )
            )
            - lengths[window]
        )
        overlap = np.maximum(-gaps.min(axis=0), 0)
        chain_scores = (
            scores[window]
            + MATCH * (lengths[block] - overlap)
            - gap_cost(gaps.max(axis=0) + overlap)
        )
        best = np.where(overlap < lengths[block], chain_scores, 0).argmax()
        if overlap[best] < lengths[block] and chain_scores[best] > scores[block]:
            scores[block], predecessors[block], trims[block] = (
                chain_scores[best],
                window.start + best,
                overlap[best],
            )

    blocks = [
        AlignedBlock(*row)
        for row in np.column_stack(
            (template_starts + trims, text_starts + trims, lengths - trims)
        ).tolist()
    ]
    is_used = np.append(np.zeros(len(text_starts), bool), True)
    for last in np.argsort(-scores, kind="stable").tolist():
        block, chain = last, []
        while not is_used[block]:
            is_used[block] = True
            chain.append(block)
            block = predecessors[block]
        if chain:
            first = chain[-1]
            yield scores[last] - scores[first] + MATCH * blocks[first].length, [
                blocks[i] for i in chain[::-1]
            ]
