"""Collinear chaining of seed matches between two texts using a Fenwick tree, and word alignment along a chain."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import pairwise

# A run of matching words: (start position in the text, start position in the source, length).
Match = tuple[int, int, int]

# Score per matched word. The gap penalty is 1 per skipped word, in either the text or the source.
MATCH_SCORE = 16
# A chain is split where the gap between consecutive seeds exceeds this.
MAX_GAP = 128
# During seed extension, each matched word offsets this many edits. Extension stops once the score drops
# MAX_EXCESS_EDITS below the best score (X-drop).
EDITS_PER_MATCH = 4
MAX_EXCESS_EDITS = 10


class MaxFenwickTree:
    """A prefix-maximum Fenwick tree of ``(score, label)`` entries that only increase. Updates and queries are O(log n)."""

    NOTHING = (0, -1)

    def __init__(self, slots: int):
        self._tree = [self.NOTHING] * (slots + 1)

    def offer(self, slot: int, entry: tuple[int, int]) -> None:
        slot += 1
        while slot < len(self._tree) and self._tree[slot] < entry:
            self._tree[slot] = entry
            slot += slot & -slot

    def best_below(self, slot: int) -> tuple[int, int]:
        best = self.NOTHING
        while slot:
            best = max(best, self._tree[slot])
            slot &= slot - 1
        return best


def compute_chain_scores(matches: Sequence[Match]) -> tuple[list[int], list[int]]:
    """Return the best score of a chain ending at each match, and the index of that match's predecessor (or -1).

    `matches` must be sorted by text position. Because the gap penalty is a sum over both sequences, the best
    predecessor maximizes score plus end positions among the matches that end before the current one. The sweep
    enforces that ordering in the text, and the Fenwick tree enforces it in the source.
    """
    ends = [
        (text_pos + length, source_pos + length, index)
        for index, (text_pos, source_pos, length) in enumerate(matches)
    ]
    pending_ends = sorted(ends, reverse=True)
    source_ends = sorted({source_end for _, source_end, _ in ends})
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for text_pos, source_pos, length in matches:
        while pending_ends[-1][0] <= text_pos:
            text_end, source_end, index = pending_ends.pop()
            tree.offer(
                bisect_left(source_ends, source_end),
                (scores[index] + text_end + source_end, index),
            )
        prefix_max, index = tree.best_below(bisect_right(source_ends, source_pos))
        gain = prefix_max - text_pos - source_pos
        scores.append(length * MATCH_SCORE + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def find_collinear_chains(seeds: Iterable[Match]) -> list[list[Match]]:
    """Group seeds into chains with increasing text and source positions, extracting the highest-scoring chain first."""
    matches = _merge_overlapping_seeds(sorted(seeds))
    if len(matches) == 1:
        return [matches]
    scores, predecessors = compute_chain_scores(matches)
    chains, unused = [], set(range(len(matches)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while index in unused and not (
            chain and _gap(matches[index], chain[-1]) > MAX_GAP
        ):
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align(
    text: tuple[int, ...], source: tuple[int, ...], chain: Sequence[Match]
) -> list[Match]:
    """Return the runs of matching words along a chain.

    Each seed is verified and extended to a maximal exact match. The gaps between seeds and the regions beyond the
    outermost seeds are then aligned outwards from each seed for as long as matches offset the edit penalties.
    """
    extended_seeds, end_by_diagonal = [], {}
    for text_pos, source_pos, length in chain:
        if (
            end_by_diagonal.get(text_pos - source_pos, -1) < text_pos + length
            and (n_forward := _match_length(text, source, text_pos, source_pos, 1))
            >= length
        ):
            n_backward = _match_length(text, source, text_pos - 1, source_pos - 1, -1)
            extended_seeds.append(
                (text_pos - n_backward, source_pos - n_backward, n_backward + n_forward)
            )
            end_by_diagonal[text_pos - source_pos] = text_pos + n_forward

    runs = list(extended_seeds)
    for left, right in pairwise(
        [(0, 0, 0), *extended_seeds, (len(text), len(source), 0)]
    ):
        text_pos, source_pos, length = left
        text_end, source_end, next_length = right
        if length:
            for text_offset, source_offset, run_length in _extend_alignment(
                text[text_pos + length : text_end],
                source[source_pos + length : source_end],
            ):
                left = (
                    text_pos + length + text_offset,
                    source_pos + length + source_offset,
                    run_length,
                )
                runs.append(left)
        if next_length:
            reversed_gaps = (
                text[left[0] + left[2] : text_end][::-1],
                source[left[1] + left[2] : source_end][::-1],
            )
            runs += [
                (
                    text_end - text_offset - run_length,
                    source_end - source_offset - run_length,
                    run_length,
                )
                for text_offset, source_offset, run_length in _extend_alignment(
                    *reversed_gaps
                )
            ]
    return sorted(runs)


def _merge_overlapping_seeds(seeds: Sequence[Match]) -> list[Match]:
    matches = [seeds[0]]
    for text_pos, source_pos, length in seeds[1:]:
        prev_text_pos, prev_source_pos, prev_length = matches[-1]
        if text_pos - prev_text_pos == source_pos - prev_source_pos <= prev_length:
            matches[-1] = (
                prev_text_pos,
                prev_source_pos,
                max(prev_length, text_pos + length - prev_text_pos),
            )
        else:
            matches.append((text_pos, source_pos, length))
    return matches


def _gap(earlier: Match, later: Match) -> int:
    return max(later[0] - earlier[0], later[1] - earlier[1]) - earlier[2]


def _match_length(
    text: Sequence[int],
    source: Sequence[int],
    text_pos: int,
    source_pos: int,
    direction: int,
) -> int:
    """Count consecutive matching words from the given positions, scanning forwards (1) or backwards (-1)."""
    max_length = (
        min(len(text) - text_pos, len(source) - source_pos)
        if direction > 0
        else min(text_pos, source_pos) + 1
    )
    for offset in range(0, max_length * direction, direction):
        if text[text_pos + offset] != source[source_pos + offset]:
            return abs(offset)
    return max_length


def _extend_alignment(
    text: tuple[int, ...], source: tuple[int, ...]
) -> tuple[Match, ...]:
    """Align two sequences from their starts and return the matching runs of the highest-scoring prefix alignment.

    For each edit count, only the furthest-reaching path on each diagonal is kept, as in Ukkonen's algorithm.
    """
    if set(text).isdisjoint(source):
        return ()
    # Maps each diagonal (source position minus text position) to (text position, matched word count, matching runs).
    paths = {0: (0, 0, ())}
    best_runs, best_score, n_edits = (), -1, 0
    while paths:
        next_paths = {}
        for diagonal, (text_pos, n_matched, runs) in paths.items():
            if length := _match_length(text, source, text_pos, text_pos + diagonal, 1):
                text_pos, n_matched, runs = (
                    text_pos + length,
                    n_matched + length,
                    (*runs, (text_pos, text_pos + diagonal, length)),
                )
            score = EDITS_PER_MATCH * n_matched - n_edits
            if score >= best_score:
                best_runs, best_score = runs, score
            if best_score - score < MAX_EXCESS_EDITS:
                for next_diagonal, next_pos in (
                    (diagonal, text_pos + 1),
                    (diagonal - 1, text_pos + 1),
                    (diagonal + 1, text_pos),
                ):
                    if next_pos < len(text) and next_pos + next_diagonal < len(source):
                        next_paths[next_diagonal] = max(
                            next_paths.get(next_diagonal, ()),
                            (next_pos, n_matched, runs),
                        )
        paths, n_edits = next_paths, n_edits + 1
    return best_runs
