"""Subword lattice search: a forward Viterbi pass, and a backward A* search that uses it as the heuristic.

Scores are integers, so the Viterbi score at a position is exactly the best achievable score between the
start and that position. The A* search therefore never expands a path that it will not complete.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

UNREACHED = float("-inf")

# Start position, end position, score, and the packed ids of the piece.
Arc = tuple[int, int, int, bytes]


class ArcBatch(NamedTuple):
    """Arcs of equal length, at most one per lattice. ``askers`` indexes the requested starts that have an arc."""

    askers: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    pieces: np.ndarray


class BestPaths(NamedTuple):
    """The ordered ``pieces`` and ``ends`` of the best paths, plus each path's score and margin over the second best."""

    pieces: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    regrets: np.ndarray


def forward(arcs: Sequence[Arc]) -> tuple[list[int], list[Arc], float]:
    """Run the Viterbi forward pass over arcs sorted by start position.

    Return each position's best score and backpointer arc, and the second-best score at the final position.
    """
    length = arcs[-1][1]
    best = [0] + [UNREACHED] * length
    second = [UNREACHED] * (length + 1)
    backpointers = [None] * (length + 1)
    for arc in arcs:
        start, end, score, _ = arc
        candidate = best[start] + score
        if candidate > best[end]:
            second[end] = max(best[end], second[start] + score)
            best[end], backpointers[end] = candidate, arc
        elif candidate > second[end]:
            second[end] = candidate
    return best, backpointers, second[length]


def best_path(arcs: Sequence[Arc]) -> tuple[bytes, int, float]:
    """Return the best path's ids, score and margin over the second-best path (infinity if there is none)."""
    best, backpointers, second_best = forward(arcs)
    ids, position = [], len(best) - 1
    while position:
        position, _, _, piece = backpointers[position]
        ids.append(piece)
    return b"".join(reversed(ids)), best[-1], best[-1] - second_best


def best_paths(
    bounds: np.ndarray,
    arcs_from: Callable[[np.ndarray, np.ndarray], Iterator[ArcBatch]],
) -> BestPaths:
    """Run a vectorized :func:`best_path` over concatenated lattices delimited by ``bounds``.

    ``arcs_from`` takes a start and a limit for each active lattice and yields their arcs, shortest first.
    """
    best, second = np.full((2, bounds[-1] + 1), UNREACHED)
    backpointers, pieces = np.zeros((2, bounds[-1] + 1), dtype=np.int32)
    starts, limits = bounds[:-1], bounds[1:]
    prev_best = np.zeros(len(starts))
    prev_second = np.full(len(starts), UNREACHED)
    while len(starts):
        for idx, ends, scores, arc_pieces in arcs_from(starts, limits):
            totals = prev_best[idx] + scores
            current = best[ends]
            second[ends] = np.maximum(
                np.minimum(totals, current),
                np.maximum(second[ends], prev_second[idx] + scores),
            )
            improved = np.flatnonzero(totals > current)
            dst = ends[improved]
            best[dst], backpointers[dst], pieces[dst] = (
                totals[improved],
                starts[idx[improved]],
                arc_pieces[improved],
            )
        active = starts + 1 < limits
        starts = starts[active] + 1
        limits = limits[active]
        prev_best = best[starts]
        prev_second = second[starts]

    on_path = np.zeros(len(best), dtype=bool)
    starts, ends = bounds[:-1], bounds[1:]
    while len(ends):
        on_path[ends] = True
        active = backpointers[ends] > starts
        starts = starts[active]
        ends = backpointers[ends[active]]
    return BestPaths(
        pieces[on_path],
        np.flatnonzero(on_path),
        best[bounds[1:]],
        best[bounds[1:]] - second[bounds[1:]],
    )


def ranked_paths(
    lattices: Sequence[Sequence[Arc]],
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield all paths through concatenated lattices, best first, as (score gap to the best path, ids per lattice)."""
    incoming: list[list[tuple[int, int, int, bytes]]] = [[]]
    for lattice_idx, arcs in enumerate(lattices):
        best, offset = forward(arcs)[0], len(incoming) - 1
        incoming += [[] for _ in best[1:]]
        for start, end, score, ids in arcs:
            incoming[offset + end].append(
                (best[end] - score - best[start], offset + start, lattice_idx, ids)
            )
    # On equal cost, expand the path closest to the start first so that ties do not widen the search.
    tiebreaker = count()
    heap = [(0, len(incoming) - 1, next(tiebreaker), None)]
    while heap:
        cost, position, _, tail = heapq.heappop(heap)
        for arc_cost, start, lattice_idx, ids in incoming[position]:
            heapq.heappush(
                heap,
                (cost + arc_cost, start, next(tiebreaker), (lattice_idx, ids, tail)),
            )
        if position == 0:
            parts: list[list[bytes]] = [[] for _ in lattices]
            while tail:
                lattice_idx, ids, tail = tail
                parts[lattice_idx].append(ids)
            yield cost, [b"".join(part) for part in parts]
