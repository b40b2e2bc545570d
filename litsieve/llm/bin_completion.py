"""Bin packing by bin completion, over a histogram of lengths.

Lengths are whole numbers up to the capacity, so however many items there are,
the search sees one count for each length.  It takes the largest length that is
left, lists the undominated ways to complete a bin around it, and fills as many
equal bins as the counts allow.  A branch ends when its waste rules out an
improvement on the best solution so far, which at first comes from best fit.
The search stops at a proven optimum or after ``NODES`` steps, with the best
solution it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NODES = 8_000
FILLINGS = 6
STEPS = 300


class Bins(NamedTuple):
    """``times`` bins, each with ``copies`` items of every length listed in ``items`` as ``(length, copies)``."""

    times: int
    items: tuple[tuple[int, int], ...]


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    For each ``k``, items above ``capacity - k`` share a bin with no item of
    ``k`` or more, and no two items above half the capacity share one.
    """
    lengths = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    best, half = -(-int(total[-1]) // capacity), capacity // 2
    for k in range(1, half + 1):
        large = int(number[-1] - number[half])
        room = int(number[capacity - k] - number[half]) * capacity - int(total[capacity - k] - total[half])
        small = int(total[half] - total[k - 1])
        best = max(best, large + max(0, -(-(small - room) // capacity)))
    return best


def _spread(sums: int, reach: int) -> int:
    """The bit set ``sums`` with every number up to ``reach`` above its members."""
    done = 0
    while done < reach:
        step = min(done + 1, reach - done)
        sums |= sums << step
        done += step
    return sums


def _dominated(filling: tuple[tuple[int, int], ...], waste: int, spare: int) -> bool:
    """Whether one spare item could take the place of some of the filling's, and waste no more.

    ``spare`` is the set of lengths still to be had.  What a single item can
    replace is easier to place later, so such fillings need no branch.
    """
    one, more = 0, 0
    for length, copies in filling:
        for _ in range(copies):
            more |= (more | one) << length
            one |= 1 << length
    return bool(spare & (_spread(more, waste) | (_spread(one << 1, waste - 1) | _spread(2, waste - 1) if waste else 0)))


def _fillings(counts: np.ndarray, room: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """``waste, filling``: undominated ways to fill ``room``, least waste first."""
    lengths = (np.flatnonzero(counts[1:room + 1]) + 1)[::-1].tolist()
    held = {x: int(counts[x]) for x in lengths}
    found: list[tuple[int, tuple[tuple[int, int], ...]]] = []
    steps, exact = STEPS, 0

    def extend(at: int, left: int, chosen: tuple[tuple[int, int], ...]) -> None:
        nonlocal steps, exact
        steps -= 1
        while at < len(lengths) and lengths[at] > left:
            at += 1
        if at < len(lengths) and lengths[at] == left:
            # An item that fills the room exactly beats all other ways to fill it.
            chosen, left, at = (*chosen, (left, 1)), 0, len(lengths)
        if at == len(lengths):
            exact += not left
            found.append((left, chosen))
            return
        for k in range(at, len(lengths)):
            for copies in range(min(held[lengths[k]], left // lengths[k]), 0, -1):
                if steps <= 0 or exact >= FILLINGS:
                    return
                extend(k + 1, left - copies * lengths[k], (*chosen, (lengths[k], copies)))

    extend(0, room, ())
    found.sort(key=lambda f: f[0])
    kept = []
    for waste, filling in found[:4 * FILLINGS]:
        used = dict(filling)
        spare = sum(1 << x for x in lengths if held[x] > used.get(x, 0)) if waste or len(filling) > 1 else 0
        if not kept or not _dominated(filling, waste, spare):
            kept.append((waste, filling))
    return kept[:FILLINGS]


def _best_fit(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Fills each bin with the largest items that fit, equal bins together."""
    counts, bins = counts.copy(), []
    while counts.any():
        left, items = capacity, []
        for length in np.flatnonzero(counts)[::-1].tolist():
            copies = min(int(counts[length]), left // length)
            if copies:
                items.append((length, copies))
                left -= copies * length
        times = min(int(counts[x]) // k for x, k in items)
        for x, k in items:
            counts[x] -= times * k
        bins.append(Bins(times, tuple(items)))
    return bins


def _options(counts: np.ndarray, capacity: int) -> Iterator[tuple[int, tuple[tuple[int, int], ...]]]:
    """Fillings of a bin around the largest length that is left."""
    largest = int(np.flatnonzero(counts)[-1])
    counts[largest] -= 1
    options = _fillings(counts, capacity - largest)
    counts[largest] += 1
    for waste, filling in options:
        items = dict(filling)
        items[largest] = items.get(largest, 0) + 1
        yield waste, tuple(items.items())


def pack_lengths(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Bins for ``counts[n]`` items of each length ``n``, as few as the search finds."""
    counts = np.asarray(counts, dtype=np.int64).copy()
    best = _best_fit(counts, capacity)
    fewest, least = sum(b.times for b in best), least_bins(counts, capacity)
    total = int(counts @ np.arange(capacity + 1))
    path: list[tuple[Bins, int]] = []
    frames = [_options(counts, capacity)] if counts.any() else []
    waste, nodes = 0, 0

    def put(bins: Bins, sign: int) -> None:
        for length, copies in bins.items:
            counts[length] -= sign * bins.times * copies

    while frames and fewest > least and nodes < NODES:
        nodes += 1
        budget = (fewest - 1) * capacity - total - waste
        found = next(frames[-1], None)
        if found is None:
            frames.pop()
            if path:
                bins, lost = path.pop()
                put(bins, -1)
                waste -= lost
            continue
        lost, items = found
        times = min(int(counts[x]) // k for x, k in items)
        times = min(times, budget // lost) if lost else times
        if times <= 0:
            continue
        bins = Bins(times, items)
        put(bins, 1)
        if counts.any():
            path.append((bins, times * lost))
            waste += times * lost
            frames.append(_options(counts, capacity))
        else:
            best = [*(b for b, _ in path), bins]
            fewest = sum(b.times for b in best)
            put(bins, -1)
    return best
