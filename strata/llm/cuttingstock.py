"""The cutting-stock problem over a histogram of lengths, by column generation.

A pattern says how many pieces of each length one sequence holds. A linear
program finds how often to use each pattern so that all pieces are placed in as
few sequences as possible. It starts with patterns of a single length; after
each step the program's prices say what a piece of each length is worth, and a
knapsack over those prices finds the pattern that would help most.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """The most valuable filling of ``size``; ``prices[l]`` is the worth of a piece of length l."""
    worth, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        values = prices[1 : room + 1] + worth[room - 1 :: -1]
        last[room] = values.argmax() + 1
        worth[room] = values[last[room] - 1]
    pattern, room = np.zeros(size + 1), size
    while room:
        pattern[last[room]] += prices[last[room]] > 0  # a worthless piece stands for empty room
        room -= last[room]
    return pattern, float(worth[size])


def patterns(counts: np.ndarray, size: int, gap: float = 0.002) -> list[tuple[dict[int, int], float]]:
    """Patterns ``{length: pieces}`` and how often to use each, most used first.

    ``counts[l]`` pieces have length l (1 to ``size``). The number of sequences is
    within ``gap`` of the least possible for the linear program.
    """
    lengths = np.flatnonzero(counts[1 : size + 1]) + 1
    if not len(lengths):
        return []
    copies = size // lengths
    columns = [{int(length): int(n)} for length, n in zip(lengths, copies, strict=True)]
    inverse = np.diag(1 / copies)
    used = inverse @ counts[lengths]
    while True:
        prices = np.zeros(size + 1)
        prices[lengths] = np.maximum(inverse.sum(axis=0), 0)
        pattern, worth = best_pattern(prices, size)
        if worth <= 1 + gap:
            break
        change = inverse @ pattern[lengths]
        ratios = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        leaves = int(ratios.argmin())
        columns[leaves] = {int(length): int(pattern[length]) for length in np.flatnonzero(pattern)}
        used = np.maximum(used - ratios[leaves] * change, 0)
        used[leaves] = ratios[leaves]
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    order = np.argsort(-used, kind="stable")
    return [(columns[i], float(used[i])) for i in order if used[i] > 0]
