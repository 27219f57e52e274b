"""Fill sequences from a histogram of piece lengths, by column generation.

The linear program chooses how often to use each pattern (a multiset of lengths
that fits one sequence) so that all pieces are placed in as few sequences as
possible.  It starts from one-length patterns; a knapsack over the dual prices
finds the pattern worth adding, until none is.  The counts are rounded down and
what is left over is packed pattern by pattern, largest pieces first.
"""

from __future__ import annotations

import numpy as np

#: Stop when the patterns in use need at most this much more than the proven least.
GAP = 1e-3
MAX_COLUMNS = 2_000
#: Invert the basis anew after this many updates, against rounding errors.
REFRESH = 20


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths 1..capacity that fits, by dynamic programming."""
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        worth = value[room - 1 :: -1] + prices[:room]  # length k + 1 leaves room - k - 1
        k = int(worth.argmax())
        value[room], choice[room] = worth[k], k + 1
    pattern = np.zeros(capacity, int)
    room = capacity
    while room > 0:
        pattern[choice[room] - 1] += prices[choice[room] - 1] > 0  # else it stays empty
        room -= choice[room]
    return float(value[capacity]), pattern


def relaxed_patterns(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and fractional uses that cover ``counts`` with near-least sequences."""
    lengths = np.flatnonzero(counts)
    n = len(lengths)
    basis = np.diag(capacity // (lengths + 1)).astype(float)  # a column for each pattern
    inverse = np.diag(1 / np.diag(basis))
    uses = inverse @ counts[lengths]
    for column_number in range(1, MAX_COLUMNS):
        duals = inverse.sum(axis=0)
        prices = np.zeros(capacity)
        prices[lengths] = np.maximum(duals, 0)
        value, pattern = best_pattern(prices, capacity)
        # duals / value is feasible for the dual program, so the optimum is at least uses.sum() / value
        if value <= 1 + GAP:
            break
        column = pattern[lengths].astype(float)
        step = inverse @ column
        ratio = np.full(n, np.inf)
        grows = step > 1e-7
        ratio[grows] = uses[grows] / step[grows]
        leaves = int(np.where(ratio <= ratio.min() + 1e-9, step, -np.inf).argmax())  # stable pivot
        basis[:, leaves] = column
        if column_number % REFRESH:
            row = inverse[leaves] / step[leaves]
            inverse -= np.outer(step, row)
            inverse[leaves] = row
        else:
            inverse = np.linalg.inv(basis)
        uses = np.maximum(inverse @ counts[lengths], 0)
    patterns = np.zeros((n, capacity), int)
    patterns[:, lengths] = np.rint(basis.T).astype(int)
    return patterns, uses


def fill_largest_first(left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and uses for pieces that the rounded program leaves over."""
    left, found = left.copy(), []
    while left.any():
        pattern, room = np.zeros(capacity, int), capacity
        while room and (fits := np.flatnonzero(left[:room] > pattern[:room])).size:
            longest = fits[-1]
            take = min(room // (longest + 1), left[longest] - pattern[longest])
            pattern[longest] += take
            room -= take * (longest + 1)
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        left -= times * pattern
        found.append((pattern, times))
    return found


def plan_patterns(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(pattern, sequences) pairs that place ``counts[k]`` pieces of length k + 1 each,
    exactly, in sequences of length ``len(counts)``."""
    capacity = len(counts)
    if not counts.any():
        return []
    patterns, uses = relaxed_patterns(counts, capacity)
    whole = np.floor(uses + 1e-9).astype(int)
    left = counts - whole @ patterns
    found = [(p, int(u)) for p, u in zip(patterns, whole, strict=True) if u]
    while (left < 0).any():  # rounding noise placed a piece too many
        k = next(i for i, (p, _) in enumerate(found) if (p[left < 0] > 0).any())
        left += found[k][0]
        found[k] = (found[k][0], found[k][1] - 1)
        found = [x for x in found if x[1]]
    return found + fill_largest_first(left, capacity)
