"""Hashed character n-grams and linear support vector machines for text."""

from __future__ import annotations

import numpy as np


def hashed_ngrams(text: str, longest: int, bits: int) -> np.ndarray:
    """A number below ``2 ** bits`` for every character n-gram of 1 to ``longest`` characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    found, rolled = [], np.zeros(len(codes) + 1, np.uint32)
    for n in range(min(longest, len(codes))):
        rolled = (rolled[:-1] + np.uint32(n + 1)) * np.uint32(0x01000193) ^ codes[n:]
        found.append(rolled * np.uint32(0x9E3779B1) >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def fit_hinge(
    rows: np.ndarray, positive: np.ndarray, chosen: np.ndarray | None = None, cost: float = 10.0, passes: int = 12
) -> np.ndarray:
    """Weights of a linear hinge-loss model, by dual coordinate descent.

    Each step sets one row's multiplier to its best value, within 0 and its
    cost, while the others stay.  Classes weigh the same whatever their sizes.
    Rows end in a 1, whose weight is the bias.  ``chosen`` numbers the rows to learn
    from (default: all), which ``positive`` describes; they are not copied.
    """
    chosen = np.arange(len(rows)) if chosen is None else chosen
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, positive.mean(), 1 - positive.mean())
    most = cost / (2 * share)
    norms = np.einsum("ij,ij->i", rows, rows)[chosen]
    multipliers, weights = np.zeros(len(chosen)), np.zeros(rows.shape[1], rows.dtype)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(chosen)):
            row = rows[chosen[i]]
            gradient = sign[i] * (row @ weights) - 1
            new = min(max(multipliers[i] - gradient / norms[i], 0.0), most[i])
            if new != multipliers[i]:
                weights += rows.dtype.type((new - multipliers[i]) * sign[i]) * row
                multipliers[i] = new
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
