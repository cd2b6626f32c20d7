"""How far overlapping labellers can be trusted, estimated from their votes."""

from __future__ import annotations

import numpy as np


def weak_labels(votes: np.ndarray, rows: np.ndarray, start: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How likely each vote pattern is that of a positive case, and how often
    each labeller votes for negative and for positive ones.

    ``votes`` has a row for each distinct pattern and a column for each
    labeller, ``rows`` the cases with that pattern and ``start`` a first guess
    for it. Expectation maximisation treats the labellers as independent given
    the class, and none as worse than chance.
    """
    positive = start
    for _ in range(steps):
        weight = np.stack([(1 - positive) * rows, positive * rows])
        # A hundredth of an imagined vote keeps rates off zero, one case off one.
        rates = (weight @ votes + 0.01) / (weight.sum(axis=1, keepdims=True) + 1)
        rates[1] = np.maximum(rates[1], rates[0])
        prior = (weight.sum(axis=1) + 1) / (rows.sum() + 2)
        log = votes @ np.log(rates).T + (1 - votes) @ np.log1p(-rates).T + np.log(prior)
        positive = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return positive, rates
