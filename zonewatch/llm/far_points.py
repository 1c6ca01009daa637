"""Points too far out for 64-bit arithmetic, with their nearest codebook entries.

Doubles rule out nearly all entries; whole numbers of any size decide between
those that are left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Rounding of squared distances, relative to the squared lengths of both points.
SLACK = 1e-13


def whole(values: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python's, which have any size."""
    return np.vectorize(int, otypes=[object])(values)


@dataclass
class FarPoints:
    """``points`` are whole numbers held in doubles."""

    points: np.ndarray

    def owners(self, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of each point, the first of equally near ones."""
        about = entries.astype(float)
        with np.errstate(over="ignore"):
            square = ((self.points[:, None] - about) ** 2).sum(2)
            slack = SLACK * ((self.points ** 2).sum(1)[:, None] + (about ** 2).sum(1))
            can_win = square <= (square + slack).min(1)[:, None] + slack
        owner = can_win.argmax(1)
        open_ = np.flatnonzero(can_win.sum(1) > 1)
        if len(open_):
            owner[open_] = ((whole(self.points[open_])[:, None] - entries) ** 2).sum(2).argmin(1)
        return owner

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points that each entry owns."""
        owner = self.owners(entries)
        totals = np.zeros(entries.shape, object)
        np.add.at(totals, owner, whole(self.points))
        return np.bincount(owner, minlength=len(entries)), totals

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of each point and its squared distance."""
        owner = self.owners(entries)
        return owner, ((whole(self.points) - entries[owner]) ** 2).sum(1)
