"""Metric trees over integer points, built from the middle out with anchors.

Every ball caches the number and the sum of its points.  To hand all points to
their nearest entries of a codebook, a walk from the root carries the entries
that can still win in a ball.  A ball left with one entry goes to it whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np

LEAF = 64
#: Rounding of the bounds, relative to the distances compared; a ball on the edge is opened.
SLACK = 1e-9


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def anchors(points: np.ndarray, most: int) -> np.ndarray:
    """Number of the anchor that owns each point, the nearest of up to ``most`` anchors.

    The point farthest from its anchor becomes the next one.  Points nearer to
    their own anchor than half the way to the new one can't change owner.
    """
    pivots = points[:1]
    owner = np.zeros(len(points), int)
    distance = _length(points - pivots[0])
    while len(pivots) < most and distance.max() > 0:
        new = points[distance.argmax()]
        near = np.flatnonzero(distance > _length(pivots - new)[owner] / 2)
        to_new = _length(points[near] - new)
        won = to_new < distance[near]
        owner[near[won]] = len(pivots)
        distance[near[won]] = to_new[won]
        pivots = np.vstack([pivots, new])
    return owner


def _joined(balls: list, centres: np.ndarray, radii: np.ndarray, sizes: np.ndarray):
    """One binary tree over ``balls``; the two with the smallest common ball are joined first."""
    gap = _length(centres[:, None] - centres) + radii[:, None] + radii
    np.fill_diagonal(gap, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(gap.argmin()), len(balls))
        centre = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
        radii[a] = max(_length(centre - centres[a]) + radii[a], _length(centre - centres[b]) + radii[b])
        centres[a], sizes[a], balls[a] = centre, sizes[a] + sizes[b], (balls[a], balls[b])
        gap[b] = gap[:, b] = np.inf
        gone = np.isinf(gap[a])
        gap[a] = np.where(gone, np.inf, _length(centres - centre) + radii + radii[a])
        gap[:, a] = gap[a]
    return balls[a]


def _grown(points: np.ndarray, members: np.ndarray):
    """Nested pairs with arrays of members as leaves; equal points stay in one leaf."""
    if len(members) <= LEAF:
        return members
    own = points[members]
    owner = anchors(own, isqrt(len(members)) + 1)
    if not owner.any():
        return members
    groups = [np.flatnonzero(owner == i) for i in range(owner.max() + 1)]
    centres = np.array([own[g].mean(0) for g in groups])
    radii = np.array([_length(own[g] - c).max() for g, c in zip(groups, centres)])
    return _joined([_grown(points, members[g]) for g in groups], centres, radii, np.array([len(g) for g in groups]))


@dataclass
class MetricTree:
    """``points`` in tree order, their places before in ``order``, and ``nodes`` as ranges of points."""

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray

    @staticmethod
    def node_type(width: int) -> np.dtype:
        return np.dtype([("start", "i4"), ("end", "i4"), ("children", "i4", 2), ("radius", "f8"), ("sum", "i8", width)])

    @classmethod
    def build(cls, points: np.ndarray) -> MetricTree:
        """A tree over the rows of ``points`` (integers, one row at least)."""
        children, spans, leaves, used = [], [], [], 0
        exact = points.astype(float)
        waiting = [(_grown(exact, np.arange(len(points))), None)]
        while waiting:
            ball, parent = waiting.pop()
            at = len(children)
            children.append([0, 0])
            spans.append([used, used])
            if parent is not None:
                children[parent[0]][parent[1]] = at
            if isinstance(ball, tuple):
                waiting += [(ball[1], (at, 1)), (ball[0], (at, 0))]
            else:
                leaves.append(ball)
                used += len(ball)
                spans[at][1] = used
        for at in reversed(range(len(spans))):
            if children[at][1]:
                spans[at][1] = spans[children[at][1]][1]
        order = np.concatenate(leaves)
        points, exact = points[order], exact[order]
        nodes = np.zeros(len(spans), cls.node_type(points.shape[1]))
        nodes["children"], (nodes["start"], nodes["end"]) = children, np.transpose(spans)
        total = np.vstack([np.zeros_like(points[:1], np.int64), points.cumsum(0, np.int64)])
        nodes["sum"] = total[nodes["end"]] - total[nodes["start"]]
        for node in nodes:
            own = exact[node["start"]:node["end"]]
            node["radius"] = _length(own - node["sum"] / len(own)).max()
        return cls(points, order.astype("i4"), nodes)

    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls with the entry that owns each whole, and the points of all other leaves with theirs.

        The owner is the nearest entry, the first of equally near ones.
        """
        twin = (entries[:, None] == entries).all(2)
        frontier, can_win = np.array([0]), ~np.tril(twin, -1).any(1)[None]  # a later twin never wins
        apart = _length((entries[:, None] - entries).astype(float))
        balls, owners, rest, rest_can_win = [], [], [], []
        while len(frontier):
            nodes = self.nodes[frontier]
            centres = nodes["sum"] / (nodes["end"] - nodes["start"])[:, None]
            square = (_length(centres[:, None] - entries) ** 2)
            nearest = np.where(can_win, square, np.inf).argmin(1)
            lead = square - square[np.arange(len(nodes)), nearest][:, None]
            reach = 2 * nodes["radius"][:, None] * apart[nearest]
            can_win = can_win & (lead <= reach + SLACK * (square + reach + 1))
            whole = can_win.sum(1) == 1
            leaf = ~whole & (nodes["children"][:, 1] == 0)
            balls.append(frontier[whole])
            owners.append(nearest[whole])
            rest.append(frontier[leaf])
            rest_can_win.append(can_win[leaf])
            inner = ~whole & ~leaf
            frontier, can_win = nodes["children"][inner].ravel(), np.repeat(can_win[inner], 2, 0)
        leaves = self.nodes[np.concatenate(rest)]
        sizes = leaves["end"] - leaves["start"]
        places = np.arange(sizes.sum()) + np.repeat(leaves["start"] - sizes.cumsum() + sizes, sizes)
        square = squares(self.points[places], entries)
        square[~np.repeat(np.concatenate(rest_can_win), sizes, 0)] = 2 ** 62
        return np.concatenate(balls), np.concatenate(owners), places, square.argmin(1)

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points that each entry owns."""
        balls, owners, places, nearest = self.settle(entries)
        nodes = self.nodes[balls]
        counts = np.bincount(nearest, minlength=len(entries))
        np.add.at(counts, owners, nodes["end"] - nodes["start"])
        owned = (nearest == np.arange(len(entries))[:, None]).astype(float)
        totals = (owned @ self.points[places]).astype(np.int64)
        np.add.at(totals, owners, nodes["sum"])
        return counts, totals

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of each point and its squared distance, in the order the tree was built from."""
        balls, owners, places, nearest = self.settle(entries)
        found = np.empty(len(self.points), np.int64)
        for node, owner in zip(self.nodes[balls], owners):
            found[node["start"]:node["end"]] = owner
        found[places] = nearest
        error = ((self.points - entries[found]) ** 2).sum(1)
        back = np.argsort(self.order)
        return found[back], error[back]


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to integer entries."""
    most = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = float if 4 * points.shape[1] * int(most) ** 2 < 2 ** 53 else np.int64  # floats multiply faster
    points, entries = points.astype(kind), entries.astype(kind)
    return (points ** 2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(1)
