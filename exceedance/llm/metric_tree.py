"""Metric trees built middle-out from anchors (Moore, "The anchors hierarchy", 2000), in NumPy.

A tree covers the points of one block. Some anchors are picked first, each the point furthest
from the anchor that owned it, and take over the points that are nearer to them. The anchors'
balls are then merged in pairs up to a root, and large balls are split further down in the
same way. Every ball caches the number and the sum of its points, which are stored side by
side, so a ball is a range of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Balls with no more points than this are not split.
LEAF_POINTS = 64


@dataclass
class MetricTree:
    """Balls with parents before their children; the children of a leaf are -1."""

    order: np.ndarray  # row numbers of the points, ball by ball
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray  # sum of the points of each ball
    first: np.ndarray  # range of each ball within order
    end: np.ndarray
    children: np.ndarray


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    apart = points - to
    return np.sqrt(np.einsum("...i,...i->...", apart, apart))


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact for integers."""
    return sum((points[:, None, i] - entries[None, :, i]) ** 2 for i in range(points.shape[1]))


def anchor_owners(points: np.ndarray, anchors: int) -> np.ndarray:
    """The anchor that owns each point. Points nearer to their anchor than half its distance from a new one stay."""
    owner = np.zeros(len(points), dtype=np.int64)
    pivots = points[:1].astype(float)
    reach = _distances(points, pivots[0])
    for new in range(1, anchors):
        far = int(reach.argmax())
        if reach[far] == 0:
            break
        pivot = points[far].astype(float)
        open_rows = np.flatnonzero(reach > _distances(pivots, pivot)[owner] / 2)
        away = _distances(points[open_rows], pivot)
        stolen = away < reach[open_rows]
        owner[open_rows[stolen]] = new
        reach[open_rows[stolen]] = away[stolen]
        pivots = np.vstack([pivots, pivot])
    return owner


class _Ball:
    def __init__(self, rows: np.ndarray | None, total: np.ndarray, count: int, radius: float, halves: tuple = ()):
        self.rows, self.total, self.count, self.halves = rows, total, count, halves
        self.centre, self.radius = total / count, radius


def _leaf(points: np.ndarray, rows: np.ndarray) -> _Ball:
    own = points[rows]
    total = own.sum(axis=0)
    return _Ball(rows, total, len(rows), float(_distances(own, total / len(rows)).max()))


def _merged(balls: list[_Ball]) -> _Ball:
    """One ball over all, joining the two whose common ball is smallest, again and again."""
    balls = list(balls)
    centres = np.array([b.centre for b in balls])
    counts, radii = np.array([b.count for b in balls], dtype=float), np.array([b.radius for b in balls])

    def common(i: int) -> np.ndarray:
        """Radius of the ball around both, if ball i is merged with each other one."""
        apart = _distances(centres, centres[i])
        share = counts / (counts + counts[i])
        width = np.maximum(apart * share + radii[i], apart * (1 - share) + radii)
        width[i] = np.inf
        return width

    widths = np.array([common(i) for i in range(len(balls))])
    for _ in range(len(balls) - 1):
        i, j = divmod(int(widths.argmin()), len(balls))
        a, b = balls[i], balls[j]
        balls[i] = _Ball(None, a.total + b.total, a.count + b.count, float(widths[i, j]), (a, b))
        balls[j] = None
        centres[i], counts[i], radii[i] = balls[i].centre, balls[i].count, balls[i].radius
        gone = np.isinf(widths[i])
        gone[j], gone[i] = True, True
        widths[i] = np.where(gone, np.inf, common(i))
        widths[:, i] = widths[i]
        widths[j], widths[:, j] = np.inf, np.inf
    return next(b for b in balls if b is not None)


def _grown(points: np.ndarray, rows: np.ndarray) -> _Ball:
    ball = _leaf(points, rows)
    if len(rows) <= LEAF_POINTS or ball.radius == 0:
        return ball
    owner = anchor_owners(points[rows], max(2, int(np.sqrt(len(rows)))))
    by_owner = np.argsort(owner, kind="stable")
    groups = np.split(rows[by_owner], np.flatnonzero(np.diff(owner[by_owner])) + 1)
    return _merged([_grown(points, g) for g in groups])


def metric_tree(points: np.ndarray) -> MetricTree:
    """The tree over the rows of ``points``, an array of integers; there must be one row at least."""
    balls, order, ranges, children = [_grown(points, np.arange(len(points)))], [], [], []
    filled, at = 0, 0
    starts = [0]
    while at < len(balls):
        ball, start = balls[at], starts[at]
        ranges.append((start, start + ball.count))
        if ball.halves:
            children.append((len(balls), len(balls) + 1))
            balls += ball.halves
            starts += [start, start + ball.halves[0].count]
        else:
            children.append((-1, -1))
            order.append((start, ball.rows))
            filled += ball.count
        at += 1
    order = np.concatenate([rows for _, rows in sorted(order, key=lambda o: o[0])])
    first, end = np.array(ranges).T
    return MetricTree(
        order, np.array([b.centre for b in balls]), np.array([b.radius for b in balls]), np.array([b.total for b in balls]), first, end, np.array(children)
    )


def nearest_entries(tree: MetricTree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point (ties: the lower number), and the count and sum of each entry's points.

    Going down the tree, a ball inherits the entries that its parent could not rule out. An
    entry is ruled out if even the ball's nearest point to it is nearer to another entry. A ball
    with one entry left is wholly owned, and its cached count and sum are added without
    looking at its points.
    """
    codes = np.empty(len(points), dtype=np.int64)
    counts, totals = np.zeros(len(entries), dtype=np.int64), np.zeros(entries.shape, dtype=np.int64)
    balls, open_entries = np.array([0]), np.ones((1, len(entries)), dtype=bool)
    while len(balls):
        away = np.where(open_entries, np.sqrt(_squares(tree.centre[balls], entries)), np.inf)
        # Rounding may not rule out an entry that ties with the nearest one.
        bound = away.min(axis=1) + 2 * tree.radius[balls]
        open_entries = away <= (bound + 1e-9 * (1 + bound))[:, None]
        owned = open_entries.sum(axis=1) == 1
        leaf = ~owned & (tree.children[balls, 0] < 0)

        entry = open_entries[owned].argmax(axis=1)
        lengths = tree.end[balls[owned]] - tree.first[balls[owned]]
        np.add.at(counts, entry, lengths)
        np.add.at(totals, entry, tree.total[balls[owned]])
        codes[_rows(tree, balls[owned], lengths)] = np.repeat(entry, lengths)

        lengths = tree.end[balls[leaf]] - tree.first[balls[leaf]]
        rows = _rows(tree, balls[leaf], lengths)
        squares = _squares(points[rows], entries)
        squares[~np.repeat(open_entries[leaf], lengths, axis=0)] = np.iinfo(np.int64).max
        codes[rows] = entry = squares.argmin(axis=1)
        counts += np.bincount(entry, minlength=len(entries))
        np.add.at(totals, entry, points[rows])

        inner = ~owned & ~leaf
        open_entries = np.repeat(open_entries[inner], 2, axis=0)
        balls = tree.children[balls[inner]].ravel()
    return codes, counts, totals


def _rows(tree: MetricTree, balls: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Row numbers of the points of several balls, one ball after the other."""
    starts = np.repeat(tree.first[balls] - np.concatenate([[0], lengths.cumsum()[:-1]]) if len(balls) else lengths, lengths)
    return tree.order[starts + np.arange(len(starts))]
