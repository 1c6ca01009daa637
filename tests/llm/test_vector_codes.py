"""Vector codes against a plain run over all points. All vectors are made up for the tests."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from zonewatch.llm import vector_codes
from zonewatch.llm.metric_tree import MetricTree, squares


@pytest.mark.parametrize("size, most", [(1, 9), (40, 3), (900, 900), (900, 2 ** 26)])
def test_tree_agrees_with_all_distances(size, most):
    rng = np.random.default_rng(size)
    points = rng.integers(-most, most + 1, (size, 6)).astype("i4")
    points[size // 2:] = points[:size - size // 2]  # ties and copies
    tree = MetricTree.build(points)
    entries = np.vstack([points[:7], points[:2]]).astype(np.int64)
    for _ in range(4):
        plain = ((points[:, None].astype(object) - entries) ** 2).sum(2)
        nearest, error = tree.nearest(entries)
        assert nearest.tolist() == plain.argmin(1).tolist() and error.tolist() == plain.min(1).tolist()
        counts, sums = tree.sums(entries)
        assert counts.tolist() == np.bincount(nearest, minlength=len(entries)).tolist()
        assert all((sums[i] == points[nearest == i].sum(0)).all() for i in range(len(entries)))
        entries[:5] += rng.integers(-3, 4, entries[:5].shape)


def test_balls_far_from_the_others_go_whole():
    rng = np.random.default_rng(0)
    centres = np.arange(4)[:, None] * 10_000
    points = (centres[:, None] + rng.integers(-9, 10, (4, 300, 8))).reshape(-1, 8)
    balls, owners, places, _ = MetricTree.build(points).settle(np.tile(centres, 8))
    assert len(places) == 0 and set(owners) == {0, 1, 2, 3} and len(balls) < 40


def plain_codes(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], lab) for i, v, lab in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    each = len(kept[0][1]) // parts
    cut = [[v[p * each:p * each + each] for p in range(parts)] for _, v, _ in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(c, p):
        return min((sum((a - b) ** 2 for a, b in zip(c[p], e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        groups = defaultdict(list)
        for c in cut:
            for p in range(parts):
                groups[p, nearest(c, p)[1]].append(c[p])
        for (p, k), own in groups.items():
            books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: [nearest(c, p) for p in range(parts)] for (i, _, _), c in zip(kept, cut)}
    errors, labels = {i: sum(e for e, _ in f) for i, f in found.items()}, defaultdict(int)
    for i, _, lab in kept:
        labels[lab] += errors[i]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), errors[i], labels[lab], digest) for i, _, lab in kept}


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(np.float32(x)) for x in rng.normal(0, 0.2, 16)], None if i % 7 == 0 else int(i % 3))
            for i in rng.permutation(300) + 5]
    rows[8] = (rows[8][0], rows[9][1], 1)  # a copy
    odd = [(1, None, 1), (2, [float("nan")] * 16, 1), (3, [float("-inf")] * 16, None), (4, [None] * 16, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(5)
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_codes.code_report(table).collect()}
    assert got == plain_codes(rows, 8, 16, 6)
    few = table.where("vec_id < 20")
    wanted = plain_codes([r for r in rows if r[0] < 20], 8, 16, 6)
    assert {r["vec_id"]: tuple(r)[1:] for r in vector_codes.code_report(few).collect()} == wanted


def test_codes_of_vectors_far_out(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.2, 16)], i % 3) for i in range(200)]
    for i, size in ((3, 3e4), (60, 9e4), (61, 9.1e4), (90, 1e30), (91, -1e30), (120, 5e7)):
        rows[i] = (i, [float(np.float32(size + j)) for j in range(16)], 2)
    for i in range(150, 190):
        rows[i] = (i, [float(np.float32(x)) for x in rng.normal(2e5, 50, 16)], 1)
    wanted = plain_codes(rows, 8, 16, 6)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for parts in (1, 7):
        found = vector_codes.code_report(table.repartition(parts))
        assert {"error": "bigint", "label_error": "bigint"}.items() <= dict(found.dtypes).items()
        most = 2 ** 63 - 1
        assert ({r["vec_id"]: tuple(r)[1:] for r in found.collect()}
                == {i: (code, min(error, most), min(total, most), digest) for i, (code, error, total, digest) in wanted.items()})


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, label int, code int, rows string"
    assert vector_codes.code_report(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [0.5] * 10, 1, 1, "a"), (1, [0.5] * 10, 1, 1, "b"), (2, [0.25] * 10, 1, None, None), (3, [1.0], 1, 1, "short"),
            (None, [], 1, 1, "empty"), (5, [1e300] * 10, None, 1, "huge")]
    found, books = vector_codes.compress(spark.createDataFrame(rows, schema), parts=4, entries=2)
    assert found.columns == ["vec_id", "label", "rows", "code", "error"] and books.shape == (4, 2, 3)
    assert sorted((r["vec_id"], r["rows"] or "") for r in found.collect()) == [(1, "a"), (1, "b"), (2, ""), (5, "huge")]
