"""Profiles against hand-computed rows and plain Python."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from zonewatch.operators import profile as R


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


@pytest.fixture(scope="module")
def uneven(spark):
    """Mostly zeros, huge and tiny numbers, a constant, nulls, and a column without values."""
    rnd = random.Random(5)
    rows = [(0.0 if rnd.random() < 0.8 else rnd.expovariate(1e-6), rnd.choice([1e300, -1e300, 1e-300, 0.5, None]),
             7.1, rnd.gauss(1e6, 1) if i % 3 else None, None) for i in range(501)]
    return rows, spark.createDataFrame(rows, "zeros double, wide double, same double, far double, none double").repartition(5)


def test_quartiles_are_order_statistics(uneven):
    rows, df = uneven
    got = rows_by(R.summary_stats(df, df.columns), "column_name")
    for i, c in enumerate(df.columns[:4]):
        values = sorted(r[i] for r in rows if r[i] is not None)
        assert (got[c]["count"], got[c]["min"], got[c]["max"]) == (len(values), values[0], values[-1])
        if c != "wide":
            assert got[c]["mean"] == pytest.approx(statistics.fmean(values))
            assert got[c]["std"] == pytest.approx(statistics.stdev(values), rel=1e-6, abs=1e-9)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            at = (len(values) - 1) * p
            low, high = values[math.floor(at)], values[math.ceil(at)]
            assert got[c][name] == pytest.approx(low + (at - math.floor(at)) * (high - low), rel=1e-12)
    assert tuple(got["none"])[1:] == (0, *[None] * 7)


def test_one_value_has_no_deviation(spark):
    row = R.summary_stats(spark.createDataFrame([(3.0,), (None,)], "a double"), ["a"]).first()
    assert tuple(row) == ("a", 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)


def test_correlation_is_pairwise_complete(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(300):
        a = rnd.gauss(1e5, 1)
        rows.append((a if i % 5 else None, 2 * a + rnd.gauss(0, 1) if i % 3 else None, 0.1, float(i) if i < 2 else None,
                     1.7 if i % 2 else float(i)))
    df = spark.createDataFrame(rows, "a double, b double, same double, few double, half double").repartition(7)
    got = rows_by(R.correlation_pairs(df, df.columns), "col_a", "col_b")
    assert len(got) == 25
    for i, a in enumerate(df.columns):
        for j, b in enumerate(df.columns):
            both = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
            x, y = zip(*both) if both else ((), ())
            expected = float(np.corrcoef(x, y)[0, 1]) if len(set(x)) > 1 and len(set(y)) > 1 else None
            assert got[a, b]["n"] == len(both)
            assert got[a, b]["r"] == (None if expected is None else pytest.approx(expected, abs=1e-9))
            assert got[a, b]["r"] == got[b, a]["r"]


def test_collinear_pairs_are_ranked(spark):
    corr = spark.createDataFrame([("a", "b", 0.91), ("b", "a", 0.91), ("a", "c", -0.99), ("b", "c", 0.9), ("a", "a", 1.0),
                                  ("b", "d", None), ("c", "d", 0.9100001)], "col_a string, col_b string, r double")
    got = sorted(map(tuple, R.collinear(corr, ["a", "b", "c", "d"]).select("rank", "col_a", "col_b", "r_rounded").collect()))
    assert got == [(1, "a", "c", -0.99), (2, "c", "d", 0.91), (3, "a", "b", 0.91)]


def test_missingness_puts_the_worst_column_first(spark):
    df = spark.createDataFrame([(1, None, None), (1, None, 2), (1, 3, None)], "full int, b int, a int")
    got = [tuple(r) for r in R.missingness(df).orderBy("rank").collect()]
    assert got == [("a", 2, 66.7, 1), ("b", 2, 66.7, 2), ("full", 0, 0.0, 3)]
    assert {r["null_pct"] for r in R.missingness(df.limit(0)).collect()} == {0.0}


def test_histogram_keeps_empty_bins_and_the_greatest_value(spark):
    df = spark.createDataFrame([(0.0, 4.0), (1.0, 4.0), (9.9, None), (10.0, 4.0)], "a double, same double")
    got = rows_by(R.histogram(df, ["a", "same"], bins=5), "column_name", "bin")
    assert [got["a", b]["count"] for b in range(5)] == [2, 0, 0, 0, 2]
    assert (got["a", 1]["lower"], got["a", 1]["upper"]) == (2.0, 4.0)
    assert [got["same", b]["count"] for b in range(5)] == [3, 0, 0, 0, 0]


def test_density_sums_a_kernel_over_all_values(spark):
    values = [0.0, 0.0, 0.0, 1.0, 5.0]
    df = spark.createDataFrame([(v, 2.0) for v in values], "a double, same double")
    got = R.density(df, ["a", "same"], points=6).orderBy("k").collect()
    h = statistics.stdev(values) * len(values) ** -0.2
    for k, row in enumerate(got):
        expected = sum(math.exp(-((k - v) / h) ** 2 / 2) for v in values) / (len(values) * h * math.sqrt(2 * math.pi))
        assert (row["column_name"], row["k"], row["x"]) == ("a", k, k) and row["density"] == pytest.approx(expected)
    assert len(got) == 6  # a constant column has no curve


def test_trend_band_needs_two_values(spark):
    day = dt.date(2026, 6, 1)
    df = spark.createDataFrame([(day, 1.0), (day, 3.0), (day, None), (day + dt.timedelta(1), 5.0)], "date date, a double")
    first, second = R.mean_trend(df, ["a"]).orderBy("date").collect()
    half = 1.96 * math.sqrt(2) / math.sqrt(2)
    assert (first["n"], first["mean"]) == (2, 2.0)
    assert (first["lower"], first["upper"]) == (pytest.approx(2 - half), pytest.approx(2 + half))
    assert (second["n"], second["mean"], second["lower"], second["upper"]) == (1, 5.0, None, None)


def test_table_summary_counts_zones_with_any_number(spark):
    day = dt.date(2026, 6, 1)
    panel = spark.createDataFrame([("A", day, 1.0, None), ("A", day + dt.timedelta(2), None, None), ("B", day, None, None)],
                                  "zone string, date date, new_suspected_cases double, other double")
    row = R.table_summary(panel, ["new_suspected_cases", "other"]).first()
    assert tuple(row) == (3, 2, day, day + dt.timedelta(2), 1, 1)
