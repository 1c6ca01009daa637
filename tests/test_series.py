"""Window operators against the worked cases of the domain."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonewatch.operators import proximity as X
from zonewatch.operators import series as S


def test_growth_ratio_worked_case(spark):
    days = {15: 72, 18: 136, 19: 154, 20: 179, 21: 193, 22: 221, 23: 228, 24: 228, 25: 240, 26: 240, 27: 228,
            28: 241, 29: 241}
    rows = [("Rwampara", dt.date(2026, 5, d), float(v)) for d, v in days.items()]
    panel = spark.createDataFrame(rows, "zone string, date date, cumulative_suspected_cases double")
    got = {r["date"].day: r["rt_proxy"] for r in S.growth_ratio(panel).collect()}
    expected = {22: 85 / 64, 23: 74 / 82, 24: 49 / 107, 25: 47 / 121, 26: 19 / 85, 27: 12 / 74, 28: 25 / 49,
                29: 13 / 47}
    assert sorted(got) == list(range(15, 30))
    for d in range(15, 30):
        if d in expected:
            assert got[d] == pytest.approx(expected[d])
        else:
            assert got[d] is None


def test_growth_up_to_a_day_is_that_of_the_whole_series(spark):
    """Made-up reports with gaps; the last day asked for lies in a gap, and few reports come before it."""
    rows = [("Lumo", dt.date(2026, 5, d), float(d * d)) for d in (1, 2, 3, 6, 7, 9, 14, 15, 16)]
    panel = spark.createDataFrame(rows, "zone string, date date, cumulative_suspected_cases double")
    end = dt.date(2026, 5, 12)
    got = S.growth_ratio(panel, end=end).orderBy("date").collect()
    assert got == S.growth_ratio(panel).where(F.col("date") <= F.lit(end)).orderBy("date").collect() and len(got) == 12


def test_short_zone_has_no_growth(spark):
    rows = [("Short", dt.date(2026, 5, d), float(d)) for d in range(1, 8)]
    panel = spark.createDataFrame(rows, "zone string, date date, cumulative_suspected_cases double")
    assert S.growth_ratio(panel).count() == 0


def test_forward_label_rows(spark):
    cum = [0, 5, 5, 5, 5, 5, 5, 5, 5, 6]
    rows = [("Z", dt.date(2026, 6, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(cum)]
    rows += [("Seven", dt.date(2026, 6, 1) + dt.timedelta(days=i), float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "zone string, date date, c double")
    got = S.forward_label(df, "c").orderBy("zone", "date").collect()
    assert [r["zone"] for r in got] == ["Z"] * 9
    assert [r["target_outbreak_next_7d"] for r in got] == [0, 0, 1, 1, 1, 1, 1, 1, 1]


def _edges(spark):
    m = {"A": [0, 10, 30], "B": [12, 0, 20], "C": [33, 21, 0]}
    rows = [(o, d, float(v)) for o, vals in m.items() for d, v in zip("ABC", vals)]
    return spark.createDataFrame(rows, "origin string, destination string, minutes double")


@pytest.mark.parametrize("active,self_inc,self_exc", [
    (["A"], [0, 12, 33], [None, 12, 33]),
    (["A", "B"], [0, 0, 21], [10, 12, 21]),
    (["X"], None, None),
])
def test_nearest_active(spark, active, self_inc, self_exc):
    day = dt.date(2026, 5, 20)
    act = spark.createDataFrame([(day, z) for z in active], "date date, zone string")
    rows = _edges(spark).groupBy("origin").agg(
        F.lit("m.csv").alias("path"), F.transform(F.sort_array(F.collect_list(F.struct("destination", "minutes"))),
                                                  lambda x: x.getField("minutes")).alias("minutes"))
    columns = spark.createDataFrame([("m.csv", ["A", "B", "C"])], "path string, cols array<string>")
    for exclude, expected in ((False, self_inc), (True, self_exc)):
        got = {r["zone"]: r["min_minutes_to_active_zone"]
               for r in X.nearest_active(rows, columns, act, exclude_self=exclude).collect()}
        if expected is None:
            assert got == {}
        else:
            assert got == dict(zip("ABC", expected))
    flags = {r["zone"]: r["in_matrix"] for r in X.active_in_matrix(act, _edges(spark)).collect()}
    assert flags == {z: z != "X" for z in active}
