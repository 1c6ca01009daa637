"""Cleaning and feature tables with hand-computed rows."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from zonewatch.operators import cleaning as C
from zonewatch.operators import panel as P
from zonewatch.operators import series as S
from zonewatch.plans import features

DAY = dt.date(2026, 6, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_names_that_collide_after_cleaning(spark):
    names = spark.createDataFrame([("Cas  Confirmés",), ("cas_confirm_s",), ("__Zone-1__",), ("é",)], "source_name string")
    got = {r["source_name"]: (r["clean_name"], r["collides"]) for r in C.sanitize_names(names).collect()}
    assert got == {"Cas  Confirmés": ("cas_confirm_s", True), "cas_confirm_s": ("cas_confirm_s", True),
                   "__Zone-1__": ("zone_1", False), "é": ("", False)}


def test_trim_fails_without_a_listed_column(spark):
    df = spark.createDataFrame([(1, 2, 3)], "zone int, listed int, national_cases int")
    assert C.trim_features(df, ["listed"]).columns == ["zone"]
    with pytest.raises(ValueError, match="gone"):
        C.trim_features(df, ["listed", "gone"])


def test_sparse_means_above_the_threshold(spark):
    df = spark.createDataFrame([(None, None, None), (None, None, 1), (None, 1, 1), (1, 1, 1)], "a int, half int, full int")
    assert C.sparse_columns(df, 0.5, []) == ["a"]
    assert C.sparse_columns(df, 0.5, ["a"]) == [] == C.sparse_columns(df.limit(0), 0.5, [])


def test_forward_fill_stays_in_its_zone(spark):
    df = spark.createDataFrame([("A", day(0), None), ("A", day(1), 3.0), ("A", day(2), None), ("B", day(3), None)], "zone string, date date, c double")
    assert [r["c"] for r in P.forward_fill(df, ["c"]).orderBy("zone", "date").collect()] == [None, 3.0, 3.0, None]


def test_days_since_the_first_case(spark):
    df = spark.createDataFrame([("A", day(0), 0.0), ("A", day(2), 1.0), ("A", day(6), 0.0), ("B", day(6), 0.0)], "zone string, date date, c double")
    got = S.days_since_first_case(df, "c").orderBy("zone", "date").collect()
    assert [r["days_since_first_case"] for r in got] == [0, 0, 4, 0]


def test_rates_need_inhabitants(spark):
    df = spark.createDataFrame([(5.0, 200_000.0), (5.0, 0.0), (None, 10.0)], "c double, pop_count double")
    assert [r["c_rate"] for r in features.per_capita(df, ["c"]).collect()] == [2.5, None, None]


def test_final_table_policy(spark):
    """Trim, drop sparse columns, carry totals forward, then drop what is still incomplete."""
    schema = ["zone string", "date date", *(f"{c} double" for c in C.COLLINEAR_COLUMNS), "national_x double", "new_suspected_cases double",
              "cumulative_suspected_cases double", "new_contacts_listed double", "rare double", "mob_outflow_20260524 double", "pop_count double"]
    listed = [1.0] * len(C.COLLINEAR_COLUMNS)

    def row(zone, n, target, total, mobility, people):
        return (zone, day(n), *listed, 1.0, target, total, 1.0, None, mobility, people)

    raw = spark.createDataFrame([row("A", 0, None, 4.0, 0.5, 10.0), row("A", 1, 2.0, None, None, 10.0), row("B", 0, 1.0, None, 0.5, 10.0),
                                 row("C", 0, 1.0, 3.0, 0.5, None)], ", ".join(schema))
    audit = features.StageAudit()
    got = features.final_training(raw, audit=audit)
    assert got.columns == ["zone", "date", "new_suspected_cases", "cumulative_suspected_cases", "mob_outflow_20260524", "pop_count"]
    # A's total comes from a row that then leaves for want of a target; B has no total, C no inhabitants.
    assert [tuple(r) for r in got.collect()] == [("A", day(1), 2.0, 4.0, 0.0, 10.0)]
    assert [r["n_rows"] for r in audit.table(spark).orderBy("step_no").collect()] == [4, 4, 4, 4, 3, 3, 1]


def test_missing_growth_is_one_and_marked(spark):
    cols = features.RATE_COLUMNS
    final = spark.createDataFrame([("A", day(0), 10.0, *[1.0] * 4), ("B", day(0), 10.0, *[1.0] * 4)],
                                  "zone string, date date, pop_count double, " + ", ".join(f"{c} double" for c in cols))
    growth = spark.createDataFrame([("A", day(0), 0.5), ("B", day(1), 0.7)], "zone string, date date, rt_proxy double")
    got = {r["zone"]: (r["rt_proxy"], r["rt_proxy_is_imputed"], r[f"{cols[0]}_rate"]) for r in features.anomaly_features(final, growth).collect()}
    assert got == {"A": (0.5, False, 10_000.0), "B": (1.0, True, 10_000.0)}


def test_supervised_rows(spark):
    counts = [None, 0.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 3.0]
    land = SimpleNamespace(
        panel=spark.createDataFrame([("A", day(i), c) for i, c in enumerate(counts)] + [("Short", day(0), 1.0)],
                                    "zone string, date date, cumulative_confirmed_cases double"),
        population=spark.createDataFrame([("Other", 9.0)], "zone string, pop_density double"),
        epicenter_minutes=spark.createDataFrame([("A", 33.0)], "zone string, travel_time_to_epicenter double"))
    got = [tuple(r) for r in features.supervised_frame(land).orderBy("date").collect()]
    # The rise on the last day is in reach from the second day on; missing density is 0.
    assert got == [("A", day(i), int(c or 0), max(i - 2, 0), 0.0, 33.0, int(i >= 1)) for i, c in enumerate(counts[:-1])]


def test_join_audit_counts_rows_and_zones(spark):
    values = [features.PROXIMITY_COLUMN, *features.MOBILITY_COLUMNS, *features.POPULATION_COLUMNS]
    frame = spark.createDataFrame([("A",), ("A",), ("B",)], "zone string").select(
        "zone", *[F.when(F.col("zone") == "A", 1.0).alias(c) for c in values], F.lit(True).alias("_m_proximity"),
        F.when(F.col("zone") == "A", True).alias("_m_mobility"), F.lit(None).cast("boolean").alias("_m_population"))
    got = {r["column_name"]: (r["source"], r["n_rows"], r["n_null"], r["n_zones_unmatched"]) for r in features.join_audit(frame).collect()}
    assert len(got) == len(values)
    assert got[features.PROXIMITY_COLUMN] == ("proximity", 3, 1, 0)
    assert got["pop_count"] == ("population", 3, 1, 2)
    assert got[features.MOBILITY_COLUMNS[0]] == ("mobility", 3, 1, 1)
