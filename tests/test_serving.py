"""The served snapshot and what is read from it, with hand-computed rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonewatch.functions.bulletin import summary_sentence
from zonewatch.plans import models

DAY = dt.date(2026, 6, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_flagged_rows_come_most_anomalous_first(spark):
    scored = spark.createDataFrame(
        [("A", day(1), "train", -5.0, -1), ("A", day(2), "test", -0.5, -1), ("B", day(2), "test", -2.0, -1), ("C", day(2), "test", 0.0, 1),
         ("A", day(1), "test", -0.5, -1)], "zone string, date date, split string, anomaly_score double, prediction int")
    got = [tuple(r) for r in models.flagged(scored).orderBy("rank").collect()]
    assert got == [(1, "B", day(2), -2.0, 1, 3), (2, "A", day(1), -0.5, 1, 3), (3, "A", day(2), -0.5, 1, 3)]


def test_summary_sentence(spark):
    many = [f"Z{i}" for i in range(9)]
    rows = spark.createDataFrame([("who", 1234, 56, 4.5, many, ["border"]), ("moh", None, None, None, [], [])],
                                 "source string, cases long, deaths long, cfr double, zones array<string>, borders array<string>")
    full, empty = (r[0] for r in rows.select(summary_sentence(*[F.col(c) for c in rows.columns])).collect())
    assert full == ("Latest bulletin (who) reports 1,234 confirmed cases; 56 deaths; case-fatality ratio 4.5%. "
                    "Zones named: Z0, Z1, Z2, Z3, Z4, Z5, Z6, Z7. Cross-border risk flagged.")
    assert empty.startswith("Latest bulletin (moh) reports ") and "Zones" not in empty
