"""Jobs that write tables: what they store is what they return, and running again replaces it."""

import datetime as dt

from pyspark.sql import functions as F

from zonewatch.operators import cleaning as C
from zonewatch.operators import models as M
from zonewatch.operators import panel as P
from zonewatch.plans import incremental, models
from zonewatch.plans.context import Landing
from zonewatch.sources.sinks import read_published


def test_stored_panel_takes_updates_once(spark, small_dir, tmp_path):
    stored = incremental.sitrep_upsert(spark, small_dir, str(tmp_path))
    rows = sorted(map(tuple, stored.collect()))
    parsed = Landing(spark, small_dir).sitrep
    assert rows == sorted(map(tuple, P.long_panel(parsed).select("zone", "date", "metric", "value").collect()))
    again = incremental.merge_into_stored(incremental.split_at(Landing(spark, small_dir))[1], str(tmp_path))
    assert sorted(map(tuple, incremental.I.values(again).collect())) == rows


def test_risk_job_writes_scores_and_evaluation(spark, small_dir, tmp_path):
    result = models.outbreak_risk_job(spark, small_dir, str(tmp_path))
    table = read_published(spark, str(tmp_path), "labelled_zone_days")
    assert result.count() == table.filter(F.col("split") == "test").count() > 0
    report = {(r["model_type"], r["label"]): r for r in
              read_published(spark, str(tmp_path), "classifier_evaluation").collect()}
    assert len(report) == 4
    assert report["rf", 1]["n_predicted"] == result.filter("rf_probability >= 0.5").count()


def test_class_evaluation(spark):
    rows = [(1, 1, 0.9), (1, 0, 0.4), (0, 0, 0.3), (0, 1, 0.8), (0, 0, 0.1)]
    df = spark.createDataFrame(rows, "y int, p int, s double")
    zero, one = (r.asDict() for r in M.class_evaluation(df, "y", "p", "s").orderBy("label").collect())
    assert (zero["support"], zero["n_predicted"], zero["n_correct"]) == (3, 3, 2)
    assert (one["precision"], one["recall"], one["f1"], one["accuracy"]) == (0.5, 0.5, 0.5, 0.6)
    assert round(one["average_precision"], 6) == round(0.5 * 1 + 0.5 * 2 / 3, 6)
    nothing = M.class_evaluation(df.limit(0), "y", "p", "s").collect()
    assert [(r["support"], r["f1"], r["accuracy"]) for r in nothing] == [(0, 0.0, None)] * 2


def test_next_rise_of_confirmed_cases(spark):
    day = dt.date(2026, 6, 1)
    panel = spark.createDataFrame([("A", day + dt.timedelta(days=i), c) for i, c in enumerate([5.0, None, 4.0, 6.0, 7.0])],
                                  "zone string, date date, cumulative_confirmed_cases double")
    rows = spark.createDataFrame([("A", day, 5.0), ("A", day + dt.timedelta(days=4), 7.0), ("B", day, 1.0)],
                                 "zone string, date date, confirmed_cases double")
    got = [r["days_to_rise"] for r in models.first_rises(rows, panel).orderBy("zone", "date").collect()]
    assert got == [3, None, None]


def test_whole_columns_are_translated(spark):
    rows = [("a", " OUI "), ("a", "décédé"), ("a", "en cours"), ("a", None), ("b", "ouest"), ("c", "oui")]
    df = spark.createDataFrame(rows, "indicator string, value string")
    got = {(r["indicator"], r["value"]) for r in C.translate_columns(df, ["a", "b"]).collect()}
    assert got == {("a", "Yes"), ("a", "Deceased"), ("a", "En Cours"), ("a", None), ("b", "ouest"), ("c", "oui")}
