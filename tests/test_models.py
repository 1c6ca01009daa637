"""Model stages and metrics against brute-force computations on small rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from zonewatch.operators import models as M
from zonewatch.plans import models
from zonewatch.plans.context import Landing


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, b double")
    model = M.PopulationScaler(inputCols=["a", "b"]).fit(df)
    rows = model.transform(df).collect()
    sd = math.sqrt(2 / 3)
    assert [r["a_scaled"] for r in rows[:3]] == pytest.approx([-1 / sd, 0.0, 1 / sd])
    assert [r["b_scaled"] for r in rows] == [0.0] * 4


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "y int")
    got = {r["y"]: (r["n"], r["weight"]) for r in M.class_weights(df, "y").collect()}
    assert got == {0: (6, 8 / 12), 1: (2, 8 / 4)}


def _brute_ap(pairs):
    pos = sum(y for y, _ in pairs)
    if pos == 0:
        return None
    ap, prev_r = 0.0, 0.0
    for t in sorted({s for _, s in pairs}, reverse=True):
        sel = [(y, s) for y, s in pairs if s >= t]
        tp = sum(y for y, _ in sel)
        r = tp / pos
        ap += (r - prev_r) * tp / len(sel)
        prev_r = r
    return ap


def test_average_precision_and_report(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(0, 1), float(rnd.randint(0, 9))) for _ in range(300)]
    df = spark.createDataFrame(pairs, "y int, s double")
    row = M.average_precision(df, "y", "s").first()
    assert row["average_precision"] == pytest.approx(_brute_ap(pairs))
    assert (row["n_rows"], row["n_positive"]) == (300, sum(y for y, _ in pairs))
    rep = {r["label"]: r for r in M.classification_report(df.withColumn("p", (F.col("s") > 4).cast("int")), "y", "p").collect()}
    tp = sum(1 for y, s in pairs if y == 1 and s > 4)
    fp = sum(1 for y, s in pairs if y == 0 and s > 4)
    fn = sum(1 for y, s in pairs if y == 1 and s <= 4)
    assert rep["1"]["precision"] == pytest.approx(tp / (tp + fp))
    assert rep["1"]["recall"] == pytest.approx(tp / (tp + fn))
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["support"] == 300


def test_no_positive_gives_null_ap(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0)], "y int, s double")
    assert M.average_precision(df, "y", "s").first()["average_precision"] is None


def test_one_class_boundary_flags_outliers(spark):
    rnd = random.Random(3)
    rows = [(f"z{i}", dt.date(2026, 5, 1) + dt.timedelta(days=i % 20), rnd.gauss(0, 1), rnd.gauss(0, 1))
            for i in range(400)]
    far = [("far1", dt.date(2026, 5, 2), 40.0, 40.0), ("far2", dt.date(2026, 5, 3), -35.0, 30.0)]
    train = spark.createDataFrame(rows, "zone string, date date, a double, b double")
    model = M.OneClassBoundary(inputCols=["a", "b"], gamma=0.005, nu=0.05, maxIter=5).fit(train)
    scored = model.transform(train.unionByName(spark.createDataFrame(far, train.schema)))
    share = scored.filter(F.col("zone").startswith("z")).agg(F.avg((F.col("prediction") == -1).cast("double"))).first()[0]
    assert share == 0.05
    assert {r["prediction"] for r in scored.filter(F.col("zone").startswith("far")).collect()} == {-1}
    bad = scored.filter((F.col("anomaly_score") < 0) != (F.col("prediction") == -1)).count()
    assert bad == 0


def test_classifiers_are_saved_with_their_scaler(spark, small_dir, tmp_path):
    for name, query in (("rf", models.random_forest_risk), ("keras", models.neural_risk_classifier)):
        rows = query(spark, small_dir, str(tmp_path)).collect()
        saved = models.load_model(str(tmp_path), name)
        test = models.labelled(Landing(spark, small_dir)).filter("split = 'test'")
        again = {(r["health_zone"], r["date"]): r["probability"] for r in models.score(saved, test).collect()}
        assert {(r["health_zone"], r["date"]): r["probability"] for r in rows} == again and again


def test_forest_scores_after_an_observed_query(spark):
    rows = [(i, i, float(i), float(i % 7), i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, [*models.RISK_FEATURES, models.LABEL])
    forest = models.fit_forest(df, M.class_weights(df, models.LABEL))
    seen = Observation("rows")
    df.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 40
    assert models.score(forest, df).filter("probability between 0 and 1").count() == 40
