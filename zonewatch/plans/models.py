"""Model jobs: the anomaly boundary and the outbreak-risk classifiers, with
their baselines, evaluation reports and saved pipelines."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import models as M
from ..operators import series as S
from ..operators.network import BatchNetwork
from ..session import work_dir
from ..sources.sinks import publish_together, read_published
from .context import Landing
from .features import RATE_COLUMNS, anomaly_features, final_training, supervised_frame, training_frame

ANOMALY_SPLIT = dt.date(2026, 5, 26)
RISK_SPLIT = dt.date(2026, 7, 1)
ANOMALY_FEATURES = [
    "new_suspected_cases_rate", "new_confirmed_cases_rate", "cumulative_suspected_cases_rate",
    "cumulative_confirmed_cases_rate", "cumulative_suspected_deaths", "min_minutes_to_active_zone",
    "mob_ituri_subscriber_days_followup_20260608", "mob_nk_subscriber_days_followup_20260608",
    "mob_outflow_20260524", "pop_density", "rt_proxy"]
RISK_FEATURES = ["cumulative_confirmed_cases", "days_since_first_case", "pop_density", "travel_time_to_epicenter"]
LABEL = "target_outbreak_next_7d"
MODEL_TYPES = {"rf": "random_forest", "keras": "neural"}


def split_col(split_date: dt.date) -> F.Column:
    return F.when(F.col("date") < F.lit(split_date), "train").otherwise("test")


# --------------------------------------------------------------------------- anomaly job

def anomaly_input(land: Landing) -> DataFrame:
    # While few reports have arrived, a column that the boundary needs may be nearly empty.
    land.store_panel()
    needed = (*RATE_COLUMNS, "pop_count", *(c for c in ANOMALY_FEATURES if not c.endswith("_rate") and c != "rt_proxy"))
    final = final_training(training_frame(land).persist(), keep=needed)
    return anomaly_features(final, S.growth_ratio(land.panel)).withColumn("split", split_col(ANOMALY_SPLIT))


def score_anomalies(features: DataFrame, gamma: float = 0.005, nu: float = 0.05) -> DataFrame:
    """Scale with train statistics, fit the one-class boundary on train rows
    and score every row (``anomaly_score``, ``prediction``)."""
    features = features.persist()
    model = fit_boundary(features.filter(F.col("split") == "train"), gamma, nu)
    return model.transform(features).drop(*(f"{c}_scaled" for c in ANOMALY_FEATURES))


def fit_boundary(train: DataFrame, gamma: float = 0.005, nu: float = 0.05) -> PipelineModel:
    """Scaler and one-class boundary of the anomaly features."""
    scaler = M.PopulationScaler(inputCols=ANOMALY_FEATURES).fit(train)
    boundary = M.OneClassBoundary(inputCols=[f"{c}_scaled" for c in ANOMALY_FEATURES], gamma=gamma, nu=nu)
    return PipelineModel(stages=[scaler, boundary.fit(scaler.transform(train))])


def anomaly_detection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every final zone-day with its anomaly score, prediction and split.

    Writes the tables ``scored_zone_days`` and ``flagged_anomalies`` (flagged
    test rows with the flagged counts of both splits) to ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "anomalies")
    feats = anomaly_input(Landing(spark, data_dir))
    cols = [c for c in feats.columns if c != "split"]
    scored = score_anomalies(feats).select(*cols, "prediction", "anomaly_score", "split").persist()
    publish_together({"scored_zone_days": scored, "flagged_anomalies": flagged(scored)}, out_dir)
    scored.unpersist()
    return read_published(spark, out_dir, "scored_zone_days").orderBy("date", "zone")


def first_rises(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Adds ``rise_date`` and ``days_to_rise``: when the zone next reports more than ``confirmed_cases``.

    A zone's reports are one array, as long as the calendar at most.
    """
    reports = (panel.filter(F.col(S.CONFIRMED).isNotNull()).groupBy("zone")
               .agg(F.collect_list(F.struct("date", F.col(S.CONFIRMED).alias("cases"))).alias("reports")))
    higher = F.filter("reports", lambda r: (r.getField("date") > F.col("date"))
                      & (r.getField("cases") > F.col("confirmed_cases")))
    return (rows.join(reports, "zone", "left")
            .withColumn("rise_date", F.array_min(F.transform(higher, lambda r: r.getField("date"))))
            .withColumn("days_to_rise", F.datediff("rise_date", "date")).drop("reports"))


def anomaly_flag_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether and how soon confirmed cases rose after each test zone-day, flagged or not.

    Writes the rows and ``rise_shares``, the share of flagged and of unflagged
    rows that a rise followed, to ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "anomaly-validation")
    test = anomaly_detection_job(spark, data_dir).filter(F.col("split") == "test").select(
        "zone", "date", "anomaly_score", (F.col("prediction") == -1).alias("flagged"),
        F.col(S.CONFIRMED).alias("confirmed_cases"))
    found = first_rises(test, Landing(spark, data_dir).panel).persist()
    shares = found.groupBy("flagged").agg(F.count("*").alias("n_rows"),
                                          F.avg(F.col("rise_date").isNotNull().cast("int")).alias("share_with_rise"))
    publish_together({"flag_validation": found, "rise_shares": shares}, out_dir)
    found.unpersist()
    return read_published(spark, out_dir, "flag_validation")


def one_class_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score and prediction of every zone-day."""
    land = Landing(spark, data_dir)
    return score_anomalies(anomaly_input(land)).select("zone", "date", "split", "anomaly_score", "prediction")


def flagged(scored: DataFrame) -> DataFrame:
    """Flagged test rows, most anomalous first, with per-split flag counts."""
    counts = scored.agg(F.count_if((F.col("prediction") == -1) & (F.col("split") == "train")).alias("n_flagged_train"),
                        F.count_if((F.col("prediction") == -1) & (F.col("split") == "test")).alias("n_flagged_test"))
    test = scored.filter((F.col("split") == "test") & (F.col("prediction") == -1))
    ranked = M.running_totals(test.select("zone", "date", "anomaly_score", F.lit(1).alias("_one")), [],
                              [F.col("anomaly_score").asc(), F.col("zone").asc(), F.col("date").asc()], ["_one"])
    return ranked.crossJoin(counts).select(
        F.col("_one_cum").cast("int").alias("rank"), "zone", "date", "anomaly_score",
        F.col("n_flagged_train").cast("bigint"), F.col("n_flagged_test").cast("bigint"))


def flagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period zone-days the anomaly model flags."""
    return flagged(score_anomalies(anomaly_input(Landing(spark, data_dir))))


# --------------------------------------------------------------------------- supervised job

def labelled(land: Landing) -> DataFrame:
    return supervised_frame(land).withColumn("split", split_col(RISK_SPLIT))


def feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier features scaled with train mean and population deviation."""
    df = labelled(Landing(spark, data_dir)).persist()
    model = M.PopulationScaler(inputCols=RISK_FEATURES).fit(df.filter(F.col("split") == "train"))
    return model.transform(df).select("health_zone", "date", "split", *[f"{c}_scaled" for c in RISK_FEATURES])


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the outbreak label over the training period."""
    train = labelled(Landing(spark, data_dir)).filter(F.col("split") == "train")
    return M.class_weights(train, LABEL)


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{c}_scaled" for c in RISK_FEATURES], outputCol="features",
                           handleInvalid="keep")


def fit_forest(train: DataFrame, weights: DataFrame, seed: int = 42) -> PipelineModel:
    rf = RandomForestClassifier(labelCol=LABEL, featuresCol="features", weightCol="weight", numTrees=100,
                                seed=seed, maxDepth=12, featureSubsetStrategy="sqrt")
    pipe = Pipeline(stages=[M.PopulationScaler(inputCols=RISK_FEATURES), _assembler(), rf])
    # A fitted forest holds its training summary and with it the session, which can't be sent to tasks
    # once a query of the session was observed; a copy holds the trees alone.
    return pipe.fit(M.with_weights(train, weights, LABEL)).copy()


def fit_network(train: DataFrame, weights: DataFrame, seed: int = 42) -> PipelineModel:
    network = BatchNetwork(inputCols=[f"{c}_scaled" for c in RISK_FEATURES], labelCol=LABEL, weightCol="weight", seed=seed)
    return Pipeline(stages=[M.PopulationScaler(inputCols=RISK_FEATURES), network]).fit(M.with_weights(train, weights, LABEL))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df).withColumn("probability", M.probability_of_one("probability"))
    p = F.least(F.greatest(F.col("probability"), F.lit(0.0)), F.lit(1.0))
    return out.withColumn("probability", p).withColumn(
        "prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0).cast("int"))


def _split(land: Landing):
    land.store_panel()
    df = labelled(land).persist()
    train = df.filter(F.col("split") == "train")
    test = df.filter(F.col("split") == "test")
    return df, train, test, M.class_weights(train, LABEL)


def _saved_and_scored(spark: SparkSession, data_dir: str, model_type: str, model_dir: str | None) -> DataFrame:
    """Test rows scored by a classifier that was fitted, saved with its scaler and loaded again."""
    land, folder = Landing(spark, data_dir), model_dir or work_dir(spark, "risk-models")
    save_models(land, folder, (model_type,))
    test = labelled(land).filter(F.col("split") == "test")
    return score(load_model(folder, model_type), test).select("health_zone", "date", "probability", "prediction")


def random_forest_risk(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Weighted random forest on the early period, scoring the later one; scaler and forest are saved in ``model_dir``."""
    return _saved_and_scored(spark, data_dir, "rf", model_dir)


def neural_risk_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Class-weighted network (16 and 8 hidden units) trained in small batches on the same split, saved with its scaler in ``model_dir``."""
    return _saved_and_scored(spark, data_dir, "keras", model_dir)


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(Landing(spark, data_dir)).filter(F.col("split") == "test")


def baseline_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the case-age persistence baseline on test rows."""
    test = _test_rows(spark, data_dir).withColumn(
        "_pred", F.when(F.col("days_since_first_case") > 0, 1).otherwise(0))
    return M.classification_report(test, LABEL, "_pred")


def baseline_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-rule average precision of the case-age score on test rows."""
    return M.average_precision(_test_rows(spark, data_dir), LABEL, "days_since_first_case")


def baseline_probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability metrics of p = c / (c + 10) on test rows."""
    c = F.col("cumulative_confirmed_cases").cast("double")
    test = _test_rows(spark, data_dir).withColumn("_p", c / (c + 10.0))
    return M.probability_metrics(test, LABEL, "_p")


def save_models(land: Landing, folder: str, types: tuple[str, ...] = ("rf", "keras")) -> dict[str, str]:
    """Fit the classifiers (scaler included) and save them under ``folder``."""
    _, train, _, weights = _split(land)
    fitters = {"rf": fit_forest, "keras": fit_network}
    paths = {}
    for t in types:
        paths[t] = f"{folder}/{t}"
        fitters[t](train, weights).write().overwrite().save(paths[t])
    return paths


def load_model(folder: str, model_type: str) -> PipelineModel:
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {sorted(MODEL_TYPES)}")
    return PipelineModel.load(f"{folder}/{model_type}")


def latest_rows(df: DataFrame) -> DataFrame:
    """Each zone's latest row (max_by on the day)."""
    cols = [c for c in df.columns if c != "health_zone"]
    return (df.groupBy("health_zone").agg(F.max_by(F.struct(*cols), "date").alias("_r"))
            .select("health_zone", "_r.*"))


def risk_scores(df: DataFrame, folder: str, model_type: str) -> DataFrame:
    """Latest row of every zone scored with a saved scaler and classifier."""
    model = load_model(folder, model_type)
    scored = score(model, latest_rows(df))
    return scored.select(
        "health_zone", "date", F.lit(model_type).alias("model_type"), "probability",
        F.format_string("%.1f%%", F.col("probability") * 100).alias("probability_display"),
        (F.col("probability") >= 0.5).alias("high_risk"))


def batch_risk_scoring(spark: SparkSession, data_dir: str, model_type: str = "rf",
                       model_dir: str | None = None) -> DataFrame:
    """Score every zone's latest day with a saved classifier."""
    land = Landing(spark, data_dir)
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {sorted(MODEL_TYPES)}")
    folder = model_dir or work_dir(spark, "risk-models")
    if model_dir is None:
        save_models(land, folder, (model_type,))
    return risk_scores(labelled(land).drop("split"), folder, model_type)


def model_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both classifiers, load them back and compare test scores."""
    land = Landing(spark, data_dir)
    folder = work_dir(spark, "risk-models")
    df, train, test, weights = _split(land)
    fitted = {"rf": fit_forest(train, weights), "keras": fit_network(train, weights)}
    rows = []
    for name, model in fitted.items():
        model.write().overwrite().save(f"{folder}/{name}")
        again = load_model(folder, name)
        a = score(model, test).select("health_zone", "date", F.col("probability").alias("a"))
        b = score(again, test).select("health_zone", "date", F.col("probability").alias("b"))
        diff = a.join(b, ["health_zone", "date"]).agg(
            F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("a") - F.col("b"))).alias("d")).first()
        rows.append((name, f"{folder}/{name}", int(diff["n"]), float(diff["d"] or 0.0)))
    return spark.createDataFrame(rows, "model_type string, path string, n_scored bigint, max_abs_diff double")


def assert_same_scores(a: DataFrame, b: DataFrame) -> None:
    keys = ["health_zone", "date"]
    pairs = a.select(*keys, F.col("probability").alias("a")).join(b.select(*keys, F.col("probability").alias("b")), keys)
    if not pairs.filter(F.abs(F.col("a") - F.col("b")) > 1e-9).isEmpty():
        raise ValueError("a saved classifier scores differently after loading")


def outbreak_risk_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both classifiers' test probabilities next to the label.

    Saves the fitted pipelines and scores with the reloaded ones.  Writes the
    tables ``labelled_zone_days``, ``risk_scores``, ``classifier_evaluation``
    and ``saved_models`` (where each pipeline lies) to ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "outbreak-risk")
    models_dir = work_dir(spark, "risk-models")
    table, train, test, weights = _split(Landing(spark, data_dir))
    keys = ["health_zone", "date"]
    result, reports, kept = test.select(*keys, LABEL), [], [table]
    for name, fit, column in (("rf", fit_forest, "rf_probability"), ("keras", fit_network, "nn_probability")):
        fitted = fit(train, weights)
        fitted.write().save(f"{models_dir}/{name}")
        scored = score(load_model(models_dir, name), test).select(*keys, LABEL, "probability", "prediction").persist()
        kept.append(scored)
        assert_same_scores(score(fitted, test), scored)
        reports.append(M.class_evaluation(scored, LABEL, "prediction", "probability")
                       .select(F.lit(name).alias("model_type"), "*"))
        result = result.join(scored.select(*keys, F.col("probability").alias(column)), keys)
    publish_together({
        "labelled_zone_days": table,
        "risk_scores": result,
        "classifier_evaluation": reports[0].unionByName(reports[1]),
        "saved_models": spark.createDataFrame([(n, f"{models_dir}/{n}") for n in MODEL_TYPES],
                                              "model_type string, path string"),
    }, out_dir)
    for df in kept:
        df.unpersist()
    return read_published(spark, out_dir, "risk_scores")


def classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, accuracy and average precision of both classifiers on test rows."""
    out_dir = work_dir(spark, "outbreak-risk")
    outbreak_risk_job(spark, data_dir, out_dir)
    return read_published(spark, out_dir, "classifier_evaluation")
