"""The served snapshot and its queries: watchlist, zone lookup, map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import watchlist as W
from ..session import work_dir
from ..sources.sinks import publish_and_read
from .context import Landing
from .models import LABEL, anomaly_input, labelled, risk_scores, save_models, score_anomalies

RISK_SCHEMA = ("health_zone string, date date, model_type string, probability double, "
               "probability_display string, high_risk boolean")
DEFAULT_LOOKUP = ["KIVALU CENTRE", "kivalu centre"]


def latest_risk(land: Landing, model_dir: str) -> DataFrame:
    """Risk predictions of a forest fitted now and saved in ``model_dir``; none while the reports hold only one class."""
    land.store_panel()
    rows = labelled(land).persist()
    classes = rows.filter((F.col("split") == "train") & F.col(LABEL).isNotNull()).select(LABEL).distinct().count()
    if classes < 2:
        return land.spark.createDataFrame([], RISK_SCHEMA)
    save_models(land, model_dir, ("rf",))
    return risk_scores(rows.drop("split"), model_dir, "rf")


def build_snapshot(land: Landing, risk: DataFrame | None = None) -> DataFrame:
    """Snapshot from the panel, attributes, anomaly scores and the latest risk
    predictions.  Zones score 0 while there is nothing to learn from."""
    land.store_panel()
    if risk is None:
        risk = latest_risk(land, work_dir(land.spark, "risk-models"))
    features = anomaly_input(land).persist()
    if features.filter(F.col("split") == "train").isEmpty():
        scored = land.spark.createDataFrame([], "zone string, date date, anomaly_score double")
    else:
        scored = score_anomalies(features)
    return W.snapshot(land.panel, land.boundaries, land.epicenter_minutes, land.population, scored, risk)


def zone_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One served row per zone, written to ``out_dir`` in place of the snapshot before."""
    snapshot = build_snapshot(Landing(spark, data_dir)).select(*W.SNAPSHOT_COLUMNS)
    return publish_and_read(snapshot, out_dir or work_dir(spark, "snapshot"), "zone_snapshot")


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """All zones ranked by warning score."""
    return W.watchlist(zone_snapshot(spark, data_dir))


def zone_risk_lookup(spark: SparkSession, data_dir: str, requested: list[str] | None = None) -> DataFrame:
    """Snapshot rows of the requested zone names, in any case."""
    return W.lookup(zone_snapshot(spark, data_dir), requested or DEFAULT_LOOKUP)


def risk_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary features with warning score, probability and risk band."""
    land = Landing(spark, data_dir)
    return W.map_features(land.boundaries, build_snapshot(land).persist())
