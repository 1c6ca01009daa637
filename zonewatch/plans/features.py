"""Jobs that derive features from the panel and attributes: series, proximity,
the training tables and the epidemic summaries."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as C
from ..operators import epi as E
from ..operators import panel as P
from ..operators import proximity as X
from ..operators import series as S
from ..session import work_dir
from ..sources import attributes as A
from ..sources.sinks import publish_and_read, publish_together, read_published
from .context import Landing
from .ingest import SITREP_PANEL_CTE

# The training window of the raw training table, both ends included.
TRAINING_START = dt.date(2026, 5, 14)
TRAINING_END = dt.date(2026, 5, 29)

CUMULATIVE = [m for m in P.SITREP_METRICS if m.startswith("cumulative_")]
PROXIMITY_COLUMN = "min_minutes_to_active_zone"
POPULATION_COLUMNS = ["pop_count", "pop_density"]
MOBILITY_COLUMNS = [f"mob_{m}" for m in A.MOBILITY_MEASURES]
TARGET = "new_suspected_cases"
RATE_COLUMNS = ["new_suspected_cases", "new_confirmed_cases", "cumulative_suspected_cases",
                "cumulative_confirmed_cases"]


# --------------------------------------------------------------------------- series

def forward_fill_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with each ``cumulative_*`` column carried forward per zone."""
    panel = Landing(spark, data_dir).panel.select("zone", "date", *CUMULATIVE)
    return P.forward_fill(panel, CUMULATIVE)


def daily_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative suspected series on every day between first and last report."""
    return S.daily_densify(Landing(spark, data_dir).panel)


def cumulative_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New suspected cases per report from the cumulative series."""
    rows = (Landing(spark, data_dir).panel.filter(F.col(S.SUSPECTED).isNotNull())
            .select("zone", "date", S.SUSPECTED))
    return S.cumulative_to_daily(rows)


def growth_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rt proxy per zone and densified day (tau = 4)."""
    return S.growth_ratio(Landing(spark, data_dir).panel)


def first_case_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's first day with a confirmed case."""
    return S.first_case_date(Landing(spark, data_dir).panel)


def latest_value_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's latest cumulative confirmed count and its day."""
    return S.latest_value(Landing(spark, data_dir).panel)


def top_zones_by_cases(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` zones with the highest latest cumulative confirmed counts."""
    return S.top_k(latest_value_per_zone(spark, data_dir), "value", k).select("rank", "zone", "date", "value")


def accelerating_zones(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` zones with the highest latest growth ratio."""
    latest = S.latest_value(growth_ratio(spark, data_dir), "rt_proxy").withColumnRenamed("value", "rt_proxy")
    return S.top_k(latest, "rt_proxy", k).select("rank", "zone", "date", "rt_proxy")


def epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """New confirmed and suspected cases summed over zones, per day."""
    return E.epidemic_curve(Landing(spark, data_dir).panel)


def case_fatality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily case-fatality ratio over the reporting zones."""
    return E.case_fatality_trend(Landing(spark, data_dir).panel)


# --------------------------------------------------------------------------- proximity

def active_zones_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active zones of every report day, with the day's count."""
    return X.active_zones_per_date(Landing(spark, data_dir).panel)


def nearest_active_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from every matrix zone to the nearest other active zone."""
    land = Landing(spark, data_dir)
    return X.nearest_active(land.matrix_rows, land.matrix_columns, X.active_zones(land.panel), exclude_self=True)


def nearest_active_zone_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`nearest_active_zone`, the zone itself counting."""
    land = Landing(spark, data_dir)
    return X.nearest_active(land.matrix_rows, land.matrix_columns, X.active_zones(land.panel), exclude_self=False)


def active_zones_outside_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active zones per day, flagged by whether the travel matrix covers them."""
    land = Landing(spark, data_dir)
    return X.active_in_matrix(X.active_zones(land.panel), land.edges)


def epicenter_features(land: Landing) -> DataFrame:
    return land.epicenter_minutes


# --------------------------------------------------------------------------- training tables

def training_frame(land: Landing, start: dt.date = TRAINING_START, end: dt.date = TRAINING_END,
                   markers: bool = False) -> DataFrame:
    """Windowed panel left-joined to proximity, mobility and population.

    With ``markers`` three boolean columns record which joins matched, for
    the join audit.
    """
    window = land.panel.filter(F.col("date").between(F.lit(start), F.lit(end)))
    window = publish_and_read(window, work_dir(land.spark, "window"), "sitrep_panel")  # read by three joins
    active = X.active_zones(window)
    prox = X.nearest_active(land.matrix_rows, land.matrix_columns, active, exclude_self=True, origins=window.select("zone"))
    mob = land.mobility
    pop = land.population
    if markers:
        prox = prox.withColumn("_m_proximity", F.lit(True))
        mob = mob.withColumn("_m_mobility", F.lit(True))
        pop = pop.withColumn("_m_population", F.lit(True))
    out = (window.join(prox, ["zone", "date"], "left")
           .join(mob, "zone", "left")
           .join(pop, "zone", "left"))
    cols = ["zone", "date", *P.SITREP_METRICS, PROXIMITY_COLUMN, *MOBILITY_COLUMNS, *POPULATION_COLUMNS]
    if markers:
        cols += ["_m_proximity", "_m_mobility", "_m_population"]
    return out.select(*cols)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw training table: no imputation, one row per windowed panel row."""
    return training_frame(Landing(spark, data_dir))


def join_audit(frame: DataFrame) -> DataFrame:
    """Rows left without a value by each joined column of the training table."""
    sources = ([(PROXIMITY_COLUMN, "proximity")] + [(c, "mobility") for c in MOBILITY_COLUMNS]
               + [(c, "population") for c in POPULATION_COLUMNS])
    zone_hits = frame.groupBy("zone").agg(*[
        F.max(F.coalesce(F.col(f"_m_{s}"), F.lit(False))).alias(s) for s in ("proximity", "mobility", "population")])
    per_zone = zone_hits.agg(*[F.count_if(~F.col(s)).alias(s) for s in ("proximity", "mobility", "population")])
    counts = frame.agg(F.count(F.lit(1)).alias("n_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c, _ in sources])
    stacked = counts.select("n_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("source"), F.col(c).alias("n_null"))
        for c, s in sources])).alias("x")).select("n_rows", "x.*")
    unmatched = per_zone.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(s).alias("n_zones_unmatched"))
        for s in ("proximity", "mobility", "population")])).alias("y")).select("y.*")
    return stacked.join(unmatched, "source").select(
        "column_name", "source", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
        F.col("n_zones_unmatched").cast("bigint"))


def join_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join audit of the raw training table."""
    return join_audit(training_frame(Landing(spark, data_dir), markers=True))


def final_training(raw: DataFrame, threshold: float = 0.70, audit: StageAudit | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Reduce the raw training table to a null-free feature table.

    In order: trim collinear and ``national_*`` columns; drop columns with a
    null share above ``threshold`` (keys, target and ``keep`` stay); forward-fill
    ``cumulative_*`` per zone; drop rows without the target; drop secondary
    columns; zero-fill mobility; drop rows with any null.  ``audit`` counts
    what is left after each step.
    """
    note = audit.note if audit else lambda _, df: df
    step = note("trim", C.trim_features(note("raw", raw)))
    step = note("drop_sparse", step.drop(*C.sparse_columns(step, threshold, ["zone", "date", TARGET, *keep])))
    step = note("forward_fill", P.forward_fill(step, [c for c in step.columns if c.startswith("cumulative_")]))
    step = note("drop_missing_target", step.filter(F.col(TARGET).isNotNull()))
    step = step.drop(*[c for c in C.SECONDARY_COLUMNS if c in step.columns])
    step = note("fill_mobility", step.fillna(0.0, subset=[c for c in step.columns if c.startswith("mob_")]))
    return note("drop_incomplete", step.dropna(how="any"))


class StageAudit:
    """Rows and columns after each step of a job, counted while the job runs."""

    def __init__(self) -> None:
        self.steps: list[tuple[str, int, Observation]] = []

    def note(self, name: str, df: DataFrame) -> DataFrame:
        seen = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        self.steps.append((name, len(df.columns), seen))
        return df.observe(seen, F.count(F.lit(1)).alias("n_rows"))

    def table(self, spark: SparkSession) -> DataFrame:
        """``step_no, step, n_rows, n_columns``; the job's result must have been written before."""
        rows = [(i, name, seen.get["n_rows"], n) for i, (name, n, seen) in enumerate(self.steps)]
        return spark.createDataFrame(rows, "step_no int, step string, n_rows bigint, n_columns int")


def daily_feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final, null-free training table of the daily job.

    Fails if a mobility file differs from its twin or a travel matrix has a
    wrong diagonal.  Publishes together in ``out_dir``: the panel, national and
    undated lines, the raw and the final training table (both also as CSV), and
    ``stage_audit`` with the rows and columns left after each step.
    """
    out_dir = out_dir or work_dir(spark, "daily-features")
    land, audit = Landing(spark, data_dir), StageAudit()
    land.store_panel()
    raw = training_frame(land).persist()
    publish_together({
        "sitrep_panel": land.panel,
        "undated_rows": P.undated_rows(land.sitrep),
        "national_rows": P.national_rows(land.sitrep),
        "training_table": raw,
        "training_table_final": final_training(raw, audit=audit),
        "stage_audit": lambda: audit.table(spark),
    }, out_dir, csv=("training_table", "training_table_final"))
    raw.unpersist()
    return read_published(spark, out_dir, "training_table_final")


def per_capita(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Adds ``<c>_rate`` = c / pop_count * 100000 (NULL for a zero population)."""
    columns = columns or RATE_COLUMNS
    return df.withColumns({
        f"{c}_rate": F.when(F.col("pop_count") != 0, F.col(c) / F.col("pop_count") * 100000.0)
        for c in columns})


def per_capita_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case counts per 100,000 inhabitants for each training-table row."""
    return per_capita(training_table(spark, data_dir)).select(
        "zone", "date", *[f"{c}_rate" for c in RATE_COLUMNS])


def anomaly_features(final: DataFrame, rt: DataFrame) -> DataFrame:
    """Final training rows with the growth ratio (1.0 and flagged when
    missing) and the four per-capita rates."""
    joined = final.join(rt, ["zone", "date"], "left")
    joined = (joined.withColumn("rt_proxy_is_imputed", F.col("rt_proxy").isNull())
              .withColumn("rt_proxy", F.coalesce("rt_proxy", F.lit(1.0))))
    return per_capita(joined).select(*final.columns, "rt_proxy", "rt_proxy_is_imputed",
                                     *[f"{c}_rate" for c in RATE_COLUMNS])


def anomaly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input of the anomaly model."""
    land = Landing(spark, data_dir)
    land.store_panel()
    final = final_training(training_frame(land).persist())
    return anomaly_features(final, S.growth_ratio(land.panel))


def supervised_frame(land: Landing, panel: DataFrame | None = None, name: str = "zone") -> DataFrame:
    """Labelled zone-day table of the outbreak classifier.

    ``panel`` replaces the current panel; ``name`` is where its series keep the
    zone's name.
    """
    series = (land.panel if panel is None else panel).select(
        "zone", F.col(name).alias("_name"), "date", F.coalesce(S.CONFIRMED, F.lit(0.0)).alias(S.CONFIRMED))
    series = S.days_since_first_case(series, S.CONFIRMED)
    series = series.join(land.population.select(F.col("zone").alias("_name"), "pop_density"), "_name", "left")
    series = series.join(land.epicenter_minutes.withColumnRenamed("zone", "_name"), "_name", "left")
    labelled = S.forward_label(series, S.CONFIRMED)
    return labelled.select(
        F.col("zone").alias("health_zone"), "date",
        F.col(S.CONFIRMED).cast("int").alias(S.CONFIRMED), "days_since_first_case",
        F.coalesce("pop_density", F.lit(0.0)).alias("pop_density"),
        F.coalesce("travel_time_to_epicenter", F.lit(-1.0)).alias("travel_time_to_epicenter"),
        "target_outbreak_next_7d")


def supervised_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled zone-day table: cases, case age, density, epicentre minutes."""
    return supervised_frame(Landing(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL
# DuckDB oracles over the landing tables, built on the panel CTE.

EPIDEMIC_CURVE_SQL = "WITH " + SITREP_PANEL_CTE + """
SELECT date, sum(new_confirmed_cases) AS new_confirmed_cases, sum(new_suspected_cases) AS new_suspected_cases
FROM sitrep_panel GROUP BY date"""

CASE_FATALITY_TREND_SQL = "WITH " + SITREP_PANEL_CTE + """
, daily AS (SELECT date, sum(cumulative_confirmed_deaths) AS deaths, sum(cumulative_confirmed_cases) AS cases
            FROM sitrep_panel GROUP BY date)
SELECT date, deaths, cases, CASE WHEN cases <> 0 THEN deaths / cases END AS cfr,
       date = (SELECT max(date) FROM daily) AS is_latest FROM daily"""

FIRST_CASE_DATE_SQL = "WITH " + SITREP_PANEL_CTE + """
SELECT zone, min(date) AS first_case_date FROM sitrep_panel WHERE cumulative_confirmed_cases > 0 GROUP BY zone"""

LATEST_VALUE_PER_ZONE_SQL = "WITH " + SITREP_PANEL_CTE + """
SELECT zone, max(date) AS date, arg_max(cumulative_confirmed_cases, date) AS value
FROM sitrep_panel WHERE cumulative_confirmed_cases IS NOT NULL GROUP BY zone"""

TOP_ZONES_BY_CASES_SQL = "WITH " + SITREP_PANEL_CTE + """
, latest AS (SELECT zone, max(date) AS date, arg_max(cumulative_confirmed_cases, date) AS value
             FROM sitrep_panel WHERE cumulative_confirmed_cases IS NOT NULL GROUP BY zone)
SELECT CAST(row_number() OVER (ORDER BY value DESC, zone) AS INTEGER) AS rank, zone, date, value
FROM latest ORDER BY value DESC, zone LIMIT 15"""

ACTIVE_ZONES_PER_DATE_SQL = "WITH " + SITREP_PANEL_CTE + """
SELECT date, zone, CAST(count(*) OVER (PARTITION BY date) AS BIGINT) AS n_active
FROM sitrep_panel WHERE cumulative_suspected_cases > 0"""

CUMULATIVE_TO_DAILY_SQL = "WITH " + SITREP_PANEL_CTE + """
SELECT zone, date, cumulative_suspected_cases,
       greatest(coalesce(cumulative_suspected_cases - lag(cumulative_suspected_cases) OVER w, 0), 0) AS new_suspected
FROM sitrep_panel WHERE cumulative_suspected_cases IS NOT NULL
WINDOW w AS (PARTITION BY zone ORDER BY date)"""

TABLE_SUMMARY_SQL = "WITH " + SITREP_PANEL_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT zone) AS BIGINT) AS n_zones,
       min(date) AS min_date, max(date) AS max_date,
       CAST(count(new_suspected_cases) AS BIGINT) AS target_rows,
       CAST(count(DISTINCT CASE WHEN """ + " OR ".join(f"{m} IS NOT NULL" for m in P.SITREP_METRICS) + """
                  THEN zone END) AS BIGINT) AS zones_with_data
FROM sitrep_panel"""

