"""Profiles of the training table and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import panel as P
from ..operators import profile as R
from ..operators import series as S
from .context import Landing
from .features import training_frame

# Columns drawn in the distribution plots.
PLOTTED = ["cumulative_confirmed_cases", "cumulative_suspected_cases", "cumulative_suspected_deaths",
           "new_confirmed_cases", "new_suspected_cases", "min_minutes_to_active_zone", "pop_count",
           "pop_density", "rt_proxy"]
TREND = ["cumulative_confirmed_cases", "new_confirmed_cases"]


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric non-key columns, ``national_*`` excluded, in table order."""
    return [f.name for f in df.schema.fields
            if f.name not in ("zone", "date") and not f.name.startswith("national_")
            and f.dataType.typeName() in ("double", "float", "integer", "long", "short")]


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every training-table column, worst first."""
    return R.missingness(training_frame(Landing(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric training columns."""
    t = training_frame(Landing(spark, data_dir))
    return R.correlation_pairs(t, numeric_columns(t))


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly correlated training-column pairs, strongest first."""
    t = training_frame(Landing(spark, data_dir))
    cols = numeric_columns(t)
    return R.collinear(R.correlation_pairs(t, cols), cols)


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of the numeric columns."""
    t = training_frame(Landing(spark, data_dir))
    return R.summary_stats(t, numeric_columns(t))


def plotted_frame(land: Landing) -> DataFrame:
    land.store_panel()
    t = training_frame(land)
    return t.join(S.growth_ratio(land.panel), ["zone", "date"], "left")


def distribution_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-bin histograms of the plotted training features."""
    return R.histogram(plotted_frame(Landing(spark, data_dir)), PLOTTED)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves of the plotted training features."""
    return R.density(plotted_frame(Landing(spark, data_dir)), PLOTTED)


def mean_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean across zones with a 95% band, confirmed cases."""
    return R.mean_trend(training_frame(Landing(spark, data_dir)), TREND)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line summary of the sitrep panel."""
    return R.table_summary(Landing(spark, data_dir).panel, P.SITREP_METRICS)
