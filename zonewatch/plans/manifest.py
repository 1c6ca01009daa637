"""Landing-zone inventory jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import manifest as MF
from .context import Landing

FAMILIES = ["sitrep_lines", "response_lines", "mobility_lines", "population_lines", "travel_matrix_lines"]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    land = Landing(spark, data_dir)
    return {name: land.table(name) for name in FAMILIES}


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: family, line count, copies and content digest."""
    return MF.manifest(_tables(spark, data_dir))


def landing_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required file patterns that no landed file matches."""
    return MF.missing_patterns(_tables(spark, data_dir))
