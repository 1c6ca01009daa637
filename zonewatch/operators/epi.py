"""Epidemic summaries over the zone-day panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def epidemic_curve(panel: DataFrame) -> DataFrame:
    """Per day, sums of new confirmed and new suspected cases (NULL when every
    value of the day is NULL)."""
    return panel.groupBy("date").agg(
        F.sum("new_confirmed_cases").alias("new_confirmed_cases"),
        F.sum("new_suspected_cases").alias("new_suspected_cases"))


def case_fatality_trend(panel: DataFrame) -> DataFrame:
    """Per day, summed cumulative deaths over summed cumulative cases of the
    reporting zones; ``is_latest`` marks the panel's last day."""
    daily = panel.groupBy("date").agg(
        F.sum("cumulative_confirmed_deaths").alias("deaths"),
        F.sum("cumulative_confirmed_cases").alias("cases"))
    # One row per calendar day: the unpartitioned window is bounded by the span.
    last = F.max("date").over(Window.partitionBy())
    return (daily.withColumn("_last", last)
            .select("date", "deaths", "cases",
                    F.when(F.col("cases") != 0, F.col("deaths") / F.col("cases")).alias("cfr"),
                    (F.col("date") == F.col("_last")).alias("is_latest")))
