"""Proximity features: active zones and road minutes to the nearest one.

Each travel matrix gets, per report day, the positions of its active columns.
Every matrix row then looks up its own minutes at those positions, so no cell
is shuffled and a zone that all matrices share is one column in each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE_METRIC = "cumulative_suspected_cases"


def active_zones(panel: DataFrame, metric: str = ACTIVE_METRIC) -> DataFrame:
    """(date, zone) with a positive value on that day's own row."""
    return panel.filter(F.col(metric) > 0).select("date", "zone")


def active_zones_per_date(panel: DataFrame, metric: str = ACTIVE_METRIC) -> DataFrame:
    active = active_zones(panel, metric)
    counts = active.groupBy("date").agg(F.count(F.lit(1)).alias("n_active"))
    return active.join(counts, "date")


def matrix_destinations(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("destination").alias("zone")).distinct()


def active_in_matrix(active: DataFrame, edges: DataFrame) -> DataFrame:
    """Active (date, zone) with ``in_matrix``: the zone is a destination."""
    dests = matrix_destinations(edges).withColumn("in_matrix", F.lit(True))
    return (active.join(dests, "zone", "left")
            .select("date", "zone", F.coalesce("in_matrix", F.lit(False)).alias("in_matrix")))


def nearest_active(rows: DataFrame, columns: DataFrame, active: DataFrame, exclude_self: bool = True,
                   origins: DataFrame | None = None) -> DataFrame:
    """(zone, date, min_minutes_to_active_zone) for every origin and used date.

    ``rows`` (path, origin, minutes) and ``columns`` (path, cols) are the
    travel matrices.  A date is used when one of its active zones is a matrix
    column.  With ``exclude_self`` the origin itself never counts, so the only
    active zone keeps its row with NULL.  ``origins`` optionally restricts the
    origins (a semi join before the heavy join).
    """
    if origins is not None:
        rows = rows.join(origins.select(F.col("zone").alias("origin")).distinct(), "origin", "left_semi")
    places = columns.select("path", F.posexplode("cols").alias("i", "zone"))
    targets = (places.join(active, "zone").groupBy("path", "date")
               .agg(F.collect_list(F.struct("i", "zone")).alias("targets")))

    others = F.col("targets")
    if exclude_self:
        others = F.filter(others, lambda t: ~t.getField("zone").eqNullSafe(F.col("origin")))
    nearest = F.array_min(F.transform(others, lambda t: F.get(F.col("minutes"), t.getField("i"))))
    best = (rows.select("path", "origin", "minutes").join(targets, "path")
            .select("origin", "date", nearest.alias("minutes"))
            .groupBy("origin", "date").agg(F.min("minutes").alias("min_minutes_to_active_zone")))

    calendar = targets.agg(F.collect_set("date").alias("dates"))  # one row
    grid = (rows.filter(F.size("minutes") > 0).select("origin").distinct()
            .crossJoin(F.broadcast(calendar)).select("origin", F.explode("dates").alias("date")))
    return (grid.join(best, ["origin", "date"], "left")
            .select(F.col("origin").alias("zone"), "date", "min_minutes_to_active_zone"))
