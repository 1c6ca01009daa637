"""Zone-by-day panels from long fragment rows, by a latest-wins pivot.

The source reports one metric per file and joins the files on (zone, day).
Here the parsed lines of every file stay in one long DataFrame.  The winning
line of each (zone, day, metric) is found first, and the winners, a small part
of the lines, are then turned into columns, instead of N chained outer joins.

Latest-wins rule: among lines with a non-null value, the one with the latest
``received_at``, then the larger ``path``, then the larger ``line_no``.
Copies of a line tie on all three and carry the same value, so duplicates
never need removing before the pivot, and arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.fragments import RESPONSE_INDICATORS, SITREP_METRICS

ORDER = ("received_at", "path", "line_no")


def latest_value(value: str = "value") -> Column:
    """Aggregate: the latest-wins non-null value (NULL when there is none)."""
    line = F.struct(*[F.col(c) for c in ORDER], F.col(value).alias("v"))
    return F.max(F.when(F.col(value).isNotNull(), line)).getField("v")


def brought_together(lines: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``lines`` with their order and ``columns``, those of equal ``keys`` in one partition.

    Most lines are the only one of their metric and day, so merging them before
    they are sent would sort them twice and leave nearly as many.
    """
    return lines.select(*keys, *columns, *ORDER).repartition(*keys)


def without_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """Different ``rows``, each once.

    Copies are few, so they are looked for among rows of equal ``keys`` only after
    these are brought together.  A task that reads report lines, which are small in
    their files, would otherwise hold nearly all of its lines in memory.
    """
    return rows.repartition(*keys).distinct()


def pivot_latest(long_df: DataFrame, keys: list[str], name_col: str, names: list[str],
                 value: str = "value") -> DataFrame:
    """One row per key; one column per name holding its latest-wins value."""
    winners = brought_together(long_df, keys, [name_col, value]).groupBy(*keys, name_col).agg(latest_value(value).alias("v"))
    return winners.groupBy(*keys).agg(*[F.max(F.when(F.col(name_col) == n, F.col("v"))).alias(n) for n in names])


def zone_day_rows(parsed: DataFrame) -> DataFrame:
    """Lines that belong in a zone panel: a zone and a readable day."""
    return parsed.filter(F.col("zone").isNotNull() & F.col("date").isNotNull())


def by_zone_day(parsed: DataFrame, value: str = "value") -> DataFrame:
    """Lines of a zone panel, ready to be merged by zone, day and metric."""
    return brought_together(zone_day_rows(parsed), ["zone", "date"], ["metric", value])


def sitrep_panel(parsed: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Zone-day panel with one DOUBLE column per metric; missing is NULL."""
    return pivot_latest(zone_day_rows(parsed), ["zone", "date"], "metric", metrics or SITREP_METRICS)


def response_panel(parsed: DataFrame, indicators: list[str] | None = None) -> DataFrame:
    """Zone-day response table with one text column per indicator."""
    return pivot_latest(zone_day_rows(parsed), ["zone", "date"], "indicator",
                        indicators or RESPONSE_INDICATORS)


def long_panel(parsed: DataFrame) -> DataFrame:
    """Long panel: one row per (zone, date, metric) with its winning value."""
    return (by_zone_day(parsed).groupBy("zone", "date", "metric")
            .agg(latest_value().alias("value")))


def national_rows(parsed: DataFrame) -> DataFrame:
    """Date-by-metric table of lines without a zone (national figures)."""
    rows = parsed.filter(F.col("zone").isNull() & F.col("date").isNotNull())
    return (rows.groupBy("date", "metric")
            .agg(latest_value().alias("value"),
                 F.count_distinct("path", "line_no").alias("n_lines")))


def undated_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine: distinct data lines whose report day cannot be read."""
    return (parsed.filter(F.col("date").isNull())
            .select("path", "line_no", "metric", "zone", "date_raw", "value", "received_at")
            .dropDuplicates(["path", "line_no"]))


def forward_fill(panel: DataFrame, columns: list[str], key: str = "zone", order: str = "date") -> DataFrame:
    """Carry the last non-null value of each column forward within a key."""
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return panel.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


__all__ = ["SITREP_METRICS", "RESPONSE_INDICATORS", "latest_value", "pivot_latest", "sitrep_panel",
           "response_panel", "long_panel", "national_rows", "undated_rows", "forward_fill",
           "zone_day_rows", "by_zone_day", "without_copies"]
