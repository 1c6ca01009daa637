"""Per-zone time-series operators on the zone-day panel.

Every window is partitioned by zone and ordered by day, so one window group
holds one zone's reporting days: its size is bounded by the calendar span,
not by the data volume, and a zone with many more lines than the others
(an epicentre) still produces a single short series after the pivot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUSPECTED = "cumulative_suspected_cases"
CONFIRMED = "cumulative_confirmed_cases"


def _w(key: str = "zone", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def daily_densify(panel: DataFrame, value: str = SUSPECTED, key: str = "zone", end: dt.date | None = None) -> DataFrame:
    """Every calendar day from a zone's first to last non-null report, with the
    value of the latest report on or before it; ``reported`` marks report days.
    With ``end``, days after it are left out."""
    rows = panel.filter(F.col(value).isNotNull()).select(key, "date", value)
    nxt = F.lead("date").over(_w(key))
    rows = rows.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col("date")))
    if end is not None:
        rows = rows.filter(F.col("date") <= F.lit(end)).withColumn("_until", F.least("_until", F.lit(end)))
    dense = rows.select(key, F.col("date").alias("_reported_on"), value,
                        F.explode(F.sequence("date", "_until")).alias("date"))
    return dense.select(key, "date", value, (F.col("date") == F.col("_reported_on")).alias("reported"))


def cumulative_to_daily(rows: DataFrame, value: str = SUSPECTED, out: str = "new_suspected",
                        key: str = "zone") -> DataFrame:
    """New counts from a cumulative series: difference with the previous row,
    clipped at 0; 0 on the first row.  Rows are taken as given (no filling)."""
    prev = F.lag(value).over(_w(key))
    return rows.withColumn(out, F.greatest(F.coalesce(F.col(value) - prev, F.lit(0.0)), F.lit(0.0)))


def growth_ratio(panel: DataFrame, tau: int = 4, value: str = SUSPECTED, key: str = "zone",
                 end: dt.date | None = None) -> DataFrame:
    """Rt proxy: new cases over the last ``tau`` days divided by the same sum
    ``tau`` days earlier, on the daily-densified series of zones with at
    least ``2 * tau`` distinct report days.  NULL for the first ``tau`` days
    and for a zero denominator.  With ``end``, days after it are left out."""
    rows = panel.filter(F.col(value).isNotNull()).select(key, "date", value)
    counts = Window.partitionBy(key)
    eligible = (rows.withColumn("_n", F.count(F.lit(1)).over(counts))
                .filter(F.col("_n") >= 2 * tau).drop("_n"))
    dense = daily_densify(eligible, value, key, end).drop("reported")
    w = _w(key)
    daily = cumulative_to_daily(dense, value, "_new", key)
    summed = daily.withColumn("_s", F.sum("_new").over(w.rowsBetween(-(tau - 1), 0)))
    earlier = F.lag("_s", tau).over(w)
    ratio = F.when(earlier > 0, F.col("_s") / earlier)
    return summed.select(key, "date", ratio.alias("rt_proxy"))


def first_case_date(panel: DataFrame, value: str = CONFIRMED, key: str = "zone") -> DataFrame:
    """Earliest day with a positive value, per zone that has one."""
    return (panel.filter(F.col(value) > 0).groupBy(key)
            .agg(F.min("date").alias("first_case_date")))


def latest_value(panel: DataFrame, value: str = CONFIRMED, key: str = "zone") -> DataFrame:
    """(zone, date, value) of each zone's latest non-null report."""
    return (panel.filter(F.col(value).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct("date", F.col(value).alias("value")), "date").alias("_l"))
            .select(key, "_l.date", "_l.value"))


def top_k(df: DataFrame, value: str, k: int, key: str = "zone") -> DataFrame:
    """The ``k`` rows with the largest ``value`` (ties by key), ranked from 1."""
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
    return top.withColumn("rank", rank.cast("int"))


def days_since_first_case(series: DataFrame, value: str, key: str = "zone") -> DataFrame:
    """Days since the zone's first day with a value above 0 (0 before it and
    for zones without one), as a whole-partition window."""
    first = F.min(F.when(F.col(value) > 0, F.col("date"))).over(Window.partitionBy(key))
    days = F.greatest(F.coalesce(F.datediff("date", first), F.lit(0)), F.lit(0))
    return series.withColumn("days_since_first_case", days.cast("int"))


def forward_label(series: DataFrame, value: str, horizon: int = 7, key: str = "zone",
                  out: str = "target_outbreak_next_7d") -> DataFrame:
    """Forward outbreak label on row positions.

    ``new`` is the clipped first difference (0 on the first row).  For
    0-based row ``i`` the label is 1 when the new counts of the existing rows
    ``max(i + 1, horizon)`` .. ``i + horizon`` sum above 0.  Rows for which
    none of those rows exist are dropped, so the last row always goes and
    zones with ``horizon`` rows or fewer vanish.
    """
    w = _w(key)
    daily = cumulative_to_daily(series, value, "_new", key)
    daily = (daily.withColumn("_i", F.row_number().over(w) - 1)
             .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key))))
    masked = F.when(F.col("_i") >= horizon, F.col("_new"))
    s = F.sum(masked).over(w.rowsBetween(1, horizon))
    labelled = daily.withColumn(out, F.when(F.coalesce(s, F.lit(0.0)) > 0, 1).otherwise(0).cast("int"))
    keep = F.greatest(F.col("_i") + 1, F.lit(horizon)) <= F.col("_n") - 1
    return labelled.filter(keep).drop("_new", "_i", "_n")
