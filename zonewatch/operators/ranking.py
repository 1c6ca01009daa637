"""Exact running totals over a global order without a single-task window.

A window ordered over a whole table runs in one task.  Here the rows are
range-partitioned on the order, each range is summed locally, and the
per-range totals — one row per partition and group, a size bounded by the
partition count — give each range its starting offset.

Range bounds come from sampling, so the partitioned rows are materialised
once with ``checkpoint`` (in the shared ``spark.checkpoint.dir``) before the
local sums and the totals are taken from them; both then see the same
partition of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _materialised(df: DataFrame) -> DataFrame:
    from ..session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def running_totals(df: DataFrame, group: list[str], order: list[str | Column], values: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Adds ``<v>_cum``: the inclusive running sum of each value column within
    ``group`` along ``order`` (rows with equal order values are numbered in an
    arbitrary but consistent order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _materialised(df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()))
    w = (Window.partitionBy("_pid", *group).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({f"_loc_{v}": F.sum(v).over(w) for v in values})
    totals = ranged.groupBy("_pid", *group).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, *[
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    out = local.join(F.broadcast(offsets), ["_pid", *group])
    out = out.withColumns({f"{v}_cum": F.col(f"_loc_{v}") + F.col(f"_off_{v}") for v in values})
    return out.drop("_pid", *[f"_loc_{v}" for v in values], *[f"_off_{v}" for v in values])


def running_max_before(df: DataFrame, order: list[str | Column], value: str, out: str,
                       partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the maximum of ``value`` over all rows strictly before
    each row in ``order`` (NULL when none), using range partitions and
    per-partition maxima instead of one global window."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _materialised(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_loc", F.max(value).over(w))
    totals = ranged.groupBy("_pid").agg(F.max(value).alias("_tot"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window over partition totals is bounded.
    offsets = totals.select("_pid", F.max("_tot").over(before).alias("_off"))
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(out, F.greatest("_loc", "_off")).drop("_pid", "_loc", "_off")
