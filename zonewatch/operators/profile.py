"""Data-quality profiles and distribution summaries of a table.

Most profiles are single aggregations (or one aggregation and an ``explode``)
over the table, so they run as one scan with map-side partial aggregates.
Pairwise statistics merge matrices of co-moments, and quartiles are selected by
counting, in a few passes over the columns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .moments import pair_moments
from .selection import order_statistics


def missingness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count and share (percent, 1 decimal) per column, worst first."""
    columns = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = agg.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])).alias("_s"))
    out = rows.select("_s.column_name", F.col("_s.null_count").cast("bigint").alias("null_count"),
                      F.when(F.col("_n") > 0, F.round(F.col("_s.null_count") * 100.0 / F.col("_n"), 1))
                      .otherwise(F.lit(0.0)).alias("null_pct"))
    # One row per column: the window is bounded by the schema width.
    rank = F.row_number().over(Window.orderBy(F.col("null_count").desc(), F.col("column_name")))
    return out.withColumn("rank", rank.cast("int"))


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns on pairwise-complete rows.

    n is the count of rows where both are present; r is NULL when n < 2 or a
    side is constant over those rows.  NaN counts as missing.
    """
    found = pair_moments(df, columns)
    # Both orders of a pair, side by side: as many rows as pairs of columns.
    back = found.select(F.col("i").alias("j"), F.col("j").alias("i"), F.col("squares").alias("other_squares"),
                        (F.col("least") < F.col("greatest")).alias("other_varies"))
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "k int, name string")
    pairs = (names.select(F.col("k").alias("i"), F.col("name").alias("col_a"))
             .crossJoin(names.select(F.col("k").alias("j"), F.col("name").alias("col_b"))))
    varies = (F.col("n") >= 2) & (F.col("least") < F.col("greatest")) & F.col("other_varies")
    r = F.try_divide(F.col("products"), F.sqrt("squares") * F.sqrt("other_squares"))
    r = F.when(varies, F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))))
    # An empty table has its pairs too.
    return (pairs.join(found, ["i", "j"], "left").join(back, ["i", "j"], "left")
            .select("col_a", "col_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), r.alias("r")))


def collinear(corr: DataFrame, columns: list[str], threshold: float = 0.9) -> DataFrame:
    """Upper-triangle pairs with |r| above ``threshold``, strongest first."""
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    pos_a, pos_b = order[F.col("col_a")], order[F.col("col_b")]
    kept = (corr.filter(pos_a < pos_b).filter(F.col("r").isNotNull() & (F.abs("r") > threshold))
            .withColumn("_pa", pos_a).withColumn("_pb", pos_b))
    # Pairs are bounded by the square of the schema width.
    rank = F.row_number().over(Window.orderBy(F.abs("r").desc(), "_pa", "_pb"))
    return kept.select("col_a", "col_b", F.round("r", 3).alias("r_rounded"), rank.cast("int").alias("rank"))


def summary_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles and max of
    each column over its non-null values.

    Quartiles are exact: the two order statistics around each position are found
    by counting (:mod:`zonewatch.operators.selection`), without a sort.
    """
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns]).persist()
    vals = long_values(values, columns)
    basic = vals.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    found = {r["column_name"]: r for r in basic.collect()}  # a row per column
    quarters = {c: [(r["count"] - 1) * q for q in (1, 2, 3)] for c, r in found.items()}
    at = order_statistics(vals.withColumnRenamed("column_name", "g"), {c: (r["min"], r["max"]) for c, r in found.items()},
                          {c: {k for q in qs for k in (q // 4, -(-q // 4))} for c, qs in quarters.items()})
    values.unpersist()

    def quartile(c: str, q: int) -> float:
        low, high = at[c, q // 4], at[c, -(-q // 4)]
        return low + (q % 4) / 4 * (high - low)

    rows = [(c, r["count"], r["mean"], r["std"], r["min"], *(quartile(c, q) for q in quarters[c]), r["max"])
            if (r := found.get(c)) else (c, 0, *[None] * 7) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, count bigint, mean double, std double, "
                                                 "min double, q25 double, q50 double, q75 double, max double")


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, v) for every non-null value of the columns."""
    return (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("_s"))
        .select("_s.*").filter(F.col("v").isNotNull()))


def histogram(df: DataFrame, columns: list[str], bins: int = 15) -> DataFrame:
    """Equal-width histograms; empty bins included with count 0."""
    vals = long_values(df, columns)
    rng = vals.groupBy("column_name").agg(F.min("v").alias("m"), F.max("v").alias("x"))
    width = (F.col("x") - F.col("m")) / bins
    b = F.when(width > 0, F.least(F.floor((F.col("v") - F.col("m")) / width), F.lit(bins - 1))).otherwise(0)
    counts = (vals.join(F.broadcast(rng), "column_name").groupBy("column_name", b.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("column_name", "m", "x", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("x") - F.col("m")) / bins
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"),
                    (F.col("m") + F.col("bin") * w).alias("lower"),
                    (F.col("m") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def density(df: DataFrame, columns: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` between min and
    max, with Scott's bandwidth ``s * n^(-1/5)``.

    Equal values are counted first; each different value is then joined to its
    column's grid (bounded by ``points``) and the kernel terms, times their
    count, are summed per grid point with map-side partial sums.
    """
    vals = long_values(df, columns)
    stats = (vals.groupBy("column_name")
             .agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"),
                  F.max("v").alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2))))
    grid = stats.select("column_name", "n", "h", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    grid = grid.withColumn("x", F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kern = F.exp(-z * z / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    # The grid holds at most ``points`` rows per column: a bounded broadcast.
    counted = vals.groupBy("column_name", "v").agg(F.count("*").alias("_times"))
    return (counted.join(F.broadcast(grid), "column_name").groupBy("column_name", "k", "x", "n")
            .agg(F.sum(kern * F.col("_times")).alias("_sum"))
            .select("column_name", F.col("k").cast("int"), "x", (F.col("_sum") / F.col("n")).alias("density")))


def mean_trend(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and day: n, mean and a normal 95% band (NULL when n < 2)."""
    vals = (df.select("date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("_s"))
        .select("date", "_s.*").filter(F.col("v").isNotNull()))
    g = vals.groupBy("column_name", "date").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("s"))
    half = F.lit(1.96) * F.col("s") / F.sqrt(F.col("n"))
    return g.select("column_name", "date", F.col("n").cast("bigint"), "mean",
                    F.when(F.col("n") >= 2, F.col("mean") - half).alias("lower"),
                    F.when(F.col("n") >= 2, F.col("mean") + half).alias("upper"))


def table_summary(panel: DataFrame, metrics: list[str], target: str = "new_suspected_cases") -> DataFrame:
    """One row: rows, distinct zones, day range, rows with the target and
    zones with any non-null metric."""
    any_metric = F.greatest(*[F.col(m).isNotNull() for m in metrics]) if len(metrics) > 1 else F.col(metrics[0]).isNotNull()
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("zone").alias("n_zones"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.count_if(F.col(target).isNotNull()).alias("target_rows"),
        F.count_distinct(F.when(any_metric, F.col("zone"))).alias("zones_with_data"),
    ).select(*[F.col(c).cast("bigint") if c not in ("min_date", "max_date") else F.col(c)
               for c in ("n_rows", "n_zones", "min_date", "max_date", "target_rows", "zones_with_data")])
