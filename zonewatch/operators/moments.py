"""Pairwise correlation from matrices of co-moments that can be merged.

Every Arrow batch gives one matrix of counts, means and centred sums per pair of
columns, over the rows where both are present.  Matrices merge without loss of
precision (Chan, Golub and LeVeque, 1983), within a task in numpy and between
tasks in Spark, so no row is copied for its pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: For columns i and j over the rows with both: rows, mean of i, centred squares
#: of i, centred products, least and greatest value of i.
MOMENTS = ["n", "mean", "squares", "products", "least", "greatest"]


def of_batch(x: np.ndarray) -> dict[str, np.ndarray]:
    """Moments of rows ``x``; a missing number is NaN."""
    there = ~np.isnan(x)
    mask = there.astype(float)
    centre = np.where(there.any(0), np.where(there, x, 0).sum(0) / np.maximum(mask.sum(0), 1), 0)
    z = np.where(there, x - centre, 0)
    n = mask.T @ mask
    sums, many = z.T @ mask, np.maximum(n, 1)
    width = x.shape[1]
    least, greatest = np.full((width, width), np.inf), np.full((width, width), -np.inf)
    for j in range(width):
        both = there[:, j, None] & there
        least[:, j] = np.where(both, x, np.inf).min(0, initial=np.inf)
        greatest[:, j] = np.where(both, x, -np.inf).max(0, initial=-np.inf)
    return {"n": n, "mean": centre[:, None] + sums / many, "squares": (z * z).T @ mask - sums ** 2 / many,
            "products": z.T @ z - sums * sums.T / many, "least": least, "greatest": greatest}


def merged(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Moments of the rows of ``a`` and ``b`` together."""
    n = a["n"] + b["n"]
    many = np.maximum(n, 1)
    apart = np.where((a["n"] > 0) & (b["n"] > 0), b["mean"] - a["mean"], 0)
    weight = a["n"] * b["n"] / many
    return {"n": n, "mean": (a["n"] * a["mean"] + b["n"] * b["mean"]) / many,
            "squares": a["squares"] + b["squares"] + weight * apart ** 2,
            "products": a["products"] + b["products"] + weight * apart * apart.T,
            "least": np.minimum(a["least"], b["least"]), "greatest": np.maximum(a["greatest"], b["greatest"])}


def pair_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ordered pair (``i``, ``j``) of column numbers with common rows, and their :data:`MOMENTS`.

    ``other_mean`` is the mean of column j over the same rows.
    """
    from ..session import ship_package

    ship_package(df.sparkSession)

    def task(batches):
        import pandas as pd

        total = None
        for batch in batches:
            if len(batch):
                found = of_batch(batch.to_numpy(dtype=float))
                total = found if total is None else merged(total, found)
        if total is not None:
            i, j = np.nonzero(total["n"])
            yield pd.DataFrame({"i": i, "j": j, **{m: total[m][i, j] for m in MOMENTS}, "other_mean": total["mean"][j, i]})

    numbers = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{k}") for k, c in enumerate(columns)])
    parts = numbers.mapInPandas(task, "i int, j int, " + ", ".join(f"{m} double" for m in MOMENTS) + ", other_mean double")
    # A pair has one row per task, so the window stays small.
    pair = Window.partitionBy("i", "j")
    total = F.sum("n").over(pair)
    parts = parts.withColumns({"_mean": F.sum(F.col("n") * F.col("mean")).over(pair) / total,
                               "_other": F.sum(F.col("n") * F.col("other_mean")).over(pair) / total})
    off, other_off = F.col("mean") - F.col("_mean"), F.col("other_mean") - F.col("_other")
    return parts.groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.first("_mean").alias("mean"), F.first("_other").alias("other_mean"),
        F.sum(F.col("squares") + F.col("n") * off * off).alias("squares"),
        F.sum(F.col("products") + F.col("n") * off * other_off).alias("products"),
        F.min("least").alias("least"), F.max("greatest").alias("greatest"))
