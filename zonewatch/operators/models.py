"""Model stages and evaluation on Spark ML.

* :class:`PopulationScaler` standardises with the training mean and the
  *population* deviation (a zero deviation becomes 1); Spark's own
  ``StandardScaler`` uses the sample deviation.
* :class:`OneClassBoundary` is a Gaussian-kernel one-class boundary in the
  spirit of the one-class SVM (Schölkopf et al., 2001): random Fourier
  features, which depend on no rows, approximate the kernel (Rahimi and
  Recht, 2007), the primal objective is minimised by sub-gradient steps whose
  sums are added up across executors, and the offset is the exact order
  statistic that a share ``nu`` of training rows lies below.
* The forest is Spark ML's own; the network is in
  :mod:`zonewatch.operators.network`.  Both take class weights as a column.
* Metrics are aggregations: confusion counts, the step-rule average
  precision over range-partitioned running sums, log loss.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranking import running_totals
from .selection import order_statistics


# --------------------------------------------------------------------------- scaling

class _ScalerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    suffix = Param(Params._dummy(), "suffix", "suffix of the scaled columns", TypeConverters.toString)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator: mean and population deviation of each input column."""

    @keyword_only
    def __init__(self, inputCols=None, suffix="_scaled"):
        super().__init__()
        self._setDefault(suffix="_scaled")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getOrDefault(self.inputCols)
        row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        stds = [float(row[f"s{i}"] or 0.0) for i in range(len(cols))]
        stds = [s if s != 0 else 1.0 for s in stds]
        return PopulationScalerModel(inputCols=cols, suffix=self.getOrDefault(self.suffix),
                                     means=means, stds=stds)


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population deviations", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, suffix="_scaled", means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        suffix = self.getOrDefault(self.suffix)
        means, stds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        return df.withColumns({f"{c}{suffix}": (F.col(c).cast("double") - m) / s
                               for c, m, s in zip(cols, means, stds)})


# --------------------------------------------------------------------------- class weights

def class_weights(train: DataFrame, label: str) -> DataFrame:
    """One row per label value: n and the balanced weight total / (2 n)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, F.col("n").cast("bigint"), (total / (2.0 * F.col("n"))).alias("weight"))


def with_weights(df: DataFrame, weights: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Attach the class weight (two rows: a bounded broadcast)."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(out))), label, "left")


def probability_of_one(col: str = "probability"):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col)).getItem(1)


# --------------------------------------------------------------------------- one-class boundary

class _BoundaryParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    gamma = Param(Params._dummy(), "gamma", "Gaussian kernel width", TypeConverters.toFloat)
    waves = Param(Params._dummy(), "waves", "random Fourier features that stand for the kernel", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the random features", TypeConverters.toInt)


def fourier_features(x: np.ndarray, gamma: float, waves: int, seed: int) -> np.ndarray:
    """Features whose inner products approximate ``exp(-gamma * |x - y|^2)``."""
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(0, np.sqrt(2 * gamma), (x.shape[1], waves))
    return np.sqrt(2 / waves) * np.cos(x @ frequencies + rng.uniform(0, 2 * np.pi, waves))


class OneClassBoundary(Estimator, _BoundaryParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of a Gaussian-kernel one-class boundary (see module doc)."""

    nu = Param(Params._dummy(), "nu", "share of training rows outside", TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "sub-gradient steps", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, gamma=0.005, nu=0.05, waves=1024, maxIter=12, seed=42):
        super().__init__()
        self._setDefault(gamma=0.005, nu=0.05, waves=1024, maxIter=12, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "OneClassBoundaryModel":
        from ..session import ship_package

        ship_package(df.sparkSession)
        cols, nu = self.getOrDefault(self.inputCols), self.getOrDefault(self.nu)
        kernel = {p.name: self.getOrDefault(p) for p in (self.gamma, self.waves, self.seed)}
        waves = kernel["waves"]
        rows = df.select(*[F.col(c).cast("double") for c in cols]).na.drop().persist()

        def sums(w: np.ndarray, rho: float) -> tuple[np.ndarray, float, float]:
            """Features summed over the rows that score below ``rho``, their number, and that of all rows."""

            def task(batches):
                import pandas as pd

                total = np.zeros(waves + 2)
                for batch in batches:
                    phi = fourier_features(batch.to_numpy(dtype=float), **kernel)
                    below = phi @ w < rho
                    total += [*phi[below].sum(axis=0), below.sum(), len(batch)]
                yield pd.DataFrame({"i": np.arange(waves + 2), "s": total})

            # Tasks' sums are added up by executors; the driver gets one number for each feature.
            total = np.zeros(waves + 2)
            for i, s in rows.mapInPandas(task, "i int, s double").groupBy("i").agg(F.sum("s")).collect():
                total[i] = s
            return total[:waves], total[waves], max(total[waves + 1], 1.0)

        phi, _, n = sums(np.zeros(waves), 1.0)  # every row scores below 1 without weights
        w = phi / n
        rho = float(w @ w)  # the mean score, to start from
        for t in range(1, self.getOrDefault(self.maxIter) + 1):
            phi, below, n = sums(w, rho)
            step = 1.0 / (t + 1.0)
            w = w - step * (w - phi / (nu * n))
            rho = rho - step * (-1.0 + below / (nu * n))
        rho = self._offset(rows, cols, kernel, w, nu)
        rows.unpersist()
        return OneClassBoundaryModel(inputCols=cols, weights=w.tolist(), offset=rho, **kernel)

    @staticmethod
    def _offset(rows: DataFrame, cols: list[str], kernel: dict, w: np.ndarray, nu: float) -> float:
        """The training score that a share ``nu`` of the rows lies below."""
        model = OneClassBoundaryModel(inputCols=cols, weights=w.tolist(), offset=0.0, **kernel)
        scores = model.transform(rows).select(F.lit("").alias("g"), F.col("anomaly_score").alias("v")).persist()
        n, least, greatest = scores.agg(F.count("v"), F.min("v"), F.max("v")).first()
        found = order_statistics(scores, {"": (least, greatest)}, {"": {int(nu * n)}}) if n else {}
        scores.unpersist()
        return next(iter(found.values()), 0.0)


class OneClassBoundaryModel(Model, _BoundaryParams, DefaultParamsReadable, DefaultParamsWritable):
    weights = Param(Params._dummy(), "weights", "boundary weights", TypeConverters.toListFloat)
    offset = Param(Params._dummy(), "offset", "boundary offset", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, gamma=0.005, waves=1024, seed=42, weights=None, offset=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        from ..session import ship_package

        ship_package(df.sparkSession)
        kernel = {p.name: self.getOrDefault(p) for p in (self.gamma, self.waves, self.seed)}
        w, rho = np.array(self.getOrDefault(self.weights)), self.getOrDefault(self.offset)

        @F.pandas_udf(T.DoubleType())
        def score(*series):
            import pandas as pd

            return pd.Series(fourier_features(np.column_stack(series).astype(float), **kernel) @ w - rho)

        out = df.withColumn("anomaly_score", score(*[F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)]))
        return out.withColumn("prediction", F.when(F.col("anomaly_score") < 0, -1).otherwise(1).cast("int"))


# --------------------------------------------------------------------------- metrics

def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and
    weighted averages (a zero denominator gives 0)."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
               F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))

    def div(a, b):
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1 = div(2 * p1 * r1, p1 + r1)
    f0 = div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    def _row(label_, prec, rec, f1_, sup):
        return F.struct(F.lit(label_).alias("label"), prec.alias("precision"), rec.alias("recall"),
                        f1_.alias("f1"), sup.alias("support"))

    rows = F.array(
        _row("0", p0, r0, f0, s0),
        _row("1", p1, r1, f1, s1),
        _row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), div(tp + tn, n), n),
        _row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        _row("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n), div(f0 * s0 + f1 * s1, n), n),
    )
    return c.select(F.explode(rows).alias("r")).select(
        F.col("r.label").alias("label"), F.col("r.precision").alias("precision"), F.col("r.recall").alias("recall"),
        F.col("r.f1").alias("f1"), F.col("r.support").cast("bigint").alias("support"))


def class_evaluation(df: DataFrame, label: str, prediction: str, score: str) -> DataFrame:
    """A row for each label, 0 and 1, with its counts, precision, recall and F1.

    Accuracy (NULL without rows) and average precision are repeated on both.
    """
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(F.array(*[
        F.struct(F.lit(k).alias("label"), F.count_if(y == k).alias("support"), F.count_if(p == k).alias("n_predicted"),
                 F.count_if((y == k) & (p == k)).alias("n_correct")) for k in (0, 1)]).alias("classes"),
        F.avg((y == p).cast("int")).alias("accuracy"))

    def share(part, whole):
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    correct = F.col("n_correct")
    return (counts.crossJoin(average_precision(df, label, score).select("average_precision"))  # one row each
            .select(F.inline("classes"), "accuracy", "average_precision")
            .select("label", "support", "n_predicted", "n_correct", share(correct, F.col("n_predicted")).alias("precision"),
                    share(correct, F.col("support")).alias("recall"),
                    share(2 * correct, F.col("support") + F.col("n_predicted")).alias("f1"),
                    "accuracy", "average_precision"))


def average_precision(df: DataFrame, label: str, score: str) -> DataFrame:
    """Step-rule average precision over distinct scores, with row counts.

    Scores are grouped (map-side), then running totals in descending score
    order come from range partitions, never a single-task window.
    """
    grouped = (df.groupBy(score).agg(F.count(F.lit(1)).alias("_cnt"),
                                     F.sum(F.col(label).cast("long")).alias("_pos")))
    cum = running_totals(grouped, [], [F.col(score).desc()], ["_cnt", "_pos"])
    total = df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col(label).cast("long")).alias("n_positive"))
    terms = cum.agg(F.sum(F.col("_pos") * (F.col("_pos_cum") / F.col("_cnt_cum"))).alias("_ap"))
    return total.crossJoin(terms).select(
        F.when(F.col("n_positive") > 0, F.col("_ap") / F.col("n_positive")).alias("average_precision"),
        F.col("n_rows").cast("bigint"), F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"))


def probability_metrics(df: DataFrame, label: str, prob: str) -> DataFrame:
    """Log loss (probabilities clipped to [1e-7, 1 - 1e-7]), precision and
    recall at p > 0.5, and the area under the precision-recall curve."""
    y = F.col(label).cast("double")
    q = F.least(F.greatest(F.col(prob), F.lit(1e-7)), F.lit(1 - 1e-7))
    base = df.agg(
        F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("log_loss"),
        F.count_if((F.col(prob) > 0.5) & (y == 1)).alias("tp"), F.count_if((F.col(prob) > 0.5) & (y == 0)).alias("fp"),
        F.count_if((F.col(prob) <= 0.5) & (y == 1)).alias("fn"))
    ap = average_precision(df, label, prob).select(F.col("average_precision").alias("auc_pr"))
    tp, fp, fn = (F.col(x).cast("double") for x in ("tp", "fp", "fn"))
    return base.crossJoin(ap).select(
        "log_loss", F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0).alias("recall"), "auc_pr")
