"""A small neural classifier trained in small batches on all executors.

One barrier stage trains the network: every task holds its share of the rows as
plain numbers and goes through it in shuffled batches.  After each pass the tasks
average their weights (local gradient descent; Stich, 2019), so they exchange a
few kilobytes per pass, however many rows there are.  With few rows one task does
all the work, which is ordinary mini-batch training.  If an executor is lost,
Spark runs the whole stage again, with the same random numbers.

A barrier stage needs all its tasks to run at once, so there are never more of
them than ``spark.default.parallelism``.  It does not run with dynamic allocation.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def starting_weights(widths: list[int], rng: np.random.Generator) -> list[np.ndarray]:
    """Weights and offsets of each layer, in turn (Glorot and Bengio, 2010)."""
    found = []
    for before, after in zip(widths, widths[1:]):
        limit = np.sqrt(6 / (before + after))
        found += [rng.uniform(-limit, limit, (before, after)), np.zeros(after)]
    return found


def forward(weights: list[np.ndarray], x: np.ndarray, drop: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Inputs of each layer, and each row's probability; ``drop`` scales the first hidden layer."""
    inputs = [x]
    for i in range(0, len(weights) - 2, 2):
        hidden = np.maximum(inputs[-1] @ weights[i] + weights[i + 1], 0)
        inputs.append(hidden * drop if i == 0 and drop is not None else hidden)
    score = (inputs[-1] @ weights[-2] + weights[-1])[:, 0]
    return inputs, 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def gradients(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, row_weights: np.ndarray,
              drop: np.ndarray | None = None) -> list[np.ndarray]:
    """Gradients of the weighted mean log loss of a batch."""
    inputs, p = forward(weights, x, drop)
    back = ((p - y) * row_weights / len(y))[:, None]
    found: list[np.ndarray] = []
    for i in range(len(weights) - 2, -1, -2):
        layer = inputs[i // 2]
        found = [layer.T @ back, back.sum(0), *found]
        back = (back @ weights[i].T) * (layer > 0)
        if i == 2 and drop is not None:
            back = back * drop
    return found


class Adam:
    """Steps that adapt to each weight's past gradients (Kingma and Ba, 2015)."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.rate, self.steps = rate, 0
        self.mean, self.square = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def step(self, weights: list[np.ndarray], found: list[np.ndarray]) -> list[np.ndarray]:
        self.steps += 1
        self.mean = [0.9 * m + 0.1 * g for m, g in zip(self.mean, found)]
        self.square = [0.999 * s + 0.001 * g * g for s, g in zip(self.square, found)]
        a, b = 1 - 0.9 ** self.steps, 1 - 0.999 ** self.steps
        return [w - self.rate * (m / a) / (np.sqrt(s / b) + 1e-7) for w, m, s in zip(weights, self.mean, self.square)]


def packed(weights: list[np.ndarray]) -> str:
    return json.dumps([w.tolist() for w in weights])


def unpacked(text: str) -> list[np.ndarray]:
    return [np.array(w) for w in json.loads(text)]


class _NetworkParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)


class BatchNetwork(Estimator, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Two-class network with rectified hidden layers, dropout after the first, and row weights.

    Missing features count as 0, the mean of a scaled column.  Rows without a label
    are left out.
    """

    labelCol = Param(Params._dummy(), "labelCol", "label, 0 or 1", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "row weight", TypeConverters.toString)
    hidden = Param(Params._dummy(), "hidden", "widths of the hidden layers", TypeConverters.toListInt)
    passes = Param(Params._dummy(), "passes", "passes over the rows", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "rows in a batch", TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "step size", TypeConverters.toFloat)
    dropout = Param(Params._dummy(), "dropout", "share of the first hidden layer left out of a step", TypeConverters.toFloat)
    rowsPerTask = Param(Params._dummy(), "rowsPerTask", "rows that justify one more task", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of all random numbers", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, labelCol="label", weightCol="weight", hidden=None, passes=30, batchSize=32,
                 rate=0.001, dropout=0.3, rowsPerTask=20_000, seed=42):
        super().__init__()
        self._setDefault(labelCol="label", weightCol="weight", hidden=[16, 8], passes=30, batchSize=32, rate=0.001,
                         dropout=0.3, rowsPerTask=20_000, seed=42)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "BatchNetworkModel":
        from ..session import ship_package

        spark = df.sparkSession
        ship_package(spark)
        p = {param.name: self.getOrDefault(param) for param in self.params}
        cols = p["inputCols"]
        rows = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x{i}") for i, c in enumerate(cols)],
                         F.col(p["labelCol"]).cast("double").alias("y"), F.col(p["weightCol"]).cast("double").alias("w"))
        rows = rows.filter("y is not null").persist()
        tasks = max(1, min(spark.sparkContext.defaultParallelism, rows.count() // p["rowsPerTask"]))

        def train(batches):
            import pandas as pd
            from pyspark import BarrierTaskContext

            task = BarrierTaskContext.get()
            held = [b.to_numpy(dtype=float) for b in batches if len(b)]
            # Sorted, so that the order in which rows arrive does not matter.
            data = np.concatenate(held) if held else np.zeros((0, len(cols) + 2))
            data = data[np.lexsort(data.T)]
            weights = starting_weights([len(cols), *p["hidden"], 1], np.random.default_rng(p["seed"]))
            rng, adam = np.random.default_rng([p["seed"], task.partitionId()]), Adam(weights, p["rate"])
            for _ in range(p["passes"]):
                order = rng.permutation(len(data))
                for start in range(0, len(data), p["batchSize"]):
                    batch = data[order[start:start + p["batchSize"]]]
                    kept = rng.random((len(batch), p["hidden"][0])) >= p["dropout"]
                    found = gradients(weights, batch[:, :-2], batch[:, -2], batch[:, -1], kept / (1 - p["dropout"]))
                    weights = adam.step(weights, found)
                if task.getTaskInfos()[1:]:
                    shares = [json.loads(m) for m in task.allGather(json.dumps([len(data), packed(weights)]))]
                    total = max(sum(n for n, _ in shares), 1)
                    weights = [sum(parts) for parts in zip(*[[w * (n / total) for w in unpacked(t)] for n, t in shares])]
            if task.partitionId() == 0:
                yield pd.DataFrame({"weights": [packed(weights)]})

        trained = rows.repartition(tasks).mapInPandas(train, "weights string", barrier=True)
        weights = trained.collect()[0][0]
        rows.unpersist()
        return BatchNetworkModel(inputCols=cols, weights=weights)


class BatchNetworkModel(Model, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, a vector with the probabilities of 0 and 1."""

    weights = Param(Params._dummy(), "weights", "weights of all layers (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, weights=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        from ..session import ship_package

        ship_package(df.sparkSession)
        text = self.getOrDefault(self.weights)

        @F.pandas_udf("double")
        def one(*columns):
            import pandas as pd

            return pd.Series(forward(unpacked(text), np.column_stack(columns).astype(float))[1])

        inputs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.getOrDefault(self.inputCols)]
        found = df.withColumn("_one", one(*inputs))
        return found.withColumn("probability", array_to_vector(F.array(1 - F.col("_one"), F.col("_one")))).drop("_one")
