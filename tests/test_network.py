"""The mini-batch network: gradients by finite differences, and training on one and on several tasks."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from zonewatch.operators import network as N
from zonewatch.operators.models import probability_of_one


def test_gradients_are_slopes_of_the_loss():
    rng = np.random.default_rng(1)
    # Offsets apart from 0, where a rectified unit has no slope.
    weights = [w + rng.normal(0, 0.1, w.shape) for w in N.starting_weights([3, 5, 4, 1], rng)]
    x, y, w = rng.normal(size=(7, 3)), rng.integers(0, 2, 7), rng.uniform(0.5, 2, 7)
    drop = (rng.random((7, 5)) > 0.3) / 0.7

    def loss():
        p = N.forward(weights, x, drop)[1]
        return -(w * (y * np.log(p) + (1 - y) * np.log(1 - p))).mean()

    for layer, slopes in zip(weights, N.gradients(weights, x, y, w, drop)):
        for at in np.ndindex(layer.shape):
            kept = layer[at]
            layer[at] = kept + 1e-6
            above = loss()
            layer[at] = kept - 1e-6
            slope = (above - loss()) / 2e-6
            layer[at] = kept
            assert slopes[at] == pytest.approx(slope, abs=1e-6)


@pytest.fixture(scope="module")
def ring(spark):
    """Points inside a circle against those around it, with a missing feature and a missing label."""
    rnd = random.Random(2)
    points = [(rnd.uniform(-2, 2), rnd.uniform(-2, 2)) for _ in range(1500)]
    rows = [(a, b, int(math.hypot(a, b) < 1.2), 1.0) for a, b in points] + [(None, 0.0, 1, 1.0), (0.0, 0.0, None, 1.0)]
    return spark.createDataFrame(rows, "a double, b double, label int, weight double")


@pytest.mark.parametrize("rows_per_task", [10_000, 500])
def test_learns_a_curved_boundary(spark, ring, tmp_path, rows_per_task):
    fit = N.BatchNetwork(inputCols=["a", "b"], rate=0.01, dropout=0.1, rowsPerTask=rows_per_task).fit(ring)
    PipelineModel(stages=[fit]).write().save(str(tmp_path / "model"))
    scored = PipelineModel.load(str(tmp_path / "model")).transform(ring).withColumn("p", probability_of_one())
    right = scored.filter("label is not null").agg(F.avg(((F.col("p") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.93
    assert scored.filter("p between 0 and 1").count() == ring.count()
