"""The perceptron learns from wide sparse rows, and its gradient is right."""

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from weaklabel.operators.perceptron import fit_perceptron, loss_and_gradient


def _rows(spark, n, width):
    """Rows whose label is 1 if the word 'a' occurs but not 'b'; some rows have no word."""
    a, b = F.col("id") % 2 == 0, F.floor(F.col("id") / 2) % 2 == 0
    words = F.filter(F.array(F.when(a, "a"), F.when(b, "b")), lambda w: w.isNotNull())
    rows = spark.range(n).select("id", (a & ~b).cast("double").alias("label"), words.alias("words"))
    return HashingTF(inputCol="words", outputCol="features", numFeatures=width).transform(rows)


def test_wide_rows_stay_sparse(spark):
    # As dense vectors these rows would take 20 GB.
    width = 1 << 16
    rows = _rows(spark, 40_000, width)
    scored = fit_perceptron(rows.select("label", "features"), width, hidden=4, max_iter=60).transform(rows)
    assert scored.where("label = prediction").count() == 40_000


def test_gradient_is_the_slope_of_the_loss(spark):
    rows, rng = _rows(spark, 50, 8), np.random.default_rng(0)
    weights, way = rng.normal(size=8 * 3 + 3 + 3 * 2 + 2), rng.normal(size=35)
    slope = loss_and_gradient(rows, weights, 8, 3, 2)[1] @ way
    up, down = (loss_and_gradient(rows, weights + s * 1e-5 * way, 8, 3, 2)[0] for s in (1, -1))
    assert abs((up - down) / 2e-5 - slope) < 1e-6
