"""K-means over many points, started where runs on a part of them came to rest.

A k-means run reads its points once a step and takes many small steps towards the end.  So several runs
first look for means on a part of the points.  Then all points decide which of these means are the tightest,
and move them until they rest.  Tasks sum up their points with NumPy and send one small row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weaklabel.session import checkpointed

# Points on which the first means are looked for, about.
START_POINTS = 1 << 18
# Means that move less than this are at rest; steps at most.
TOL, STEPS = 1e-4, 200


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def unit_vectors(counts: pa.Array) -> pa.Array:
    """Arrays of one length, none of them all zero, scaled to Euclidean length one."""
    x = _matrix(counts).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.astype(np.float32).ravel())


def _apart(x: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Squared distances of points to means, less the points' own squared lengths."""
    return (means**2).sum(axis=1).astype(np.float32) - 2 * (x @ means.T.astype(np.float32))


def _moved(points: DataFrame, starts: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
    """For each set of means, the summed squared distance of all points to the nearest, and the means of the
    points nearest to each.  A mean without points stays."""
    shared = points.sparkSession.sparkContext.broadcast(starts)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, costs = [np.zeros((len(m), m.shape[1] + 1)) for m in shared.value], np.zeros(len(shared.value))
        for x in (_matrix(b.column("features")) for b in batches if b.num_rows):
            held = np.hstack([x, np.ones((len(x), 1), np.float32)])
            for i, means in enumerate(shared.value):
                apart = _apart(x, means)
                nearest = apart.argmin(axis=1)
                totals[i] += (nearest == np.arange(len(means))[:, None]).astype(np.float32) @ held
                costs[i] += apart.min(axis=1).sum(dtype=float) + (x**2).sum(dtype=float)
        yield pa.RecordBatch.from_pydict({"run": range(len(totals)), "total": [t.tobytes() for t in totals], "cost": costs})

    totals, costs = [np.zeros((len(m), m.shape[1] + 1)) for m in starts], np.zeros(len(starts))
    for part in points.select("features").mapInArrow(sums, "run bigint, total binary, cost double").collect():
        totals[part.run] += np.frombuffer(part.total).reshape(totals[part.run].shape)
        costs[part.run] += part.cost
    shared.destroy()
    return [(cost, np.where(t[:, -1:] > 0, t[:, :-1] / np.maximum(t[:, -1:], 1), m)) for cost, t, m in zip(costs, totals, starts)]


def clusters(points: DataFrame, k: int, restarts: int = 4, seed: int = 1, start_points: int = START_POINTS) -> DataFrame:
    """``points`` (with ``features``, arrays of floats) and their ``cluster``, 0 to k - 1: the tightest of several
    k-means runs, until the means rest.  ``points`` are read once a step, so they should be stored."""
    n = points.count()
    part = points if n <= start_points else points.sample(start_points / n, seed=seed)
    vectors = checkpointed(part.select(array_to_vector(F.col("features").cast("array<double>")).alias("features")))
    runs = [KMeans(k=k, seed=seed + i, maxIter=STEPS, tol=TOL, featuresCol="features").fit(vectors) for i in range(restarts if n else 0)]
    if not runs:
        return points.withColumn("cluster", F.lit(None).cast("int"))
    starts = [np.array(model.clusterCenters()) for model in runs]
    _, means, start = min(((*run, m) for run, m in zip(_moved(points, starts), starts)), key=lambda run: run[0])
    for _ in range(STEPS):
        if np.linalg.norm(means - start, axis=1).max() <= TOL:
            break
        start, (_, means) = means, _moved(points, [means])[0]

    @F.arrow_udf(T.IntegerType())
    def nearest(features: pa.Array) -> pa.Array:
        return pa.array(_apart(_matrix(features), means).argmin(axis=1).astype(np.int32))

    return points.withColumn("cluster", nearest("features"))
