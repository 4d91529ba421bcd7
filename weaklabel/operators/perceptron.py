"""A perceptron with one hidden layer, trained on sparse rows.

Each step is one pass over the training rows: every task adds up the loss and its gradient over
its rows, and only these sums, whose size depends on the layers alone, reach the driver, which moves
the weights by L-BFGS.  Rows are never made dense, so memory does not grow with their number.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows whose hidden values are held at once.
ROWS = 1024
# Steps and gradients that L-BFGS remembers.
MEMORY = 10


def _layers(weights: np.ndarray, width: int, hidden: int, classes: int) -> list[np.ndarray]:
    """Views of the weights and offsets of the hidden layer and of the output layer."""
    parts = np.split(weights, np.cumsum([width * hidden, hidden, hidden * classes]))
    return [parts[0].reshape(width, hidden), parts[1], parts[2].reshape(hidden, classes), parts[3]]


def _sparse(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every stored entry of a column of sparse vectors."""
    sizes = vectors.field("indices").value_lengths().to_numpy(zero_copy_only=False)
    flat = [vectors.field(name).flatten().to_numpy(zero_copy_only=False) for name in ("indices", "values")]
    return np.repeat(np.arange(len(sizes)), sizes), *flat


def _forward(layers: list[np.ndarray], n: int, row: np.ndarray, col: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and class probabilities of ``n`` rows; ``row`` ascends."""
    total = np.zeros((n, layers[1].size))
    if row.size:
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        total[row[starts]] = np.add.reduceat(layers[0][col] * value[:, None], starts, axis=0)
    hidden = 0.5 * (1 + np.tanh(0.5 * (total + layers[1])))
    out = hidden @ layers[2] + layers[3]
    out = np.exp(out - out.max(axis=1, keepdims=True))
    return hidden, out / out.sum(axis=1, keepdims=True)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS))


def loss_and_gradient(rows: DataFrame, weights: np.ndarray, width: int, hidden: int, classes: int) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of ``rows`` (``label``, sparse ``features``) and its gradient."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layers, gradient, loss, count = _layers(shared.value, width, hidden, classes), np.zeros(weights_size), 0.0, 0
        first, first_offset, last, last_offset = _layers(gradient, width, hidden, classes)
        for piece in (p for b in batches for p in _pieces(b)):
            n, label = piece.num_rows, piece.column("label").to_numpy(zero_copy_only=False).astype(int)
            row, col, value = _sparse(piece.column("features"))
            inner, error = _forward(layers, n, row, col, value)
            loss -= np.log(np.maximum(error[np.arange(n), label], 1e-300)).sum()
            error[np.arange(n), label] -= 1
            back = error @ layers[2].T * inner * (1 - inner)
            last += inner.T @ error
            last_offset += error.sum(axis=0)
            first_offset += back.sum(axis=0)
            if col.size:
                order = np.argsort(col, kind="stable")
                starts = np.flatnonzero(np.diff(col[order], prepend=-1))
                first[col[order][starts]] += np.add.reduceat(back[row[order]] * value[order, None], starts, axis=0)
            count += n
        if count:
            yield pa.RecordBatch.from_pydict({"n": [count], "loss": [loss], "gradient": [gradient.tobytes()]})

    weights_size = weights.size
    count, loss, gradient = 0, 0.0, np.zeros(weights_size)
    for part in rows.select("label", "features").mapInArrow(sums, "n bigint, loss double, gradient binary").collect():
        count, loss, gradient = count + part.n, loss + part.loss, gradient + np.frombuffer(part.gradient)
    shared.destroy()
    return loss / max(count, 1), gradient / max(count, 1)


def minimized(function: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int, tol: float = 1e-6) -> np.ndarray:
    """Where ``function``, which returns a value and its gradient, is least, by L-BFGS from ``start``."""
    x, (value, slope), past = start, function(start), deque(maxlen=MEMORY)
    for _ in range(max_iter):
        step, scales = -slope, []
        for s, y in reversed(past):
            scales.append(s @ step / (s @ y))
            step = step - scales[-1] * y
        step = step * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(np.linalg.norm(slope), 1e-12))
        for (s, y), scale in zip(past, reversed(scales)):
            step = step + (scale - y @ step / (s @ y)) * s
        length, fall = 1.0, slope @ step
        new, (new_value, new_slope) = x + step, function(x + step)
        while new_value > value + 1e-4 * length * fall and length > 1e-6:
            length /= 4
            new = x + length * step
            new_value, new_slope = function(new)
        if new_value >= value:
            break
        if (new - x) @ (new_slope - slope) > 1e-12:
            past.append((new - x, new_slope - slope))
        rest = value - new_value <= tol * max(abs(value), abs(new_value), 1e-12)
        x, value, slope = new, new_value, new_slope
        if rest:
            break
    return x


class Perceptron:
    """A trained perceptron; ``transform`` adds ``prediction`` to rows with sparse ``features``."""

    def __init__(self, weights: np.ndarray, width: int, hidden: int, classes: int):
        self.weights, self.shape = weights, (width, hidden, classes)

    def transform(self, rows: DataFrame) -> DataFrame:
        shared, shape = rows.sparkSession.sparkContext.broadcast(self.weights), self.shape
        kept = [c for c in rows.columns if c != "features"]

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            layers = _layers(shared.value, *shape)
            for piece in (p for b in batches for p in _pieces(b)):
                chances = _forward(layers, piece.num_rows, *_sparse(piece.column("features")))[1]
                columns = [piece.column(c) for c in kept] + [pa.array(chances.argmax(axis=1).astype(float))]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "prediction"])

        schema = rows.select(*kept, F.lit(0.0).alias("prediction")).schema
        return rows.select(*kept, "features").mapInArrow(predict, schema)


def fit_perceptron(rows: DataFrame, width: int, hidden: int = 16, classes: int = 2, max_iter: int = 100, seed: int = 123) -> Perceptron:
    """The perceptron with ``hidden`` sigmoid units that tells the ``label`` (0 to ``classes`` - 1) of ``rows``
    from their sparse ``features`` of ``width`` columns.  ``rows`` are read once a step, so they should be stored."""
    rng, sizes = np.random.default_rng(seed), [(width, hidden), (hidden, classes)]
    start = np.concatenate([rng.uniform(-2.4, 2.4, (m + 1) * n) / np.sqrt(m) for m, n in sizes])
    # As many tasks as run at once: each sends one gradient.
    dealt = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    return Perceptron(minimized(lambda w: loss_and_gradient(dealt, w, width, hidden, classes), start, max_iter), width, hidden, classes)
