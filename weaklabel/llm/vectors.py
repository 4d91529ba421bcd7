"""Near-duplicate search over embeddings by Euclidean p-stable hashing.

Each hash projects the normalised vector on a random direction, shifts it and cuts the
line into steps; close vectors mostly fall on the same step.  A table joins several
hashes into a bucket.  Vectors that share a bucket in any table are compared by their
exact cosine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.llm.groups import cell_by_cell, components, in_cells, unite, whole_cells
from weaklabel.llm.tables import corpus_table, written

# A pair at cosine 0.9 shares a bucket in at least one table with probability 0.99, a
# closer pair more surely.
TABLES = 32
HASHES = 10
STEP = 2.0
MIN_COSINE = 0.9
BLOCK_ROWS = 256


@lru_cache
def _directions(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(dimensions)
    return (random.standard_normal((dimensions, TABLES * HASHES)), random.uniform(0, STEP, TABLES * HASHES),
            random.integers(1, 2**63, (TABLES, HASHES)) | 1)


def _normalised(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column of equal lengths."""
    v = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _buckets(unit: np.ndarray) -> np.ndarray:
    """One bucket code per vector and table."""
    direction, shift, mix = _directions(unit.shape[1])
    steps = np.floor((unit @ direction + shift) / STEP).astype(np.int64).reshape(len(unit), TABLES, HASHES)
    return (steps * mix).sum(axis=2)


def _links(unit: np.ndarray, codes: np.ndarray, copies: np.ndarray, part: np.ndarray, table: int, least: float):
    """Within one cell: for each vector the vectors it links to and did not meet in an
    earlier table, copies counted, and the first position of its linked set."""
    n = len(unit)
    count, label = np.zeros(n, np.int64), np.arange(n)
    for i in range(0, n, BLOCK_ROWS):
        a, b = np.nonzero(unit[i : i + BLOCK_ROWS] @ unit[i:].T >= least)
        a, b = a + i, b + i
        new = (a < b) & ((part[a] != part[b]) | (part[a] < 0))
        a, b = a[new], b[new]
        unite(label, a, b)
        for first in range(0, len(a), 1 << 16):
            x, y = a[first : first + (1 << 16)], b[first : first + (1 << 16)]
            new = ~(codes[x, :table] == codes[y, :table]).any(axis=1)
            np.add.at(count, x[new], copies[y[new]])
            np.add.at(count, y[new], copies[x[new]])
    return count, label


def similar_vectors(vectors: DataFrame, vector: str = "embedding", item: str = "vec_id", least: float = MIN_COSINE) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors at cosine ``least`` or more) and
    ``component_id`` (the smallest id reachable over links).

    Equal vectors are one until the end.  A vector that is null, zero, empty or holds a null
    or non-finite component, and a row without id, has no links and is its own component.
    Vectors of different lengths do not link.
    """
    rows = vectors.select(F.col(item).alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    sound = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = written(rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n")), "distinct-vectors")

    def bucket(batches):
        for batch in batches:
            sizes = np.array(batch.column(1).value_lengths())
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                codes = _buckets(_normalised(own.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own.column(0).to_numpy(), TABLES)), pa.array(np.tile(np.arange(TABLES, dtype=np.int32), len(own))),
                     pa.array(np.full(len(own) * TABLES, size, np.int32)), pa.array(codes.ravel())], ["id", "table", "size", "code"])

    buckets = written(distinct.select("id", "vector").mapInArrow(bucket, "id bigint, table int, size int, code bigint").select(
        "id", "table", F.xxhash64("table", "size", "code").alias("bucket")), "vector-buckets")

    def compare(batches):
        for rows in whole_cells(batches):
            cell, ids, table, part, copies = (rows.column(c).fill_null(-1).to_numpy() for c in ("cell", "id", "table", "part", "n"))
            edges = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]])
            for i, j in zip(edges[:-1], edges[1:]):
                if j - i > 1:
                    unit = _normalised(rows.column("vector").slice(i, j - i).combine_chunks())
                    near = _some_near(unit, least)
                    if not len(near):
                        continue
                    unit, at = unit[near], near + i
                    count, label = _links(unit, _buckets(unit), copies[at], part[at], int(table[i]), least)
                    tied = np.flatnonzero((count > 0) | (label != np.arange(len(label))))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[at[tied]]), pa.array(ids[at[label[tied]]]), pa.array(count[tied])], ["a", "b", "n"])

    dealt = in_cells(buckets, "bucket", "id").join(distinct, "id")
    found = written(cell_by_cell(dealt).mapInArrow(compare, "a bigint, b bigint, n bigint"), "vector-links")
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    joined = components(found.select("a", "b")).withColumnRenamed("node", "id")
    named = distinct.join(linked, "id", "left").join(joined, "id", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = rows.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return rows.where(sound).join(named, "vector").select("id", "n_links", "component_id").unionByName(alone).withColumnRenamed("id", item)


def _some_near(unit: np.ndarray, least: float) -> np.ndarray:
    """Positions of vectors that link to any other in the cell."""
    near = np.zeros(len(unit), bool)
    for i in range(0, len(unit), BLOCK_ROWS):
        near[i : i + BLOCK_ROWS] = (unit[i : i + BLOCK_ROWS] @ unit.T >= least).sum(axis=1) > 1
    return np.flatnonzero(near)


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and group; the first of a group is kept."""
    links = similar_vectors(corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))
