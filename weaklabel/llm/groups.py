"""Comparing all rows of a group, however large the group is, and joining what is linked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weaklabel.llm.tables import written

# Rows of one group that a task compares at once are at most about twice as many.
CELL_ROWS = 4096


def in_cells(rows: DataFrame, key: str, item: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``rows`` dealt into cells (first column ``cell``), in which any two rows of a group meet.

    A group of up to ``cell_rows`` rows is one cell.  A larger one is dealt into parts by
    the hash of ``item``, and every pair of parts is a cell, so that no task has to hold or
    compare an unbounded group.  Column ``part`` is a row's own part where its cell holds two,
    and null where all rows of the cell are to be compared.
    """
    crowded = written(rows.groupBy(key).count().where(F.col("count") > cell_rows).select(
        key, F.ceil(F.col("count") / cell_rows).cast("int").alias("_parts")), "crowded-groups")
    own = F.pmod(F.xxhash64(item), F.col("_parts")).cast("int")
    others = F.when(F.col("_parts").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("_parts") - 1))
    dealt = rows.join(crowded, key, "left").withColumn("_own", own).withColumn("_other", F.explode(others))
    rest = [c for c in rows.columns if c != key]
    return dealt.select(F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("cell"), *rest,
                        F.when(F.col("_own") != F.col("_other"), F.col("_own")).alias("part"))


def cell_by_cell(rows: DataFrame, *order: str) -> DataFrame:
    """The rows of each cell together in one task, for ``whole_cells``."""
    return rows.repartition("cell").sortWithinPartitions("cell", *order)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of sorted rows cut anew, so that no cell (first column) is split."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if not len(table):
            continue
        cell = table.column(0).to_numpy()
        start = int(np.searchsorted(cell, cell[-1]))
        if start:
            yield table.slice(0, start).combine_chunks()
        held = table.slice(start)
    if held is not None and len(held):
        yield held.combine_chunks()


def pairs_within(cell: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions in sorted ``cell`` with equal values, a bounded number at a time."""
    first = np.arange(len(cell) - 1)
    step = 1
    while len(first := first[first + step < len(cell)]) and len(first := first[cell[first] == cell[first + step]]):
        yield first, first + step
        step += 1


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``label`` names the smallest position of each set."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while len(a) and not np.array_equal(up := label[label], label):
            label[:] = up


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links (a, b): one row (node, component) for
    every linked node, where component is the smallest node reachable.

    Alternating large-star and small-star rounds point every node at a smaller one until
    each points at the smallest.  A round is two aggregates and joins over the links;
    no node's neighbours are ever gathered.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while state != (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = written(large, "large-stars")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small-stars")
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
