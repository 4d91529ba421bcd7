"""Ranked lexical search turned round: the items wait in an index, the documents stream past.

An inverted index over the items' terms goes to every task.  A task counts the terms of its
documents, adds up the scores of the items that share any of them, and keeps the best
documents of each item in a heap of bounded size.  The heaps of all tasks are then merged.
No index of the documents is ever built.

Documents are ranked by a BM25 score in whole numbers, so that results are equal on every
machine and for every way of splitting the input.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weaklabel.llm.tables import corpus_table
from weaklabel.llm.textbytes import ranges

# Runs of digits, letters and everything beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
# Bytes of a text whose terms are listed at once.
PIECE_BYTES = 1 << 20
# Bytes of item text whose index is sent to the tasks at once; more items take several passes.
BLOCK_BYTES = 16 << 20
# Scores that a task holds at once: documents times items.
CELLS = 1 << 18

LENGTH_PERCENT = 75  # how much of the score's damping follows the document's length
SATURATION = 8  # damping of repeated terms, in tenths
UNIT = 1_000_000_000
# Heaps are merged in so many parts before the last merge.
MERGE_PARTS = 256


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a text; only A-Z are lower-cased."""
    data, counts, start = (text or b"").lower(), Counter(), 0
    while start < len(data):
        gap = GAP.search(data, start + PIECE_BYTES)
        end = gap.start() if gap else len(data)
        counts.update(TERM.findall(data, start, end))
        start = end
    return counts


class _Index:
    """For each term its weight and the items that hold it, with the number of times."""

    def __init__(self, items: list[Counter[bytes]], found: dict[bytes, int], documents: int, words: int):
        self.documents, self.words, self.items = documents, words, len(items)
        self.place = {term: i for i, term in enumerate(sorted(found))}
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * found[t] + 1))) for t in self.place], np.int64)
        held = sorted((self.place[t], i, n) for i, counts in enumerate(items) for t, n in counts.items() if t in self.place)
        term, self.item, self.times = np.array(held, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(self.place) + 1))

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """One row of scores per text, one column per item."""
        row, term, times, damping = [], [], [], []
        for i, text in enumerate(texts):
            counts = term_counts(text)
            shared = [(self.place[t], n) for t, n in counts.items() if t in self.place]
            if shared:
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * counts.total() * self.documents // self.words
                row += [i] * len(shared)
                term += [t for t, _ in shared]
                times += [n for _, n in shared]
                damping += [SATURATION * length] * len(shared)
        out = np.zeros(len(texts) * self.items, np.int64)
        if row:
            row, term, times = (np.array(x, np.int64) for x in (row, term, times))
            value = self.weight[term] * (UNIT * times // (1000 * times + np.array(damping, np.int64)))
            n = self.first[term + 1] - self.first[term]
            at = ranges(self.first[term], n)
            np.add.at(out, np.repeat(row, n) * self.items + self.item[at], np.repeat(value, n) * self.times[at])
        return out.reshape(len(texts), self.items)


def _statistics(documents: DataFrame, terms: frozenset[bytes]) -> tuple[dict[bytes, int], int, int]:
    """In how many documents each of ``terms`` occurs, the documents with terms, and all their terms."""
    held = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        terms, found, n, words = held.value, Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                counts = term_counts(text.as_py())
                found.update(counts.keys() & terms)
                n, words = n + bool(counts), words + counts.total()
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *found], pa.binary()), pa.array([n, *found.values()], pa.int64()), pa.array([words] + [0] * len(found), pa.int64())],
            ["term", "documents", "words"])

    counted = documents.mapInArrow(count, "term binary, documents bigint, words bigint").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    found = {r.term and bytes(r.term): r for r in counted.collect()}
    total = found.pop(None, None)
    return {t: r.documents for t, r in found.items()}, total.documents if total else 0, total.words if total else 0


def _searched(documents: DataFrame, items: list[bytes], k: int) -> DataFrame:
    """Rows (place, doc, score): the ``k`` best documents of each item by its place in ``items``, and
    at times more."""
    counts = [term_counts(text) for text in items]
    found, n, words = _statistics(documents.select("text"), frozenset().union(*counts))
    held = documents.sparkSession.sparkContext.broadcast(_Index(counts, found, n, words))

    def search(batches):
        index = held.value
        heaps: list[list[tuple]] = [[] for _ in range(index.items)]
        least = np.ones(index.items, np.int64)  # what a document must reach to enter
        rows = max(1, CELLS // max(1, index.items))
        for batch in (b.slice(i, rows) for b in batches for i in range(0, len(b), rows)):
            ids, scores = batch.column(0).to_pylist(), index.scores(batch.column(1).to_pylist())
            for i, item in zip(*np.nonzero(scores >= least)):
                heap, entry = heaps[item], (int(scores[i, item]), ids[i] is not None, -(ids[i] or 0))
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == k:
                    least[item] = heap[0][0]
        best = [(place, -doc if known else None, score) for place, heap in enumerate(heaps) for score, known, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array([b[c] for b in best], pa.int64()) for c in range(3)], ["place", "doc", "score"])

    return documents.select("doc", "text").mapInArrow(search, "place bigint, doc bigint, score bigint")


def _best(rows: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10, text: str = "text", doc: str = "doc_id",
                   item: str = "item_id") -> DataFrame:
    """Rows (item, rank, doc, score): the ``k`` documents that fit each item best, rank 1 first.

    ``doc`` must be a whole number.  Equal scores are ordered by it, null last.  Every row of
    ``documents`` is a document, repeated ones too; a null or wordless text has no terms, counts
    nowhere and is never found.  Rows of ``items`` that are equal in id and text are one item;
    an item without terms, or that shares none with any document, gets no rows.  Other columns
    of either table are left aside.
    """
    spark = documents.sparkSession
    wanted = items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("text")).where("length(text) > 0").distinct()
    texts = documents.select(F.col(doc).cast("bigint").alias("doc"), F.col(text).cast("binary").alias("text"))
    blocks = max(1, math.ceil((wanted.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_BYTES))
    out = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item) for i, r in enumerate(rows)], f"place bigint, item {wanted.schema['item'].dataType.simpleString()}")
        heaps = _searched(texts, [bytes(r.text) for r in rows], k).withColumn("part", F.spark_partition_id() % MERGE_PARTS)
        best = _best(_best(heaps, k, "place", "part"), k, "place").join(names, "place")
        best = best.select(F.col("item").alias(item), "rank", F.col("doc").alias(doc), "score")
        out = best if out is None else out.unionByName(best)
    return out


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return best_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
