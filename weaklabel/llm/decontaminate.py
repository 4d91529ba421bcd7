"""Benchmark decontamination: find test passages in training texts and take them out.

A window is ten consecutive words of a test item, or the whole item when it is shorter.
The windows form a hash set that every task holds.  Tasks roll the same hash over the
words of their texts, look each window up, compare the words of every hit and mark them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weaklabel.llm.tables import corpus_table, unused
from weaklabel.llm.textbytes import Hasher, slices, utf8

WINDOW_WORDS = 10
# Windows sent to every task at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 64 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_BITS = 22


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in lower-cased bytes, and each text's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    inside = inside[1:-1]
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


class _Windows:
    """The hash set of windows, with the items that hold each."""

    def __init__(self, rows: list[tuple[bytes, str, int]]):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        by_length: dict[int, set[bytes]] = defaultdict(set)
        for text, item, length in rows:
            self.items[text].update([item] if item is not None else [])
            by_length[length].add(text)
        self.by_length = {}
        for length, texts in by_length.items():
            data, offsets = utf8(pa.array(sorted(texts), pa.binary()))
            starts, ends, first = _words(data, offsets)
            codes = np.unique(_window_codes(data, starts, ends, length, first[:-1]))
            sieve = np.zeros(1 << _BITS, bool)
            sieve[codes >> np.uint64(64 - _BITS)] = True
            self.by_length[length] = codes, sieve

    def scan(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """Per text: its number of words, the hit words' positions and the items found."""
        whole, all_offsets = utf8(column)
        for i, j in slices(all_offsets):
            data = _LOWER[whole[all_offsets[i] : all_offsets[j]]]
            starts, ends, first = _words(data, all_offsets[i : j + 1] - all_offsets[i])
            text_of = np.repeat(np.arange(j - i), np.diff(first))
            marks, items = defaultdict(list), defaultdict(set)
            word_codes = None
            for length, (codes, sieve) in self.by_length.items():
                at = np.arange(max(0, len(starts) - length + 1))
                at = at[text_of[at] == text_of[at + length - 1]]
                if word_codes is None:
                    word_codes = _word_prefixes(data, starts, ends)
                found = _HASH.between(word_codes, at, at + length)
                maybe = sieve[found >> np.uint64(64 - _BITS)]
                at, found = at[maybe], found[maybe]
                for k in at[np.isin(found, codes)]:
                    words = [data[a:b].tobytes() for a, b in zip(starts[k : k + length], ends[k : k + length])]
                    if (held := self.items.get(b" ".join(words))) is not None:
                        marks[text_of[k]].append(np.arange(k, k + length) - first[text_of[k]])
                        items[text_of[k]] |= held
            for t, n in enumerate(np.diff(first)):
                yield int(n), np.unique(np.concatenate(marks[t])) if t in marks else np.zeros(0, int), items.get(t, set())


_HASH = Hasher()


def _word_prefixes(data, starts, ends):
    return _HASH.prefixes(_HASH.between(_HASH.prefixes(data), starts, ends))


def _window_codes(data, starts, ends, length, at):
    return _HASH.between(_word_prefixes(data, starts, ends), at, at + length)


def benchmark_windows(benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """One row (window, item, n_words) for every window of every test item."""

    def cut(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            data = _LOWER[data]
            starts, ends, first = _words(data, offsets)
            rows = []
            for i, name in enumerate(batch.column(1).to_pylist()):
                words = [data[a:b].tobytes() for a, b in zip(starts[first[i] : first[i + 1]], ends[first[i] : first[i + 1]])]
                size = min(WINDOW_WORDS, len(words))
                rows += [(b" ".join(words[k : k + size]), name, size) for k in range(len(words) - size + 1) if size]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.binary(), pa.string(), pa.int32()))],
                ["window", "item", "n_words"])

    return benchmark.select(F.col(text).cast("string"), F.col(item).cast("string")).mapInArrow(
        cut, "window binary, item string, n_words int").distinct()


def mark_benchmark_words(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                         names: tuple[str, str, str] = ("n_words", "hit_words", "items")) -> DataFrame:
    """``documents`` with three more columns: the number of words, the positions of words
    inside any test window, and the ids (as strings, sorted) of the items found.

    A null or wordless text has no words and no hits.  Items without words match nothing;
    the windows of an item without id are hits that name no item.  Repeated rows are
    judged alike.  ``names`` must be free in ``documents``.
    """
    windows = benchmark_windows(benchmark).withColumn("size", F.length("window") + 100)
    total = windows.agg(F.sum("size")).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    schema = T.StructType(documents.schema.fields + [
        T.StructField(names[0], T.LongType()), T.StructField(names[1], T.ArrayType(T.IntegerType())),
        T.StructField(names[2], T.ArrayType(T.StringType()))])
    place, own = documents.columns.index(text), len(documents.columns)
    out = documents
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).select("window", "item", "n_words")
        held = documents.sparkSession.sparkContext.broadcast([(bytes(w), i, n) for w, i, n in rows.collect()])

        def mark(batches, held=held):
            index = _Windows(held.value)
            for batch in batches:
                before = batch.columns[own:]
                n, words, items = [], [], []
                for i, (count, at, found) in enumerate(index.scan(batch.column(place))):
                    if before:  # hits of the passes before this one
                        at = np.union1d(at, before[1][i].as_py()).astype(int)
                        found = found | set(before[2][i].as_py())
                    n.append(count)
                    words.append(at)
                    items.append(sorted(found))
                new = [pa.array(n, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:own], *new], [f.name for f in schema.fields])

        out = out.mapInArrow(mark, schema)
    return out


def without_benchmark_documents(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``documents`` in which no test window occurs, with all their columns."""
    names = tuple(unused(documents, n) for n in ("n_words", "hit_words", "items"))
    marked = mark_benchmark_words(documents, benchmark, text, names)
    return marked.where(F.size(names[1]) == 0).drop(*names)


def without_benchmark_words(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with every hit word and what stands between neighbouring hit words cut
    from the text; texts without hits stay as they are."""
    names = tuple(unused(documents, n) for n in ("n_words", "hit_words", "items"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        out = []
        for t, at in zip(texts, hits):
            if t is not None and len(at):
                data = np.frombuffer(t.encode(), np.uint8)
                starts, ends, _ = _words(_LOWER[data], np.array([0, len(data)]))
                keep = np.ones(len(data), bool)
                runs = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)
                for run in runs:
                    keep[starts[run[0]] : ends[run[-1]]] = False
                t = data[keep].tobytes().decode()
            out.append(t)
        return pd.Series(out)

    marked = mark_benchmark_words(documents, benchmark, text, names)
    return marked.withColumn(text, cut(F.col(text), F.col(names[1]))).select(documents.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the number and
    SHA-256 digest of the benchmark items found in it."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_benchmark_words(documents, corpus_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
