"""SimHash near-duplicate search over whole texts.

A text's fingerprint has 64 bits; similar texts differ in few of them.  Fingerprints that
differ in at most three bits agree on at least three of six bit blocks, so a join on
every choice of three blocks brings each close pair together, and only rows that meet
there are compared.  Equal fingerprints are one row from the start.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weaklabel.llm.groups import cell_by_cell, components, in_cells, pairs_within, unite, whole_cells
from weaklabel.llm.tables import corpus_table, unused, written
from weaklabel.llm.textbytes import slices, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def _fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    data, offsets = utf8(column)
    out = np.zeros(len(column), np.uint64)
    for i, j in slices(offsets):
        codes, counts = [], np.zeros(j - i, np.int64)
        for t in range(i, j):
            words = data[offsets[t] : offsets[t + 1]].tobytes().lower().split()
            if not words:
                continue
            text = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate([[0], ends[:-1]])
            k = max(1, len(words) - shingle_words + 1)
            cuts = map(slice, starts[:k].tolist(), (ends[-k:] - 1).tolist())
            codes.append(np.fromiter(map(xxhash.xxh64_intdigest, map(text.__getitem__, cuts), repeat(SEED)), np.uint64, k))
            counts[t - i] = k
        if codes:
            bits = np.unpackbits(np.concatenate(codes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            full = np.flatnonzero(counts)
            firsts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
            ones = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
            major = np.packbits(2 * ones > counts[full, None], axis=1, bitorder="little")
            out[i + full] = np.ascontiguousarray(major).view(np.uint64).ravel()
    return out


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with the 64-bit SimHash of each text as a bigint.

    Words are what ASCII white space separates, with A-Z in lower case.  A bit is set when
    over half of the text's shingles, repeats included, have it set in their hash.  A
    text of fewer words is one shingle; an empty or null one has fingerprint zero.
    """
    place = documents.columns.index(text)

    def add(batches):
        for batch in batches:
            codes = pa.array(_fingerprints(batch.column(place), shingle_words).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, name])

    return documents.mapInArrow(add, T.StructType([*documents.schema.fields, T.StructField(name, T.LongType())]))


def _masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of three blocks out of ``max_bits + 3``."""
    edges = [round(64 * i / (max_bits + 3)) for i in range(max_bits + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fingerprint``) which
    chains of pairs with at most ``max_bits`` differing bits connect.  Within the rows that
    meet in a block, each is linked to one other, not to all."""
    masks = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(max_bits))])
    blocks = fingerprints.select("fingerprint", F.explode(masks).alias("block"))

    def link(batches):
        for table in whole_cells(batches):
            cell, code = (table.column(i).to_numpy() for i in range(2))
            label = np.arange(len(cell))
            for a, b in pairs_within(cell):
                near = np.bitwise_count(code[a] ^ code[b]) <= max_bits
                unite(label, a[near], b[near])
            tied = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(code[tied]), pa.array(code[label[tied]])], ["a", "b"])

    return cell_by_cell(in_cells(blocks, "block", "fingerprint")).mapInArrow(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, text: str = "text", item: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``, the smallest
    id reachable over links between fingerprints with at most ``max_bits`` differing bits.

    Repeated rows share their component.  A null id is never a component's name, unless
    the component has no other.
    """
    codes = written(with_fingerprint(documents.select(item, text), text, "fingerprint", shingle_words)
                    .select(item, "fingerprint"), "fingerprints")
    distinct = written(codes.groupBy("fingerprint").agg(F.min(item).alias("least")), "distinct-fingerprints")
    joined = written(components(close_fingerprints(distinct.select("fingerprint"), max_bits)), "components")
    named = distinct.join(joined, distinct.fingerprint == joined.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id")
    return codes.join(named, "fingerprint").select(item, "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, text: str = "text", item: str = "doc_id", **how) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, with all columns.

    Rows that repeat both id and text count as one document; an id's different texts are
    documents of their own.  Rows without an id come after all others.
    """
    key = unused(documents, "row_key")
    keyed = documents.withColumn(key, F.struct(F.col(item).isNull().alias("unnamed"), F.col(item).alias("id"), F.xxhash64(text).alias("hash")))
    kept = near_duplicates(keyed, text, key, **how).where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(written(kept, "kept-documents"), key, "left_semi").dropDuplicates([key]).drop(key)


def fingerprint_hex(code: Column) -> Column:
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return near_duplicates(corpus_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", fingerprint_hex(F.col("fingerprint")))
