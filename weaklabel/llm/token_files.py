"""Token counts of documents in flat token files that have no index.

A file holds token ids of fixed width, each document closed by a separator.  Tasks read
blocks of a file and find the separators with one array comparison.  A document may
span blocks, so a running maximum over the blocks' last separators tells each block
where its first document began.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weaklabel.sources.blocks import file_blocks, read_range
from weaklabel.llm.tables import written

BLOCK_BYTES = 8 << 20


def document_token_counts(spark: SparkSession, paths: list[str], separator: int, dtype: str = "<u2",
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row (path, position, n_tokens) per document, by its place in its file.

    Separators are not counted.  Two separators in a row close an empty document.  Tokens
    after the last separator are a document of their own.  Bytes at the end of a file that
    are no whole token are ignored; an empty file has no documents.
    """
    width = np.dtype(dtype).itemsize
    blocks = file_blocks(spark, paths, block_bytes // width * width)

    def search(batches):
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                raw = read_range(path, start, min(block_bytes // width * width, size // width * width - start))
                at = start // width + np.flatnonzero(np.frombuffer(raw, dtype) == separator)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([start]), pa.array([size // width]), pa.array([start + block_bytes >= size]),
                     pa.array([at], pa.list_(pa.int64()))], ["path", "start", "tokens", "final", "ends"])

    found = written(blocks.mapInArrow(
        search, "path string, start bigint, tokens bigint, final boolean, ends array<bigint>"), "separators")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "path", "start",
        F.coalesce(F.max(F.when(F.size("ends") > 0, F.element_at("ends", -1))).over(before), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends").cast("long")).over(before), F.lit(0)).alias("position"))
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1)).otherwise(F.col("last_end"))
    rest = F.when(F.col("final") & (F.col("tokens") - 1 > last), F.array("tokens")).otherwise(F.array().cast("array<bigint>"))
    all_ends = found.join(carried, ["path", "start"]).withColumn("ends", F.concat("ends", rest))
    starts = F.concat(F.array("last_end"), F.col("ends"))
    return all_ends.select("path", "position", F.posexplode(F.zip_with("ends", starts, lambda end, start: end - start - 1)).alias("nth", "n_tokens")).where(
        "n_tokens is not null").select("path", (F.col("position") + F.col("nth")).alias("position"), "n_tokens")
