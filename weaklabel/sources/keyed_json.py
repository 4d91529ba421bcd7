"""Files that are one JSON object each, however large, read by many tasks.

A block of such a file can begin inside a string, a list or an entry.  Each block is therefore read
twice.  First it tells, for both cases, what it does to the nesting: whether a string is open at
its end, and by how much the depth changes if one was or was not open at its start.  Running sums over
the blocks of a file then say where each block stands.  With that, a task finds the commas between
the object's own entries, and takes the entries that begin in its block.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weaklabel.session import checkpointed
from weaklabel.sources.blocks import file_blocks, read_range, spread

BLOCK_BYTES = 32 << 20
# How far a task reads on at a time to complete its last entry.
AHEAD_BYTES = 1 << 20

_ESCAPE = re.compile(rb"\\.", re.S)
_ENTRY = re.compile(rb'\s*("(?:[^"\\]|\\.)*")\s*:\s*(.*?)\s*', re.S)
_DEPTH = np.zeros(256, np.int8)
_DEPTH[[ord("{"), ord("[")]], _DEPTH[[ord("}"), ord("]")]] = 1, -1


def _codes(uri: str, start: int, data: bytes) -> np.ndarray:
    """The bytes of a part of the file, with escaped characters blanked out; the first may be
    escaped by what stands before."""
    slashes, before = 0, start
    while before:
        back = read_range(uri, max(0, before - 64), min(before, 64))
        run = len(back) - len(back.rstrip(b"\\"))
        slashes, before = slashes + run, before - len(back) if run == len(back) else 0
    if slashes % 2:
        data = b"_" + data[1:]
    return np.frombuffer(_ESCAPE.sub(b"__", data), np.uint8)


def _standing(blocks: DataFrame, block_bytes: int) -> DataFrame:
    """``blocks`` with ``inside``, whether a string is open at the start, and the ``depth`` there."""

    def measure(batches):
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                codes = _codes(path, start, read_range(path, start, min(block_bytes, size - start)))
                within = np.cumsum(codes == ord('"')) % 2 == 1
                row = path, size, start, int(within[-1]), int(_DEPTH[codes[~within]].sum()), int(_DEPTH[codes[within]].sum())
                yield pa.RecordBatch.from_pylist([dict(zip(names, row))])

    names = ["path", "size", "start", "turns", "outside", "inside"]
    seen = blocks.mapInArrow(measure, "path string, size bigint, start bigint, turns bigint, outside bigint, inside bigint")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    opened = seen.withColumn("open", F.coalesce(F.sum("turns").over(before), F.lit(0)) % 2 == 1)
    change = F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside"))
    return opened.withColumn("change", change).select(
        "path", "size", "start", F.col("open").alias("inside"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("depth"))


def _entries(path: str, size: int, start: int, inside: bool, depth: int, block_bytes: int) -> Iterator[bytes]:
    """The raw entries that begin in a block, read on to the end of the last one."""
    end = min(start + block_bytes, size)
    at, reading, held = start, False, bytearray()  # whether an entry is being read, and its text so far
    while at < size and (at < end or reading):
        data = read_range(path, at, min(block_bytes if at < end else AHEAD_BYTES, size - at))
        codes = _codes(path, at, data)
        within = (np.cumsum(codes == ord('"')) + inside) % 2 == 1
        depths = depth + np.cumsum(np.where(within, 0, _DEPTH[codes]))
        top = ~within & ((codes == ord(",")) & (depths == 1) | (codes == ord("{")) & (depths == 1) | (codes == ord("}")) & (depths == 0))
        last = 0
        for cut in np.flatnonzero(top).tolist():
            if reading:
                yield bytes(held + data[last:cut])
            if at + cut >= end:
                return
            held, last, reading = bytearray(), cut + 1, codes[cut] != ord("}")
        if reading:
            held += data[last:]
        inside, depth, at = bool(within[-1]), int(depths[-1]), at + len(data)
    if reading:
        yield bytes(held)  # the file is cut off


def read_keyed_json(spark: SparkSession, paths: str | list[str], key: str = "image_name", value: str = "annotation_json",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``key, source_file, value`` for every entry of files that each hold one JSON object.

    Values stay JSON text, so that faulty ones reach the parser's quarantine intact.  A part of the
    file that is no entry, as at the end of a file cut off, has a null key and is its own value.
    A key that repeats gives a row each time."""
    blocks = checkpointed(_standing(file_blocks(spark, paths, block_bytes), block_bytes))

    def read(batches):
        for batch in batches:
            for block in zip(*(c.to_pylist() for c in batch.columns)):
                rows, length = [], 0
                for text in _entries(*block, block_bytes):
                    if not text.strip():
                        continue
                    found = _ENTRY.fullmatch(text)
                    name, raw = (json.loads(found[1].decode(errors="replace"), strict=False), found[2]) if found else (None, text)
                    rows.append((name, block[0], raw.decode(errors="replace")))
                    length += len(text)
                    if length > AHEAD_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["key", "path", "value"])
                        rows, length = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["key", "path", "value"])

    entries = spread(blocks).mapInArrow(read, "key string, path string, value string")
    return entries.select(F.col("key").alias(key), F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file"), F.col("value").alias(value))
