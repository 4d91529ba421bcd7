"""Large files in shared storage, read by many tasks in blocks of bytes."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks that share the blocks at most: with very many blocks, a task reads several.
BLOCK_TASKS = 20_000


def file_blocks(spark: SparkSession, paths: str | list[str], block_bytes: int, whole: str = "") -> DataFrame:
    """Rows (path, size, start) for every block of the files; only their names and sizes are
    read here.  Files whose path fits the pattern ``whole`` are one block each."""
    files = spark.read.format("binaryFile").load(paths).select("path", F.col("length").alias("size"))
    step = F.when(F.col("path").rlike(whole), F.col("size")).otherwise(F.lit(block_bytes)) if whole else F.lit(block_bytes)
    blocks = files.where("size > 0").withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, step.cast("long"))))
    return spread(blocks)


def spread(blocks: DataFrame) -> DataFrame:
    """Few small rows that stand for much work, one to a task as far as ``BLOCK_TASKS`` go; by
    their size alone they would be put together."""
    return blocks.repartition(min(max(1, blocks.count()), BLOCK_TASKS))


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a file in local or shared storage, named as Spark names it."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def read_range(uri: str, start: int, length: int) -> bytes:
    system, path = located(uri)
    with system.open_input_file(path) as file:
        return file.read_at(length, start)
