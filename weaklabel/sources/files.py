"""Readers and writers for the raw file formats the tables come from.

* headered comment CSV files (quoted fields, embedded newlines);
* UTF-8 text files with one document per line, where the file decides the class;
* word lists, one word per line;
* lines of JSON, one image with its relationships each;
* JSON arrays of names, whose 0-based position is the id;
* a folder listing of image files (names and sizes, contents never read).

Every reader is a Spark source over many files, so work is split per file or
per block; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators.annotations import RELATIONSHIPS_SCHEMA, fault_of
from weaklabel.sources.tables import SCHEMAS

COMMENT_CSV_SCHEMA = ", ".join(f"{c} {t}" for c, t in SCHEMAS["comments"])
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Padding is kept, and null is written as \\N to differ from an empty string.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "timestampFormat": CSV_TIMESTAMP_FORMAT, "nullValue": "\\N", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_comments_csv(spark: SparkSession, paths: str | Sequence[str], schema: str = COMMENT_CSV_SCHEMA) -> DataFrame:
    """Headered comment CSV files with quoted fields that may span lines."""
    return spark.read.schema(schema).options(multiLine=True, mode="FAILFAST", **CSV_OPTIONS).csv(
        paths if isinstance(paths, str) else list(paths))


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV with every field quoted, readable by ``read_comments_csv``."""
    df.write.mode("errorifexists").options(quoteAll=True, **CSV_OPTIONS).csv(path)


# Copies of a line that one task numbers.
COPIES = 100_000


def read_labeled_lines(spark: SparkSession, files: Mapping[str, int]) -> DataFrame:
    """``doc_key, source_file, copy, text, label``: one row per line of text files; ``files`` maps each
    file, or folder of files that make up one source, to the class of all its lines.

    Lines end at any of the three usual line ends; empty and repeated ones stay.  ``copy`` numbers the equal
    lines of a source from 1, and ``doc_key`` is the MD5 of source, copy and text.  So neither depends on how a source
    is cut into files, in what order its lines stand, or how tasks read them, and further lines change no row.
    Equal lines are counted before they are numbered: however common a line is, its copies are never gathered."""
    sources = [spark.read.text(path).select(
        F.lit(path.rstrip("/").rsplit("/", 1)[-1]).alias("source_file"), F.col("value").alias("text"), F.lit(label).cast("int").alias("label"))
        for path, label in files.items()]
    counted = reduce(DataFrame.unionByName, sources).groupBy("source_file", "text", "label").agg(F.count(F.lit(1)).alias("_n"))
    parts = counted.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / COPIES))))
    numbers = F.sequence(F.col("_part") * COPIES + 1, F.least("_n", (F.col("_part") + 1) * COPIES))
    rows = parts.repartition(F.xxhash64("text"), "_part").select("source_file", F.explode(numbers).alias("copy"), "text", "label")
    return rows.select(F.md5(F.concat_ws(":", "source_file", F.col("copy").cast("string"), "text")).alias("doc_key"), "*")


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """``word``: one line per row, as written (clean it with ``segment.clean_word_list``)."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def read_annotation_lines(spark: SparkSession, files: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """``(images, quarantine)`` from files with one JSON object per line and image: its ``image_name`` and its
    ``relationships``.  ``files`` maps the name of each source to its file or folder.

    images: ``image_name, source_file, relationships``, parsed.  quarantine: ``source_file, line, reason`` of lines
    that are no JSON or whose relationships are faulty."""
    lines = reduce(DataFrame.unionByName, [
        spark.read.text(path).select(F.lit(name).alias("source_file"), F.col("value").alias("line")) for name, path in files.items()])
    # As the only element of an array, so that text after the object is an error too.
    parsed = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), f"array<struct<image_name:string,relationships:{RELATIONSHIPS_SCHEMA}>>")
    read = lines.withColumn("_all", parsed).withColumn("_one", F.when(F.size("_all") == 1, F.col("_all")[0])).withColumn(
        "reason", F.when(F.col("_one.image_name").isNull(), "line is not valid JSON or names no image").otherwise(fault_of(F.col("_one.relationships"))))
    good = read.where(F.col("reason").isNull()).select("_one.image_name", "source_file", "_one.relationships")
    return good, read.where(F.col("reason").isNotNull()).select("source_file", "line", "reason")


def read_json_dictionary(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """``kind, position, name`` from a JSON array of names (position is 0-based)."""
    raw = spark.read.option("wholetext", True).text(path)
    return raw.select(F.posexplode(F.from_json("value", "array<string>")).alias("position", "name")).select(
        F.lit(kind).alias("kind"), F.col("position").cast("int"), "name")


def list_file_keys(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``file_name, size_bytes`` of the files in ``folder``; file contents are not read.

    Spark's scan leaves out empty files, so these are taken from its listing of the folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "length")
    names = [(unquote(path.rsplit("/", 1)[-1]),) for path in files.inputFiles()]
    name = F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name")
    listed = spark.createDataFrame(names, "file_name string")
    return listed.join(files.select(name, "length"), "file_name", "left").select(
        "file_name", F.coalesce("length", F.lit(0)).alias("size_bytes"))
