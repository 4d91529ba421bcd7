"""Typed readers for the input tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
select the declared columns only, so Parquet reads just those columns, and
cast them to the declared types so downstream code never depends on how a
writer encoded them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "comments": [
        ("comment_id", "bigint"), ("author", "string"), ("posted_at", "timestamp"),
        ("text", "string"), ("video", "string"), ("label", "int"),
    ],
    "mail_lines": [("line_id", "bigint"), ("source_file", "string"), ("line_no", "bigint"), ("text", "string")],
    "books": [("book_idx", "bigint"), ("first_author", "string"), ("title", "string")],
    "interactions": [
        ("user_idx", "bigint"), ("book_idx", "bigint"), ("book_idxs", "array<bigint>"),
        ("review_text", "string"), ("rating", "int"),
    ],
    "image_relations": [("image_name", "string"), ("source_file", "string"), ("annotation_json", "string")],
    "image_files": [("file_name", "string"), ("size_bytes", "bigint")],
    "vrd_names": [("kind", "string"), ("position", "int"), ("name", "string")],
    "lexicon": [("word", "string"), ("pos", "string"), ("polarity", "double"), ("subjectivity", "double")],
    "thesaurus": [
        ("word", "string"), ("pos", "string"), ("sense_rank", "int"), ("lemma_rank", "int"), ("lemma", "string"),
    ],
    "person_names": [("name_idx", "int"), ("name", "string")],
    "stop_words": [("word", "string")],
    "segment_dictionary": [("word", "string"), ("freq", "bigint")],
}

COMMENT_COLUMNS = [c for c, _ in SCHEMAS["comments"]]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


_RELATIONS: dict[tuple[int, str], tuple[tuple, DataFrame]] = {}


def _state(spark: SparkSession, path: str) -> tuple:
    """Size, number of files and time of the last change of a table's folder or file."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    content = system.getContentSummary(where)
    return content.getLength(), content.getFileCount(), system.getFileStatus(where).getModificationTime()


def _relation(spark: SparkSession, path: str) -> DataFrame:
    """One relation per session, path and state of the files.  Every read of a table within
    a query then shares one file index, so identical sub-plans over it (such as the
    de-duplication that several annotation branches join back to) are recognised as
    equal and their shuffle is computed once and reused.  A table whose files have
    changed is listed anew."""
    key, state = (id(spark), path), _state(spark, path)
    if _RELATIONS.get(key, (None,))[0] != state:
        _RELATIONS[key] = state, spark.read.parquet(path)
    return _RELATIONS[key][1]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared columns and types."""
    df = _relation(spark, table_path(data_dir, name))
    cols = SCHEMAS.get(name)
    if cols is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])
