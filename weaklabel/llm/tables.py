"""Corpus tables, and intermediate results kept as Parquet in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weaklabel.session import run_folder


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, what: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    It cuts lineage, so that a lost executor costs no recomputation, and gives the
    planner the true size: small results are broadcast by its own threshold and large
    ones are shuffled.
    """
    path = run_folder(df.sparkSession, what)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
