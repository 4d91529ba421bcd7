"""From raw documents to a training mix.

Every stage takes the documents that the one before kept and returns documents with the same
columns.  ``run`` writes each stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.llm import decontaminate, language, mixing, repeats, simhash
from weaklabel.llm.tables import corpus_table, unused, written


# Languages of the training mix.
LANGUAGES = ("de", "en", "es", "fr")


def wanted_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are found to be in one of ``LANGUAGES``, whatever they are labelled;
    texts without a letter go.

    Where no document has a language to learn from, all other texts stay."""
    models = language.train(docs)
    if not models:
        return docs.where(language.has_letter(F.col("text")))
    names = unused(docs, "lang_pred"), unused(docs, "score")
    judged = language.with_language(docs, models, names=names)
    return judged.where(F.col(names[0]).isin(*LANGUAGES)).drop(*names)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that occur more than once; documents with nothing left go."""
    cut = repeats.with_repeats_cut(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.coalesce(F.trim("text"), F.lit("")) != "")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate.without_benchmark_documents(docs, corpus_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins out each source to its part of the mix."""
    return mixing.mixed(docs)


STAGES = [
    ("wanted_languages", wanted_languages),
    ("one_of_near_duplicates", one_of_near_duplicates),
    ("without_repeated_passages", without_repeated_passages),
    ("without_benchmarks", without_benchmarks),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
