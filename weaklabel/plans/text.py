"""Table-wide text annotation: tokens with tags, person-name spans and synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.functions.text import TAG_TOKEN_RE
from weaklabel.operators.lexicon import mention_spans, token_spans
from weaklabel.operators.thesaurus import primary_synonyms, synonym_sets as synonym_sets_of
from weaklabel.plans.comments import raw_comments
from weaklabel.sources.tables import read_table


def _distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (comment_id, text) with non-NULL text, and the MD5 of the text."""
    return (raw_comments(spark, data_dir).where(F.col("text").isNotNull()).select("comment_id", "text")
            .distinct().withColumn("text_hash", F.md5(F.col("text"))))


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation tokens with offsets and the lexicon tag of each."""
    spans = token_spans(_distinct_texts(spark, data_dir), ["comment_id", "text_hash"], "text", TAG_TOKEN_RE)
    tags = read_table(spark, data_dir, "lexicon").where(F.col("pos").isNotNull()).select(
        F.col("word").alias("_w"), "pos")
    return spans.withColumn("_w", F.lower("token")).join(tags, "_w", "left").select(
        "comment_id", "text_hash", "idx", "start", "end", "token", "pos")


def person_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of listed person names in comment text; overlaps keep the longer, then the earlier."""
    names = read_table(spark, data_dir, "person_names")
    return mention_spans(_distinct_texts(spark, data_dir), ["comment_id", "text_hash"], "text", names)


def synonym_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thesaurus word, the sorted synonyms over all its senses and tags."""
    return synonym_sets_of(read_table(spark, data_dir, "thesaurus"))


def primary_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (word, tag), the first lemma of the first sense when it is not the word itself."""
    return primary_synonyms(read_table(spark, data_dir, "thesaurus"))
