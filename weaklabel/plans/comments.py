"""Shared loading of the comment dump: de-duplication and the ten spam-rule votes.

Re-scraped comments repeat their ``comment_id``.  Exact repeats count once;
ids whose rows differ are quarantined and left out of every vote-based result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators.dedup import agreeing_rows
from weaklabel.operators.lexicon import add_sentiment
from weaklabel.operators.labeling import SPAM_RULES, LabelingRule, Resources, apply_rules
from weaklabel.sources.tables import read_table


def raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


def clean_comments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: one row per comment_id whose rows agree, and the ids that conflict.

    The id is never NULL; saying so explicitly gives every use of the clean table
    the same plan, so the de-duplication shuffle is computed once and reused by
    the annotation branches that join back to it."""
    raw = raw_comments(spark, data_dir).where(F.col("comment_id").isNotNull())
    return agreeing_rows(raw, "comment_id")


def comment_resources(spark: SparkSession, data_dir: str) -> Resources:
    return Resources(lexicon=read_table(spark, data_dir, "lexicon"),
                     names=read_table(spark, data_dir, "person_names"))


def with_row_sentiment(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Adds ``polarity`` and ``subjectivity`` to comment rows whose ids may repeat.

    Rows are told apart by id and a hash of the text, so no shuffle is keyed by text and a
    text that many comments share spreads over their ids.  Exact repeats share their scores."""
    keyed = rows.withColumns({"_id": F.coalesce("comment_id", F.lit(0)), "_hash": F.xxhash64("text")})
    return add_sentiment(keyed, ["_id", "_hash"], "text", read_table(spark, data_dir, "lexicon")).drop("_id", "_hash")


def comment_votes(spark: SparkSession, data_dir: str, rules: list[LabelingRule] = SPAM_RULES,
                  keep_helpers: bool = False) -> DataFrame:
    """Clean comments with a ``votes`` column of the given rules (default: the ten spam rules)."""
    clean, _ = clean_comments(spark, data_dir)
    return apply_rules(clean, rules, ["comment_id"], "text", comment_resources(spark, data_dir),
                       keep_helpers=keep_helpers)


def with_majority_counts(df: DataFrame) -> DataFrame:
    """Adds ``n_spam`` and ``n_ham``: the number of votes 1 and 0."""
    return df.withColumn("n_spam", F.size(F.filter("votes", lambda v: v == 1))).withColumn(
        "n_ham", F.size(F.filter("votes", lambda v: v == 0)))
