"""Book interactions: author lookups, author-to-books sets, history overlap and the
five review rules with their diagnostics against ratings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators.analysis import lf_summary
from weaklabel.operators.history import group_to_sets, history_overlap, single_valued
from weaklabel.operators.labeling import REVIEW_RULE_NAMES, REVIEW_RULES, Resources, apply_rules
from weaklabel.operators.voting import count_of
from weaklabel.session import run_folder
from weaklabel.sources.tables import read_table

ROW_KEY = ["user_idx", "book_idx", "row_hash"]


def book_authors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(authors, quarantine)``: one author per book id, and ids with conflicting authors."""
    return single_valued(read_table(spark, data_dir, "books"), "book_idx", "first_author")


def distinct_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct interaction rows with ``row_hash``, the MD5 of the whole row, which
    together with (user_idx, book_idx) identifies a row."""
    rows = read_table(spark, data_dir, "interactions").distinct()
    return rows.withColumn("row_hash", F.md5(F.to_json(F.struct(*[F.col(c) for c in rows.columns]))))


def author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_idx, book_idx, row_hash, author, n_same`` per distinct interaction row."""
    authors, _ = book_authors(spark, data_dir)
    rows = distinct_interactions(spark, data_dir)
    return history_overlap(rows, ROW_KEY, "book_idx", "book_idxs", authors, "book_idx", "first_author") \
        .withColumnRenamed("first_author", "author")


def book_author_sets_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the conflicting-author quarantine and the author-to-books sets; return,
    per distinct interaction, the candidate's author and the history books sharing it."""
    out = out_dir or run_folder(spark, "book_author_sets")
    authors, quarantine = book_authors(spark, data_dir)
    quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    group_to_sets(authors, "book_idx", "first_author").write.mode("errorifexists").parquet(
        os.path.join(out, "author_books"))
    return author_overlap(spark, data_dir).select("user_idx", "book_idx", "author", "n_same")


def review_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct interaction rows with ``votes`` of the five review rules."""
    rows = distinct_interactions(spark, data_dir)
    overlap = author_overlap(spark, data_dir).select(*ROW_KEY, "n_same")
    with_overlap = rows.join(overlap, ROW_KEY)
    res = Resources(lexicon=read_table(spark, data_dir, "lexicon"))
    return apply_rules(with_overlap, REVIEW_RULES, ROW_KEY, "review_text", res)


def book_review_lf_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review rule: polarity, coverage, overlaps, conflicts and accuracy against ratings."""
    return lf_summary(review_votes(spark, data_dir), REVIEW_RULE_NAMES, gold="rating")


def book_weak_labels_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the interactions that the review rules label by majority, and a one-row report of how many
    are left out because the votes are equal; return the labelled ones as written.

    The rows left out are counted while the others are written."""
    out = out_dir or run_folder(spark, "book_weak_labels")
    liked, not_liked = (count_of(F.col("votes"), c) for c in (1, 0))
    label = F.when(liked > not_liked, 1).when(not_liked > liked, 0)
    undecided = Observation("undecided interactions")
    rows = review_votes(spark, data_dir).select("user_idx", "book_idx", "votes", label.alias("weak_label"), "rating")
    path = os.path.join(out, "labels")
    rows.observe(undecided, F.count_if(F.col("weak_label").isNull()).alias("n_left_out")).where(
        F.col("weak_label").isNotNull()).write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(undecided.get["n_left_out"],)], "n_left_out bigint").coalesce(1) \
        .write.mode("errorifexists").json(os.path.join(out, "left_out"))
    return spark.read.parquet(path)
