"""Spam-rule queries over the de-duplicated comment dump.

Every query here reads ``comments`` (plus ``lexicon`` and ``person_names``
where a rule needs them), removes re-scraped repeats, applies the ten spam
rules and derives a diagnostic or a label table from the votes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators import analysis
from weaklabel.operators.dedup import label_agreeing
from weaklabel.operators.labeling import SPAM_RULE_NAMES
from weaklabel.operators.lexicon import add_sentiment
from weaklabel.operators.metrics import bin_grid, classification_metrics as metrics_of, equal_width_bins, \
    explicit_bins
from weaklabel.operators.voting import majority_proba as majority_proba_col
from weaklabel.plans.comments import (
    clean_comments, comment_resources, comment_votes, raw_comments, with_majority_counts,
    with_row_sentiment,
)
from weaklabel.session import run_folder


def spam_vote_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comment: ``comment_id, label, votes`` (ten spam-rule votes)."""
    return comment_votes(spark, data_dir).select("comment_id", "label", "votes")


def spam_vote_matrix_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vote table, the quarantine of conflicting comment ids and the rule
    names in vote order; return the written vote table."""
    out = out_dir or run_folder(spark, "spam_vote_matrix")
    clean, quarantine = clean_comments(spark, data_dir)
    quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    spam_vote_matrix(spark, data_dir).write.mode("errorifexists").parquet(os.path.join(out, "votes"))
    spark.createDataFrame([(j, n) for j, n in enumerate(SPAM_RULE_NAMES)], "j int, rule string") \
        .coalesce(1).write.mode("errorifexists").json(os.path.join(out, "rules"))
    return spark.read.parquet(os.path.join(out, "votes"))


def spam_lf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: polarity, coverage, overlaps, conflicts and accuracy against gold."""
    return analysis.lf_summary(comment_votes(spark, data_dir), SPAM_RULE_NAMES, gold="label")


def majority_labels(spark: SparkSession, data_dir: str, keep_helpers: bool = False) -> DataFrame:
    """All comments with ``n_spam, n_ham, weak_label`` (-1 on ties) and majority ``probs``;
    ``keep_helpers`` keeps the rules' helper columns (such as ``polarity``)."""
    v = with_majority_counts(comment_votes(spark, data_dir, keep_helpers=keep_helpers))
    return v.withColumn(
        "weak_label",
        F.when(F.col("n_spam") > F.col("n_ham"), 1).when(F.col("n_ham") > F.col("n_spam"), 0).otherwise(-1),
    ).withColumn("probs", majority_proba_col(F.col("votes")))


def spam_majority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard weak labels by majority of the ten rules; tied comments are left out."""
    return majority_labels(spark, data_dir).where(F.col("weak_label") >= 0).select(
        "comment_id", "n_spam", "n_ham", "weak_label", "probs", F.col("label").alias("gold"))


def spam_majority_labels_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labeled table and a one-row report of how many comments abstained (tied),
    which are counted while the table is written."""
    out = out_dir or run_folder(spark, "spam_majority_labels")
    tied = Observation("tied comments")
    labels = majority_labels(spark, data_dir).observe(tied, F.count_if(F.col("weak_label") < 0).alias("n_abstained"))
    path = os.path.join(out, "labels")
    labels.where(F.col("weak_label") >= 0).select(
        "comment_id", "n_spam", "n_ham", "weak_label", "probs", F.col("label").alias("gold")).write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(tied.get["n_abstained"],)], "n_abstained bigint").coalesce(1) \
        .write.mode("errorifexists").json(os.path.join(out, "abstained"))
    return spark.read.parquet(path)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of majority-vote labels against gold."""
    labeled = spam_majority_labels(spark, data_dir).where(F.col("gold").isNotNull())
    return metrics_of(labeled, "gold", "weak_label")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each gold class (NULL included) over ids whose rows agree on the label."""
    ids = label_agreeing(raw_comments(spark, data_dir).select("comment_id", "label"), "comment_id", "label")
    counts = ids.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = ids.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.try_divide(F.col("n"), total).cast("double"))


def lf_label_buckets(spark: SparkSession, data_dir: str, rule: str = "check_out") -> DataFrame:
    """Comment counts per (gold, vote of one rule)."""
    v = comment_votes(spark, data_dir)
    return analysis.label_buckets(v, F.col("label"), analysis.rule_vote(v, SPAM_RULE_NAMES, rule),
                                  "gold", "vote")


def lf_pair_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment counts per ordered pair of rules and pair of votes."""
    return analysis.pair_buckets(comment_votes(spark, data_dir), SPAM_RULE_NAMES)


def rows_with_vote(spark: SparkSession, data_dir: str, rule: str = "link", vote: int = 1) -> DataFrame:
    """Comments on which ``rule`` cast ``vote``."""
    v = comment_votes(spark, data_dir)
    return v.where(analysis.rule_vote(v, SPAM_RULE_NAMES, rule) == vote).select("comment_id", "text", "label")


def vote_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of comments by number of non-abstaining votes, 0 to 10."""
    return analysis.vote_count_distribution(comment_votes(spark, data_dir), len(SPAM_RULE_NAMES))


def majority_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment, equal probability mass on the classes tied for most votes."""
    return comment_votes(spark, data_dir).select("comment_id", majority_proba_col(F.col("votes")).alias("probs"))


def filter_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments on which at least one rule votes, ties kept, with majority probabilities."""
    v = comment_votes(spark, data_dir)
    return v.where(F.array_max("votes") >= 0).select(
        "comment_id", "votes", majority_proba_col(F.col("votes")).alias("probs"))


def vote_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence rates of all pairs of (rule, vote) indicators."""
    return analysis.vote_moments(comment_votes(spark, data_dir), SPAM_RULE_NAMES)


def error_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold spam comments whose majority spam probability is below one half."""
    v = comment_votes(spark, data_dir)
    p = majority_proba_col(F.col("votes"))[1]
    return v.where((F.col("label") == 1) & (p < 0.5)).select("comment_id", "text", p.alias("p_spam"))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of majority P(spam) over its observed range, zero-filled."""
    v = comment_votes(spark, data_dir).select(majority_proba_col(F.col("votes"))[1].alias("p"))
    binned, lo, w = equal_width_bins(v, "p", 10)
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bin_grid(spark.range(1).select(), 10)
    return grid.join(counts, "bin", "left").select(
        "bin", (lo + F.col("bin") * w).alias("lo_edge"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def score_histogram(spark: SparkSession, data_dir: str, score: str = "polarity",
                    edges: list[float] | None = None) -> DataFrame:
    """Comment ``score`` (polarity or subjectivity) counts per gold class on ten
    shared equal-width bins over the observed range, or on explicit ``edges``."""
    clean, _ = clean_comments(spark, data_dir)
    rows = clean.where(F.col("text").isNotNull() & F.col("label").isNotNull()).select("comment_id", "text", "label")
    scored = add_sentiment(rows, ["comment_id"], "text", comment_resources(spark, data_dir).lexicon)
    if edges is not None:
        binned = explicit_bins(scored, score, edges)
        n_bins = len(edges) - 1
        edge_of = F.element_at(F.array(*[F.lit(float(e)) for e in edges[:-1]]), F.col("bin") + 1)
    else:
        binned, lo, w = equal_width_bins(scored, score, 10)
        n_bins = 10
        edge_of = lo + F.col("bin") * w
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bin_grid(binned.select("label").distinct(), n_bins)
    return grid.join(counts, ["label", "bin"], "left").select(
        "label", "bin", edge_of.alias("lo_edge"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def rule_removal_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each spam rule adds: coverage and accuracy of the majority vote without it."""
    return analysis.removal_report(comment_votes(spark, data_dir), SPAM_RULE_NAMES)


def keyword_rule_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and phrases worth a rule: how many comments hold each, how well it predicts the class,
    and on how many of them no present rule votes."""
    return analysis.term_report(comment_votes(spark, data_dir))


def author_spam_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: comments, majority-spam comments, gold spam comments and videos reached.

    Authors are skewed (one account is very active); the aggregate combines
    map-side, so a hot author costs one partial row per partition.  Distinct
    videos are counted exactly by first reducing to (author, video) pairs.
    """
    v = with_majority_counts(comment_votes(spark, data_dir)).where(F.col("author").isNotNull())
    per_video = v.groupBy("author", "video").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("n_spam") > F.col("n_ham")).alias("w"),
        F.count_if(F.col("label") == 1).alias("g"),
    )
    return per_video.groupBy("author").agg(
        F.sum("c").cast("bigint").alias("n_comments"), F.sum("w").cast("bigint").alias("n_weak_spam"),
        F.sum("g").cast("bigint").alias("n_gold_spam"), F.count(F.lit(1)).cast("bigint").alias("n_videos"),
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity and subjectivity of every comment row (repeats kept)."""
    rows = raw_comments(spark, data_dir).select("comment_id", "text")
    return with_row_sentiment(spark, data_dir, rows).select("comment_id", "polarity", "subjectivity")
