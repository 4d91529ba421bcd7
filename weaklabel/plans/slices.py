"""Slice monitoring of the comment data: membership, per-slice rows, per-slice
scores of the majority vote and per-slice training targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators.lexicon import add_sentiment
from weaklabel.operators.metrics import f1_of
from weaklabel.operators.slicing import SLICE_NAMES, apply_slices, needs_polarity, slice_column, \
    slice_membership_rows
from weaklabel.plans.comments import clean_comments, comment_resources, raw_comments, with_row_sentiment
from weaklabel.plans.spam import majority_labels


def apply_sfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership of every comment row (repeats kept) in the six monitored slices."""
    rows = with_row_sentiment(spark, data_dir, raw_comments(spark, data_dir).select("comment_id", "text"))
    return apply_slices(rows).select("comment_id", *SLICE_NAMES)


def slice_rows(spark: SparkSession, data_dir: str, slice: str = "short_link") -> DataFrame:
    """All comment rows (repeats kept, columns unchanged) that belong to ``slice``."""
    rows = raw_comments(spark, data_dir)
    cols = rows.columns
    if needs_polarity([slice]):
        rows = with_row_sentiment(spark, data_dir, rows).withColumnRenamed("polarity", "_polarity")
    return rows.where(slice_column(slice)).select(*cols)


def slice_scores(labeled: DataFrame, gold: str = "gold", pred: str = "pred",
                 names: list[str] = SLICE_NAMES, by: list[str] | None = None) -> DataFrame:
    """``[by...], slice, n, accuracy, f1``: one row per slice plus ``overall`` (per
    ``by`` group), from one aggregate pass (counts per slice are columns, so only
    partial counts are shuffled)."""
    by = by or []
    g, p = F.col(gold), F.col(pred)
    scopes = [("overall", F.lit(True))] + [(n, F.col(n)) for n in names]
    aggs = []
    for i, (_, inside) in enumerate(scopes):
        aggs += [F.count_if(inside).alias(f"n{i}"), F.count_if(inside & (g == p)).alias(f"ok{i}"),
                 F.count_if(inside & (g == 1) & (p == 1)).alias(f"tp{i}"),
                 F.count_if(inside & (g != 1) & (p == 1)).alias(f"fp{i}"),
                 F.count_if(inside & (g == 1) & (p != 1)).alias(f"fn{i}")]
    a = labeled.groupBy(*by).agg(*aggs)
    rows = []
    for i, (name, _) in enumerate(scopes):
        tp, fp, fn = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")
        prec = F.try_divide(tp, tp + fp).cast("double")
        rec = F.try_divide(tp, tp + fn).cast("double")
        rows.append(F.struct(F.lit(name).alias("slice"), F.col(f"n{i}").cast("bigint").alias("n"),
                             F.try_divide(F.col(f"ok{i}"), F.col(f"n{i}")).cast("double").alias("accuracy"),
                             f1_of(prec, rec).alias("f1")))
    return a.select(*by, F.inline(F.array(*rows)))


def slice_scores_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and F1 of the majority vote per slice and overall, on comments with
    gold and a non-tied majority."""
    labeled = majority_labels(spark, data_dir, keep_helpers=True).where(
        F.col("label").isNotNull() & (F.col("weak_label") >= 0))
    scored = apply_slices(labeled.select(F.col("label").alias("gold"), F.col("weak_label").alias("pred"),
                                         "text", "polarity"))
    return slice_scores(scored)


def slice_task_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment and slice (plus ``base``): ``in_slice`` 0/1 and the class target,
    the gold label inside the slice and -1 outside."""
    clean, _ = clean_comments(spark, data_dir)
    scored = add_sentiment(clean.select("comment_id", "text", "label"), ["comment_id"], "text",
                           comment_resources(spark, data_dir).lexicon)
    return slice_membership_rows(apply_slices(scored), ["comment_id", "label"]).select(
        "comment_id", "slice", "in_slice",
        F.when(F.col("in_slice") == 1, F.col("label")).otherwise(F.lit(-1)).cast("int").alias("class_target"))
