"""The summed character-distance classifier over cleaned comments.

Cleaned comments with gold, one per id, are ordered by id.  The classifier trains on the
first four fifths and judges all others.  Its running tally, which predicts anew after
every training row, takes the first ``n_test`` rows as test rows and the next ``n_train`` as
training rows; only those are ever ranked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weaklabel.session import checkpointed
from weaklabel.operators.features import dense_index
from weaklabel.operators.kmeans import clusters, unit_vectors
from weaklabel.operators.neighbours import nearest_texts
from weaklabel.operators.similarity import MEASURES, char_counts, group_distances, running_confusion, summed_distance_confusion
from weaklabel.plans.features import cleaned_comment_rows

N_TEST, N_TRAIN = 300, 1200


def _labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_comment_rows(spark, data_dir).where(F.col("label").isin(0, 1) & F.col("comment_id").isNotNull())


def _one_per_id(rows: DataFrame) -> DataFrame:
    """Each id's row with the smallest posted_at (NULL last), then smallest text, label and video."""
    order = F.struct(F.col("posted_at").isNull().alias("_null_ts"), "posted_at", "text", "label", "video")
    return rows.groupBy("comment_id").agg(F.min_by(F.struct("text", "label", "video"), order).alias("_r"))


def numbered_rows(spark: SparkSession, data_dir: str, n_test: int = N_TEST, n_train: int = N_TRAIN) -> DataFrame:
    """``row_no, comment_id, gold, text, counts, role`` for the first n_test + n_train
    labelled comment ids."""
    rows = _labelled_rows(spark, data_dir)
    rows = rows.join(rows.select("comment_id").distinct().orderBy("comment_id").limit(n_test + n_train), "comment_id", "left_semi")
    one = _one_per_id(rows)
    numbered = one.withColumn("row_no", F.row_number().over(Window.orderBy("comment_id")).cast("bigint"))
    return numbered.select(
        "row_no", "comment_id", F.col("_r.label").alias("gold"), F.col("_r.text").alias("text"),
        char_counts(F.col("_r.text")).alias("counts"),
        F.when(F.col("row_no") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("role"))


def _split(spark: SparkSession, data_dir: str, n_test: int, n_train: int):
    rows = checkpointed(numbered_rows(spark, data_dir, n_test, n_train))
    train = rows.where(F.col("role") == "train").orderBy("row_no").select("gold", "counts").collect()
    counts = np.array([r.counts for r in train], dtype=float).reshape(len(train), -1)
    labels = np.array([r.gold for r in train], dtype=int)
    return rows.where(F.col("role") == "test"), counts, labels


def comment_distance_classifier_job(spark: SparkSession, data_dir: str, combine: str = "sum") -> DataFrame:
    """Confusion matrix per measure of the summed-distance classifier on the last fifth of
    the labelled ids, trained on all before them (``combine="mean"`` compares mean distances
    instead)."""
    rows = checkpointed(_one_per_id(_labelled_rows(spark, data_dir)).select(
        "comment_id", F.col("_r.label").alias("gold"), char_counts(F.col("_r.text")).alias("counts")))
    n_train = rows.count() * 4 // 5
    last = dense_index(rows, "comment_id").where(F.col("idx") == n_train - 1).first()
    trains = F.col("comment_id") <= last.comment_id if last else F.lit(False)
    return _zero_filled(spark, summed_distance_confusion(rows.where(~trains), rows.where(trains), combine=combine))


def video_distance_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video, how far apart its labelled comments are in characters: mean cosine distances over
    all pairs of spam comments, of ham comments, and of one of each."""
    rows = _one_per_id(_labelled_rows(spark, data_dir)).select(
        F.col("_r.video").alias("video"), F.col("_r.label").alias("gold"), char_counts(F.col("_r.text")).alias("counts"))
    means = ["spam_spam", "ham_ham", "spam_ham"]
    return group_distances(rows, "video").withColumns({c: F.round(c, 6) for c in means})


def _one_text_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """``comment_id, text``: each comment's smallest cleaned text, labelled or not."""
    rows = cleaned_comment_rows(spark, data_dir).where(F.col("comment_id").isNotNull())
    return rows.groupBy("comment_id").agg(F.min("text").alias("text"))


def comment_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment, the five other comments most like it in characters, to spot copied spam and
    doubtful labels."""
    return nearest_texts(_one_text_per_id(spark, data_dir), "comment_id", "text")


def comment_clusters_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``comment_id, cluster``: comments grouped by k-means on their character counts, scaled to length
    one, to see which kinds there are before writing rules.  No label is looked at."""
    points = _one_text_per_id(spark, data_dir).select("comment_id", unit_vectors(char_counts(F.col("text"))).alias("features"))
    return clusters(checkpointed(points), k).select("comment_id", "cluster")


def _zero_filled(spark: SparkSession, tally: DataFrame) -> DataFrame:
    cells = spark.createDataFrame([(m, g, p) for m in MEASURES for g in (0, 1) for p in (0, 1)],
                                  "measure string, gold int, pred int")
    return cells.join(tally, ["measure", "gold", "pred"], "left").select(
        "measure", "gold", "pred", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def running_distance_confusion(spark: SparkSession, data_dir: str, n_test: int = N_TEST,
                               n_train: int = N_TRAIN) -> DataFrame:
    """The tally over every (test row, training prefix) of running-sum predictions."""
    test, counts, labels = _split(spark, data_dir, n_test, n_train)
    return _zero_filled(spark, running_confusion(test, counts, labels))
