"""Comment splits, samples, cleaned exports and bag-of-words features."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weaklabel.functions.text import clean_text, same_text
from weaklabel.operators import features
from weaklabel.operators.sampling import assign_splits, drawn
from weaklabel.plans.comments import clean_comments, raw_comments
from weaklabel.session import run_folder
from weaklabel.sources.files import read_comments_csv, write_csv


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments with ``split`` (train, dev, valid, test by keyed hash); gold hidden on train."""
    clean, _ = clean_comments(spark, data_dir)
    return assign_splits(clean, "comment_id").select(
        "comment_id", "split", "author", "posted_at", "text", "video", "label")


def split_leak_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out comments whose text, but for case and white space, also stands in a training comment,
    with the number of those.  Writes the held-out splits without them."""
    out = out_dir or run_folder(spark, "split_leak")
    rows = load_splits(spark, data_dir).withColumn("_same", F.md5(same_text(F.col("text"))))
    held = F.col("split") != "train"
    train = rows.where(~held & F.col("_same").isNotNull()).groupBy("_same").agg(F.count(F.lit(1)).alias("n_train"))
    path = os.path.join(out, "leaks")
    rows.where(held).join(train, "_same").select("comment_id", "split", "n_train").write.mode("errorifexists").parquet(path)
    leaks = spark.read.parquet(path)
    rows.where(held).drop("_same").join(leaks, "comment_id", "left_anti").write.mode("errorifexists").partitionBy("split").parquet(
        os.path.join(out, "held_out"))
    return leaks


def sample_n(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, count)`` distinct comments at random, the same for the same seed.

    Ids are drawn, not rows, so a re-scraped comment is not more likely to be drawn than others;
    only rows of drawn ids move, and each id keeps its smallest whole row."""
    rows = raw_comments(spark, data_dir).where(F.col("comment_id").isNotNull())
    others = [c for c in rows.columns if c != "comment_id"]
    chosen = rows.where(drawn(rows.select("comment_id").distinct(), "comment_id", n, "sample", seed))
    return chosen.groupBy("comment_id").agg(F.min(F.struct(*others)).alias("_r")).select("comment_id", "_r.*")


def _feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments with non-NULL text: the rows every feature table has."""
    clean, _ = clean_comments(spark, data_dir)
    return clean.where(F.col("text").isNotNull())


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram counts per comment."""
    return features.term_counts(_feature_rows(spark, data_dir), "comment_id", "text", ngram_max=2)


def vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of the unigrams of training comments, in binary term order."""
    train = load_splits(spark, data_dir).where((F.col("split") == "train") & F.col("text").isNotNull())
    terms = features.term_counts(train, "comment_id", "text", ngram_max=1)
    return features.dense_index(terms, "term")


def vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse unigram-count vectors of every comment over the training vocabulary."""
    rows = _feature_rows(spark, data_dir)
    counts = features.term_counts(rows, "comment_id", "text", ngram_max=1)
    return features.vectorize(rows, counts, vocabulary_index(spark, data_dir), "comment_id")


def token_id_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length arrays of hashed token ids per comment, for sequence models."""
    return _feature_rows(spark, data_dir).select("comment_id", features.token_id_sequence(F.col("text")).alias("ids"))


def cleaned_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment rows (repeats kept) with cleaned text; NULL and emptied texts dropped."""
    rows = raw_comments(spark, data_dir)
    return rows.withColumn("text", clean_text(F.col("text"))).where(
        F.col("text").isNotNull() & (F.col("text") != ""))


def _checksum(df: DataFrame) -> list[Column]:
    """Order-independent multiset fingerprint: row count and two sums of row hashes."""
    cols = [F.col(c) for c in df.columns]
    return [F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
            F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2")]


def comment_csv_cleaning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned comments as headered CSV with every field quoted, read the CSV
    back and check that it holds exactly the rows written; return the rows read.

    The rows are summed up while they are written, so comments are read and cleaned once."""
    out = os.path.join(out_dir or run_folder(spark, "comment_csv_cleaning"), "comments_csv")
    cleaned = cleaned_comment_rows(spark, data_dir)
    written = Observation()
    write_csv(cleaned.observe(written, *_checksum(cleaned)), out)
    back = read_comments_csv(spark, out, cleaned.schema)
    if back.agg(*_checksum(back)).first().asDict() != written.get:
        raise RuntimeError(f"CSV read back from {out} differs from the rows written")
    return back
