"""Mail-corpus jobs: segmentation, term statistics and naive Bayes / SVM classifiers.

Lines of two mail files are documents; the file decides the class (1 ham,
0 spam).  A line is held out for testing when the first 8 hex digits of
MD5('split:' + line_id) fall below 10% of 2^32.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weaklabel.functions.hashing import TWO_32, hex_int, md5_int
from weaklabel.operators.naive_bayes import fit_bernoulli_nb, frequent_vocab, predict_bernoulli_nb
from weaklabel.operators.segment import clean_word_list, filtered_tokens, joined_tokens, segment_text as seg_text
from weaklabel.session import checkpointed, run_folder
from weaklabel.sources.files import read_labeled_lines
from weaklabel.sources.tables import read_table

HAM_FILE, SPAM_FILE = "ham_mail.utf8", "spam_mail.utf8"
TEST_SHARE = 0.1
CURVE_SIZES = [1000, 2000, 4000, 6000, 8000, 9000]


def mail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with ``class`` (1 ham, 0 spam) and ``is_test``."""
    return with_class(read_table(spark, data_dir, "mail_lines"))


def with_class(lines: DataFrame) -> DataFrame:
    """Adds ``class``, which the file decides, and ``is_test``."""
    cls = F.when(F.col("source_file") == HAM_FILE, 1).when(F.col("source_file") == SPAM_FILE, 0)
    test = md5_int(F.concat(F.lit("split:"), F.col("line_id").cast("string"))) < F.lit(TEST_SHARE * TWO_32)
    return lines.withColumn("class", cls.cast("int")).withColumn("is_test", test)


def labelled_mail(spark: SparkSession, ham: str, spam: str) -> DataFrame:
    """Every line of the raw mail files with its class and split, under a key that survives any
    re-cutting of the files."""
    rows = read_labeled_lines(spark, {ham: 1, spam: 0})
    split = F.when(hex_int(F.col("doc_key")) < F.lit(TEST_SHARE * TWO_32), "test").otherwise("train")
    return rows.select("doc_key", "source_file", "copy", F.col("label").alias("class"), split.alias("split"), "text")


def _resources(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "segment_dictionary"), read_table(spark, data_dir, "stop_words")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list as a clean set: trimmed, blanks dropped, case kept."""
    return clean_word_list(read_table(spark, data_dir, "stop_words"))


def segment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each mail line, with its 0-based index."""
    dictionary, _ = _resources(spark, data_dir)
    return seg_text(read_table(spark, data_dir, "mail_lines"), "line_id", "text", dictionary)


def mail_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, source_file, class, tokens``: kept tokens joined by one space."""
    dictionary, stops = _resources(spark, data_dir)
    lines = mail_lines(spark, data_dir)
    toks = joined_tokens(lines, "line_id", "text", dictionary, stops)
    return lines.select("line_id", "source_file", "class").join(toks, "line_id")


def mail_segment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the segmented table and return it as written."""
    out = os.path.join(out_dir or run_folder(spark, "mail_segment"), "segmented")
    mail_segment_rows(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def line_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc, cls, is_test, term, tf``: kept-token counts per line."""
    return terms_of(mail_lines(spark, data_dir), *_resources(spark, data_dir))


def terms_of(lines: DataFrame, dictionary: DataFrame, stops: DataFrame) -> DataFrame:
    """``line_terms`` of any lines with class and ``is_test``."""
    toks = filtered_tokens(lines, "line_id", "text", dictionary, stops)
    tf = toks.groupBy("line_id", F.col("token").alias("term")).agg(F.count(F.lit(1)).cast("int").alias("tf"))
    return tf.join(lines.select("line_id", "class", "is_test"), "line_id").select(
        F.col("line_id").alias("doc"), F.col("class").alias("cls"), "is_test", "term", "tf")


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms whose total count over all lines exceeds five, with line counts."""
    t = line_terms(spark, data_dir)
    return t.groupBy("term").agg(F.sum("tf").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("n_lines")) \
        .where(F.col("n") > 5)


def top_terms_by_class(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """The ``k`` most frequent terms of each class (ties by term), with ranks from 1."""
    t = line_terms(spark, data_dir)
    counts = t.groupBy(F.col("cls").alias("class"), "term").agg(F.sum("tf").cast("bigint").alias("n"))
    return top_k_per_group(counts, "class", k)


def top_k_per_group(counts: DataFrame, group: str, k: int, salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``n`` descending, ties by ``term``.

    With few groups a plain per-group window would sort each group in one task.
    Instead each group is split into ``salt_buckets`` sub-groups by term hash;
    only each sub-group's top k can reach the group's top k, so the final rank
    runs over at most ``salt_buckets * k`` rows per group.
    """
    order = [F.col("n").desc(), F.col("term")]
    salted = counts.withColumn("_s", F.pmod(F.xxhash64("term"), F.lit(salt_buckets)))
    cand = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_s").orderBy(*order))) \
        .where(F.col("_r") <= k)
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "term", "n")


def documents_of(lines: DataFrame) -> DataFrame:
    """``_g, doc, cls`` of lines: the documents of a single model."""
    return lines.select(F.lit(0).alias("_g"), F.col("line_id").alias("doc"), F.col("class").alias("cls"))


def fit_filter(lines: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Vocabulary, term weights and class bases of the naive Bayes model of the training lines."""
    train_terms = terms.where(~F.col("is_test")).withColumn("_g", F.lit(0))
    vocab = frequent_vocab(train_terms, ["_g"])
    return vocab, *fit_bernoulli_nb(train_terms, documents_of(lines.where(~F.col("is_test"))), vocab, ["_g"])


def mail_naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of Bernoulli naive Bayes fitted on the training lines."""
    lines = mail_lines(spark, data_dir)
    terms = checkpointed(line_terms(spark, data_dir))
    train_docs, test_docs = documents_of(lines.where(~F.col("is_test"))), documents_of(lines.where(F.col("is_test")))
    vocab, weights, base = fit_filter(lines, terms)
    preds = predict_bernoulli_nb(terms.where(F.col("is_test")), test_docs, weights, base, ["_g"])
    acc = preds.agg(F.count(F.lit(1)).alias("n_test"),
                    F.count_if(F.col("pred") == F.col("cls")).alias("n_correct"))
    n_train = train_docs.agg(F.count(F.lit(1))).scalar()
    n_terms = vocab.agg(F.count(F.lit(1))).scalar()
    return acc.select(n_train.cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"),
                      n_terms.cast("bigint").alias("n_terms"), F.col("n_correct").cast("bigint"),
                      F.try_divide(F.col("n_correct"), F.col("n_test")).cast("double").alias("accuracy"))


def mail_learning_curve_job(spark: SparkSession, data_dir: str, sizes: list[int] = CURVE_SIZES) -> DataFrame:
    """Naive Bayes test accuracy for nested training subsets of the given sizes.

    The subset of size s is the s training lines with the smallest
    MD5('curve:' + line_id) (ties by line_id).  Only the largest size is ever
    ranked (a distributed top-n bounded by the largest size); each ranked line
    then joins every subset it belongs to, and all models are fitted and
    scored together.
    """
    lines = mail_lines(spark, data_dir)
    terms = checkpointed(line_terms(spark, data_dir))
    top = max(sizes)
    train = lines.where(~F.col("is_test")).select("line_id", "class")
    key = md5_int(F.concat(F.lit("curve:"), F.col("line_id").cast("string")))
    ranked = (train.orderBy(key, F.col("line_id")).limit(top)
              .withColumn("_r", F.row_number().over(Window.orderBy(key, F.col("line_id")))))
    n_train = train.agg(F.count(F.lit(1))).scalar()
    size_arr = F.array(*[F.lit(s) for s in sizes])
    members = ranked.select("line_id", "class", "_r", F.explode(size_arr).alias("train_size")).where(
        F.col("_r") <= F.col("train_size"))
    train_docs = members.select("train_size", F.col("line_id").alias("doc"), F.col("class").alias("cls"))
    train_terms = terms.where(~F.col("is_test")).join(
        train_docs.select("train_size", "doc"), "doc")
    vocab = frequent_vocab(train_terms, ["train_size"])
    weights, base = fit_bernoulli_nb(train_terms, train_docs, vocab, ["train_size"])
    test_docs = lines.where(F.col("is_test")).select(
        F.explode(size_arr).alias("train_size"), F.col("line_id").alias("doc"), F.col("class").alias("cls"))
    preds = predict_bernoulli_nb(terms.where(F.col("is_test")), test_docs, weights, base, ["train_size"])
    acc = preds.groupBy("train_size").agg(
        F.try_divide(F.count_if(F.col("pred") == F.col("cls")), F.count(F.lit(1))).cast("double").alias("accuracy"))
    return acc.select(F.col("train_size").cast("int"),
                      F.least(F.col("train_size").cast("bigint"), n_train.cast("bigint")).alias("n_used"),
                      "accuracy")
