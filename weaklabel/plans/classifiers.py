"""Classifiers trained on weak labels of the comment data and on the mail corpus.

Comments are split by keyed hash (train gold hidden).  Training labels come
from the rules: majority votes (hard) or label-model probabilities (soft, as
class copies weighted by probability).  Models are scored on gold of the
held-out splits.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators import models
from weaklabel.operators.lexicon import add_sentiment
from weaklabel.operators.naive_bayes import frequent_vocab
from weaklabel.operators.perceptron import fit_perceptron
from weaklabel.operators.sampling import split_by_hash
from weaklabel.operators.slicing import SLICE_NAMES, apply_slices
from weaklabel.plans.comments import comment_resources
from weaklabel.plans.label_model import fit_on_votes
from weaklabel.operators.labeling import SPAM_RULE_NAMES
from weaklabel.plans.mail import line_terms, mail_lines
from weaklabel.plans.slices import slice_scores
from weaklabel.plans.spam import majority_labels
from weaklabel.session import checkpointed, run_folder

# Early stopping: iteration budgets tried in order, and how many may fail to improve.
ITERATION_BUDGETS = [1, 2, 4, 8, 16, 32, 64, 128]
PATIENCE = 2
# Columns of the perceptron, whose every column has a weight for each hidden unit.
MLP_FEATURES = 1 << 12


def weak_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments with ``split``, ``gold`` (NULL on train), ``votes``, ``weak_label``
    (-1 on ties) and majority ``probs``; computed once, so that everything fitted and
    scored on them reads the result."""
    m = majority_labels(spark, data_dir).withColumn("split", split_by_hash(F.col("comment_id")))
    return checkpointed(m.withColumn("gold", F.when(F.col("split") == "train", F.lit(None)).otherwise(F.col("label")).cast("int")))


def _metrics_row(spark: SparkSession, name: str, n_train: int, pred: DataFrame) -> DataFrame:
    a = pred.agg(F.count(F.lit(1)).alias("n_test"), models.accuracy_of(pred, "gold").alias("accuracy"))
    return a.select(F.lit(name).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"),
                    F.col("n_test").cast("bigint"), "accuracy")


def _train_test(weak: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = weak.where((F.col("split") == "train") & (F.col("weak_label") >= 0)).withColumn(
        "label", F.col("weak_label").cast("double"))
    test = weak.where((F.col("split") == "test") & F.col("gold").isNotNull())
    return train, test


def logreg_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on unigram counts and majority-vote labels of training
    comments (ties left out), scored on test gold."""
    train, test = _train_test(weak_comments(spark, data_dir))
    tr, (te,) = models.featurize(train, [test])
    tr = checkpointed(tr)
    n = tr.count()
    model = models.fitted(models.logistic_regression(n_weight=n), tr)
    return _metrics_row(spark, "logreg_hard", n, model.transform(te))


def _soft_train(weak: DataFrame) -> DataFrame:
    """Training comments with any vote, labelled by a label model of the training votes."""
    train = weak.where(F.col("split") == "train")
    lm = fit_on_votes(train.select("votes"), SPAM_RULE_NAMES)
    voted = train.where(F.array_max("votes") >= 0).withColumn("lm_probs", lm.proba(F.col("votes")))
    return models.soft_label_rows(voted, "lm_probs")


def spam_weak_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic regression on label-model probabilities of training comments; writes
    the test predictions and returns the test accuracy against gold."""
    out = out_dir or run_folder(spark, "spam_weak_classifier")
    weak = weak_comments(spark, data_dir)
    train = _soft_train(weak)
    test = weak.where((F.col("split") == "test") & F.col("gold").isNotNull())
    tr, (te,) = models.featurize(train, [test])
    tr = checkpointed(tr)
    n_weight = tr.agg(F.sum("weight")).first()[0] or 0.0
    model = models.fitted(models.logistic_regression(n_weight=n_weight, weight="weight"), tr)
    path = os.path.join(out, "test_predictions")
    model.transform(te).select("comment_id", "gold", F.col("prediction").cast("int").alias("pred")) \
        .write.mode("errorifexists").parquet(path)
    pred = spark.read.parquet(path).withColumnRenamed("pred", "prediction")
    n_train = train.select("comment_id").distinct().count()
    return _metrics_row(spark, "logreg_label_model", n_train, pred)


def logreg_soft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on label-model probabilities, with the iteration budget
    chosen by validation accuracy (stopping after ``PATIENCE`` budgets without
    improvement).  One row per budget tried; ``chosen`` marks the kept model."""
    weak = weak_comments(spark, data_dir)
    train = _soft_train(weak)
    valid = weak.where((F.col("split") == "valid") & F.col("gold").isNotNull())
    test = weak.where((F.col("split") == "test") & F.col("gold").isNotNull())
    tr, (va, te) = models.featurize(train, [valid, test])
    tr, va, te = checkpointed(tr), checkpointed(va.select("gold", "features")), checkpointed(te.select("gold", "features"))
    n_weight = tr.agg(F.sum("weight")).first()[0] or 0.0
    rows, best, best_acc, since = [], None, -1.0, 0
    for budget in ITERATION_BUDGETS:
        model = models.fitted(models.logistic_regression(n_weight=n_weight, weight="weight", max_iter=budget), tr)
        v_acc = model.transform(va).agg(models.accuracy_of(va, "gold")).first()[0]
        t_acc = model.transform(te).agg(models.accuracy_of(te, "gold")).first()[0]
        rows.append((budget, v_acc, t_acc))
        if v_acc is not None and v_acc > best_acc:
            best, best_acc, since = budget, v_acc, 0
        else:
            since += 1
            if since >= PATIENCE:
                break
    return spark.createDataFrame(
        [(b, v, t, b == best) for b, v, t in rows],
        "max_iter int, valid_accuracy double, test_accuracy double, chosen boolean")


def mlp_classifier(spark: SparkSession, data_dir: str, hidden: int = 16, width: int = MLP_FEATURES) -> DataFrame:
    """A one-hidden-layer perceptron on bag-of-words features of training comments with
    majority-vote labels (no slice information), scored on test gold."""
    train, test = _train_test(weak_comments(spark, data_dir))
    tr, (te,) = models.featurize(train, [test], width=width)
    tr = checkpointed(tr.select("label", "features"))
    model = fit_perceptron(tr, width, hidden)
    return _metrics_row(spark, "mlp", tr.count(), model.transform(te.select("gold", "features")))


def _sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    weak = weak_comments(spark, data_dir)
    scored = add_sentiment(weak.select("comment_id", "text", "split", "gold", "weak_label"), ["comment_id"],
                           "text", comment_resources(spark, data_dir).lexicon)
    return apply_slices(scored)


def slice_aware_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression whose features add, per slice, an indicator and a copy of
    the bag of words active inside the slice; trained on majority-vote labels of the
    train split and scored per split and slice (overall included) against gold."""
    df = _sliced(spark, data_dir)
    train = df.where((F.col("split") == "train") & (F.col("weak_label") >= 0)).withColumn(
        "label", F.col("weak_label").cast("double"))
    scored_rows = df.where(F.col("gold").isNotNull())
    tr, (ev,) = models.featurize(train, [scored_rows])
    tr = checkpointed(models.with_slice_experts(tr, SLICE_NAMES))
    ev = models.with_slice_experts(ev, SLICE_NAMES)
    model = models.fitted(models.logistic_regression(n_weight=tr.count()), tr)
    pred = model.transform(ev).withColumn("pred", F.col("prediction").cast("int"))
    return slice_scores(pred, "gold", "pred", by=["split"])


def spam_slice_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and F1 of the slice-aware classifier per slice and overall on the test split."""
    return slice_aware_classifier(spark, data_dir).where(F.col("split") == "test").drop("split")


def mail_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM on the term counts of training mail lines over all terms that occur more
    than five times in them; test accuracy."""
    terms = checkpointed(line_terms(spark, data_dir))
    frequent = checkpointed(frequent_vocab(terms.where(~F.col("is_test")), []))
    kept = terms.join(frequent, "term", "left_semi").groupBy(F.col("doc").alias("line_id")).agg(
        F.flatten(F.collect_list(F.expr("array_repeat(term, int(tf))"))).alias("_tokens"))
    lines = mail_lines(spark, data_dir).select("line_id", "is_test", F.col("class").cast("double").alias("label"))
    rows = lines.join(kept, "line_id", "left").withColumn("_tokens", F.coalesce("_tokens", F.array().cast("array<string>")))
    feats = checkpointed(HashingTF(inputCol="_tokens", outputCol="features", numFeatures=models.FEATURES).transform(rows))
    train = feats.where(~F.col("is_test"))
    pred = models.fitted(models.linear_svm(), train).transform(feats.where(F.col("is_test")))
    a = pred.agg(F.count(F.lit(1)).alias("n_test"), models.accuracy_of(pred, "label").alias("accuracy"))
    return a.select(F.lit(train.count()).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"),
                    F.lit(frequent.count()).cast("bigint").alias("n_terms"), "accuracy")
