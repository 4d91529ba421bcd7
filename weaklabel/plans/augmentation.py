"""Augmentation of the comment data: single transformations, the mean-field plan,
previews, augmented training sets and the classifiers trained on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators import augment, models
from weaklabel.operators.labeling import QUICKSTART_RULES, apply_rules
from weaklabel.operators.labeling import SPAM_RULE_NAMES
from weaklabel.operators.sampling import split_by_hash
from weaklabel.operators.voting import probs_to_preds
from weaklabel.plans.classifiers import weak_comments
from weaklabel.plans.comments import clean_comments, comment_resources
from weaklabel.plans.label_model import fit_on_votes
from weaklabel.session import checkpointed, run_folder
from weaklabel.sources.tables import read_table

N_COPIES = 2


def augment_resources(spark: SparkSession, data_dir: str) -> augment.AugmentResources:
    return augment.AugmentResources(lexicon=read_table(spark, data_dir, "lexicon"),
                                    thesaurus=read_table(spark, data_dir, "thesaurus"),
                                    names=read_table(spark, data_dir, "person_names"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = clean_comments(spark, data_dir)
    return clean.where(F.col("text").isNotNull()).select("comment_id", "text")


def _single_tf(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tfs = augment.transformations(augment_resources(spark, data_dir))
    rows = _texts(spark, data_dir).withColumn("tf", F.lit(name))
    return tfs[name](rows, ["comment_id"], "text").select("comment_id", "text", "new_text")


def tf_change_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment, the text with every occurrence of one mentioned name replaced by a
    listed name (``new_text`` NULL when no name is mentioned)."""
    return _single_tf(spark, data_dir, "change_person")


def tf_swap_adjectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment, the text with two of its adjectives swapped (NULL with fewer than two)."""
    return _single_tf(spark, data_dir, "swap_adjectives")


def tf_replace_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment and tag (verb, noun, adjective), the text with one token of that tag
    replaced by its primary synonym (NULL when none applies)."""
    names, texts = ("replace_verb", "replace_noun", "replace_adjective"), _texts(spark, data_dir)
    edits = augment.tagged_edits(texts, ["comment_id"], "text", augment_resources(spark, data_dir), names)
    rows = texts.withColumn("tf", F.explode(F.array(*map(F.lit, names))))
    return rows.join(edits, ["comment_id", "tf"], "left").select("comment_id", "tf", "text", "new_text")


def tf_replace_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment, the lower-cased text with one random word replaced by its first synonym."""
    return _single_tf(spark, data_dir, "replace_word")


def mean_field_policy_plan(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Two copies per distinct comment, each a sequence of two transformations drawn
    independently with the mean-field probabilities."""
    ids = read_table(spark, data_dir, "comments").select("comment_id")
    return augment.mean_field_plan(ids, "comment_id", n_copies=N_COPIES, n_steps=2, seed=seed)


def preview_tfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tf, comment_id, before, after``: for each transformation, the changed comment
    with the smallest id."""
    res, texts, keys = augment_resources(spark, data_dir), _texts(spark, data_dir), ["comment_id"]
    changed = augment.tagged_edits(texts, keys, "text", res)
    for name, fn in {"change_person": augment.tf_change_person, "replace_word": augment.tf_replace_word}.items():
        changed = changed.unionByName(fn(texts, keys, "text", res).where(F.col("new_text").isNotNull()).select(*keys, F.lit(name).alias("tf"), "new_text"))
    first = changed.groupBy("tf").agg(F.min_by(F.struct("comment_id", "new_text"), "comment_id").alias("p")).select("tf", "p.*")
    return texts.join(first, "comment_id").select("tf", "comment_id", F.col("text").alias("before"), F.col("new_text").alias("after"))


def training_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training-split comments with text (gold hidden)."""
    clean, _ = clean_comments(spark, data_dir)
    return clean.where(F.col("text").isNotNull()).withColumn("split", split_by_hash(F.col("comment_id"))).where(
        F.col("split") == "train").select("comment_id", "text", "author", "video", F.lit(None).cast("int").alias("label"))


def augmented_training_set(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Training comments (``copy_idx`` 0) plus their changed copies under the mean-field policy."""
    train = checkpointed(training_comments(spark, data_dir))
    plan = augment.mean_field_steps(F.col("comment_id"), n_copies=N_COPIES, n_steps=2, seed=seed)
    tfs = augment.transformations(augment_resources(spark, data_dir))
    spam_tfs = {k: v for k, v in tfs.items() if k in augment.SPAM_TFS}
    return augment.apply_policy(train, "comment_id", "text", plan, spam_tfs)


def spam_augmentation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training comments and their changed copies; return them as written."""
    path = os.path.join(out_dir or run_folder(spark, "spam_augmentation"), "augmented")
    augmented_training_set(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dataset_sizes_after_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stage, n``: training comments before augmentation and rows after it."""
    aug = spam_augmentation_job(spark, data_dir)
    return aug.agg(F.count_if(F.col("copy_idx") == 0).alias("before"), F.count(F.lit(1)).alias("after")).select(
        F.inline(F.array(F.struct(F.lit("original").alias("stage"), F.col("before").cast("bigint").alias("n")),
                         F.struct(F.lit("augmented").alias("stage"), F.col("after").cast("bigint").alias("n")))))


def _fit_and_score(train: DataFrame, test: DataFrame, name: str) -> tuple:
    tr, (te,) = models.featurize(train, [test])
    tr = checkpointed(tr.select("label", "features"))
    n = tr.count()
    if n == 0 or tr.select("label").distinct().count() < 2:
        return name, n, None
    model = models.fitted(models.logistic_regression(n_weight=n), tr)
    pred = model.transform(te.select("gold", "features"))
    return name, n, pred.agg(models.accuracy_of(pred, "gold")).first()[0]


def quickstart_label_augment_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four rules, label-model hard labels on the training split (ties dropped), two
    synonym-replaced copies per labelled row, then logistic regression on unigram
    counts; test accuracy against gold."""
    clean, _ = clean_comments(spark, data_dir)
    rows = clean.withColumn("split", split_by_hash(F.col("comment_id")))
    # Written once: the label model is fitted on these votes, and training and test rows are labelled by them.
    voted = checkpointed(apply_rules(rows, QUICKSTART_RULES, ["comment_id"], "text", comment_resources(spark, data_dir)).select(
        "comment_id", "text", "label", "split", "votes"))
    lm = fit_on_votes(voted.select("votes"), [r.name for r in QUICKSTART_RULES])
    labelled = voted.withColumn("weak", probs_to_preds(lm.proba(F.col("votes"))))
    train = checkpointed(labelled.where(
        (F.col("split") == "train") & (F.col("weak") >= 0) & F.col("text").isNotNull()).select(
        "comment_id", "text", F.col("weak").cast("double").alias("label")))
    tfs = augment.transformations(augment_resources(spark, data_dir))
    aug = augment.apply_policy(train, "comment_id", "text", augment.one_step("replace_word", N_COPIES), {"replace_word": tfs["replace_word"]})
    test = labelled.where((F.col("split") == "test") & F.col("label").isNotNull()).select(
        "comment_id", "text", F.col("label").alias("gold"))
    name, n, acc = _fit_and_score(aug, test, "logreg_augmented")
    return spark.createDataFrame([(train.count(), n, acc)],
                                 "n_labelled bigint, n_after_augmentation bigint, accuracy double")


def compare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of logistic regression trained on weak labels of the training split,
    on dev gold only, and on the weakly labelled training split with and without the
    mean-field augmented copies."""
    weak = weak_comments(spark, data_dir)
    test = weak.where((F.col("split") == "test") & F.col("gold").isNotNull()).select("comment_id", "text", "gold")
    weak_train = weak.where((F.col("split") == "train") & (F.col("weak_label") >= 0)).select(
        "comment_id", "text", F.col("weak_label").cast("double").alias("label"))
    dev = weak.where((F.col("split") == "dev") & F.col("gold").isNotNull()).select(
        "comment_id", "text", F.col("gold").cast("double").alias("label"))
    aug = augmented_training_set(spark, data_dir).select("comment_id", "copy_idx", "text").join(
        weak_train.select("comment_id", "label"), "comment_id")
    rows = [_fit_and_score(weak_train, test, "weak_labels"), _fit_and_score(dev, test, "dev_gold"),
            _fit_and_score(aug, test, "weak_labels_augmented")]
    return spark.createDataFrame(rows, "training_set string, n_train bigint, accuracy double")
