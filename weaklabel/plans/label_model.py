"""Generative label model over the ten spam-rule votes, fitted without gold.

The only pass over the data is the vote co-occurrence aggregate
(``vote_moments``); its result has (2m)^2 rows for m rules, whatever the row
count, so the fit runs on that small matrix in the driver.  Scoring is a
projection with the fitted parameters as literals.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators.analysis import vote_moments
from weaklabel.operators.labeling import SPAM_RULE_NAMES
from weaklabel.operators.voting import LabelModel, fit_label_model, moments_matrix, probs_to_preds
from weaklabel.plans.comments import comment_votes, with_majority_counts
from weaklabel.session import checkpointed, run_folder


def fit_on_votes(votes: DataFrame, rule_names: list[str], cardinality: int = 2) -> LabelModel:
    """Fit the label model from the co-occurrence rates of the ``votes`` column."""
    rows = vote_moments(votes, rule_names, cardinality=cardinality).collect()
    O = moments_matrix([tuple(r) for r in rows], rule_names, cardinality)
    return fit_label_model(O, rule_names, cardinality)


def spam_label_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, LabelModel]:
    """Clean comments with votes, and the label model fitted on them.  The vote table
    (ids, gold and votes only) is checkpointed: the fit and the scoring both read it,
    and neither recomputes the rules after an executor is lost."""
    v = checkpointed(comment_votes(spark, data_dir).select("comment_id", "label", "votes"))
    return v, fit_on_votes(v, SPAM_RULE_NAMES)


def label_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rule, vote, class, prob, prior``: P(rule casts vote | class) for every rule,
    vote and class, and the class prior."""
    _, model = spam_label_model(spark, data_dir)
    return spark.createDataFrame(model.to_rows(), "rule string, vote int, class int, prob double, prior double")


def spam_label_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fitted parameters and the class probabilities of every comment with a
    vote; return the written probabilities."""
    out = out_dir or run_folder(spark, "spam_label_model")
    v, model = spam_label_model(spark, data_dir)
    spark.createDataFrame(model.to_rows(), "rule string, vote int, class int, prob double, prior double") \
        .coalesce(1).write.mode("errorifexists").parquet(os.path.join(out, "parameters"))
    probs = model.proba(F.col("votes"))
    path = os.path.join(out, "probs")
    v.where(F.array_max("votes") >= 0).select(
        "comment_id", probs.alias("probs"), probs_to_preds(probs).alias("pred")
    ).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def score_label_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, n, n_covered, coverage, accuracy`` of the majority vote and the label
    model on comments with gold; ties abstain and accuracy is over covered rows."""
    v, model = spam_label_model(spark, data_dir)
    gold = with_majority_counts(v.where(F.col("label").isNotNull()))
    maj = F.when(F.col("n_spam") > F.col("n_ham"), 1).when(F.col("n_ham") > F.col("n_spam"), 0).otherwise(-1)
    lm = probs_to_preds(model.proba(F.col("votes")))
    scored = gold.select("label", maj.alias("majority"), lm.alias("label_model"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in ("majority", "label_model"):
        aggs += [F.count_if(F.col(m) >= 0).alias(f"{m}_cov"), F.count_if(F.col(m) == F.col("label")).alias(f"{m}_ok")]
    a = scored.agg(*aggs)
    rows = [F.struct(F.lit(m).alias("model"), F.col("n").cast("bigint").alias("n"),
                     F.col(f"{m}_cov").cast("bigint").alias("n_covered"),
                     F.try_divide(F.col(f"{m}_cov"), F.col("n")).cast("double").alias("coverage"),
                     F.try_divide(F.col(f"{m}_ok"), F.col(f"{m}_cov")).cast("double").alias("accuracy"))
            for m in ("majority", "label_model")]
    return a.select(F.inline(F.array(*rows)))


def planted_rates(mu: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Co-occurrence matrix implied by parameters ``mu`` (m, k, k) and ``prior`` under
    conditional independence; the inverse of fitting, used to check recovery."""
    m, k, _ = mu.shape
    M = mu.reshape(m * k, k)
    O = M @ np.diag(prior) @ M.T
    diag = M @ prior
    for j in range(m):
        O[j * k:(j + 1) * k, j * k:(j + 1) * k] = np.diag(diag[j * k:(j + 1) * k])
    return O
