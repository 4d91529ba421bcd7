"""Bernoulli naive Bayes as aggregates and joins.

The model is a handful of counts: documents per class and, per vocabulary
term and class, documents in which the term is present.  Fitting is one
aggregate; scoring is a join of the test term table to per-term log-odds plus
a per-class constant.  Any number of models (``group`` columns, e.g. one per
training size) are fitted and scored in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_vocab(terms: DataFrame, group: Sequence[str], min_total: int = 5) -> DataFrame:
    """``group..., term``: terms whose total count exceeds ``min_total`` (per group)."""
    return terms.groupBy(*group, "term").agg(F.sum("tf").alias("_tot")).where(
        F.col("_tot") > min_total).select(*group, "term")


def fit_bernoulli_nb(terms: DataFrame, docs: DataFrame, vocab: DataFrame, group: Sequence[str],
                     classes: Sequence[int] = (0, 1), present_from: int = 2,
                     alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Fit on ``terms`` (``group..., doc, cls, term, tf``) and ``docs`` (``group..., doc, cls``).

    A term is present in a document from ``present_from`` occurrences on;
    P(present | c) = (present docs + alpha) / (class docs + 2 alpha); priors are
    class shares.  Returns ``(weights, base)``: ``group..., term, cls, w`` with
    w = log p - log(1 - p), and ``group..., cls, base`` = log prior + sum over the
    vocabulary of log(1 - p), so a document scores base + sum of w over its
    present terms (absent terms count through the base).  A class without training
    documents has base minus infinity, so it is never predicted.
    """
    group = list(group)
    n_c = docs.groupBy(*group, "cls").agg(F.count(F.lit(1)).alias("n_c"))
    n_all = docs.groupBy(*group).agg(F.count(F.lit(1)).alias("n_all"))
    cls_arr = F.array(*[F.lit(c) for c in classes])
    present = (terms.where(F.col("tf") >= present_from).join(vocab, group + ["term"], "left_semi")
               .groupBy(*group, "term", "cls").agg(F.count(F.lit(1)).alias("k")))
    grid = vocab.select(*group, "term", F.explode(cls_arr).alias("cls"))
    p = (grid.join(present, group + ["term", "cls"], "left").join(n_c, group + ["cls"], "left")
         .select(*group, "term", "cls",
                 ((F.coalesce("k", F.lit(0)) + alpha) / (F.coalesce("n_c", F.lit(0)) + 2 * alpha)).alias("p")))
    weights = p.select(*group, "term", "cls", (F.log("p") - F.log1p(-F.col("p"))).alias("w"))
    absent = p.groupBy(*group, "cls").agg(F.sum(F.log1p(-F.col("p"))).alias("_abs"))
    classes_g = n_all.select(*group, "n_all", F.explode(cls_arr).alias("cls"))
    base = (classes_g.join(n_c, group + ["cls"], "left").join(absent, group + ["cls"], "left")
            .select(*group, "cls",
                    (F.when(F.col("n_c") > 0, F.log(F.col("n_c") / F.col("n_all"))).otherwise(F.lit(float("-inf")))
                     + F.coalesce("_abs", F.lit(0.0))).alias("base")))
    return weights, base


def score_bernoulli_nb(test_terms: DataFrame, test_docs: DataFrame, weights: DataFrame, base: DataFrame,
                       group: Sequence[str], present_from: int = 2) -> DataFrame:
    """``group..., doc, cls, score`` for binary classes 0/1: the logarithm of the posterior odds of class 1.

    ``test_docs`` (``group..., doc, cls``) lists each test document once per model
    group; ``test_terms`` is ``doc, term, tf``.  ``group`` must be non-empty (use a
    constant column for a single model)."""
    group = list(group)
    pres = test_terms.where(F.col("tf") >= present_from).select("doc", "term")
    sums = pres.join(weights, "term").groupBy(*group, "doc").agg(
        F.sum(F.when(F.col("cls") == 1, F.col("w")).otherwise(0.0)).alias("s1"),
        F.sum(F.when(F.col("cls") == 0, F.col("w")).otherwise(0.0)).alias("s0"))
    b = base.groupBy(*group).agg(
        F.max(F.when(F.col("cls") == 1, F.col("base"))).alias("b1"),
        F.max(F.when(F.col("cls") == 0, F.col("base"))).alias("b0"))
    scored = (test_docs.join(F.broadcast(b), group).join(sums, group + ["doc"], "left")
              .withColumn("s1", F.col("b1") + F.coalesce("s1", F.lit(0.0)))
              .withColumn("s0", F.col("b0") + F.coalesce("s0", F.lit(0.0))))
    return scored.select(*group, "doc", "cls", (F.col("s1") - F.col("s0")).alias("score"))


def predict_bernoulli_nb(test_terms: DataFrame, test_docs: DataFrame, weights: DataFrame, base: DataFrame,
                         group: Sequence[str], present_from: int = 2) -> DataFrame:
    """``group..., doc, cls, pred`` for binary classes 0/1, from ``score_bernoulli_nb``; ties go to class 1."""
    scored = score_bernoulli_nb(test_terms, test_docs, weights, base, group, present_from)
    return scored.select(*group, "doc", "cls", F.when(F.col("score") >= 0, 1).otherwise(0).alias("pred"))
