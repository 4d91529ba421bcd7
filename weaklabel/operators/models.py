"""Text classifiers on MLlib: bag-of-words features, hard- and soft-label training
and scoring as aggregates.

Tokenizing and counting run in the JVM.  Terms are hashed into a fixed number of columns:
no term is dropped, however large the vocabulary, and none passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.functions.text import FEATURE_TOKEN_RE
from weaklabel.session import run_folder

# Columns of hashed terms; rare terms may share one.
FEATURES = 1 << 18


def featurize(train: DataFrame, others: list[DataFrame], text: str = "text",
              width: int = FEATURES) -> tuple[DataFrame, list[DataFrame]]:
    """``features``: counts of lower-cased runs of two or more word characters, each term
    in the column that its hash names (NULL text counts as empty)."""
    tok = RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=FEATURE_TOKEN_RE, gaps=False,
                         toLowercase=True, minTokenLength=1)
    counts = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=width)
    apply = lambda d: counts.transform(tok.transform(d.withColumn(text, F.coalesce(F.col(text), F.lit("")))))
    return apply(train), [apply(o) for o in others]


def soft_label_rows(df: DataFrame, probs: str = "probs", label: str = "label", weight: str = "weight",
                    cardinality: int = 2) -> DataFrame:
    """One copy of each row per class, labelled with the class and weighted by its
    probability, so a weighted classifier minimises the expected loss under the
    probabilistic labels.  Zero-weight copies are dropped."""
    entries = F.array(*[F.struct(F.lit(float(c)).alias("_c"), F.col(probs)[c].alias("_w"))
                        for c in range(cardinality)])
    return (df.select("*", F.inline(entries)).where(F.col("_w") > 0)
            .withColumn(label, F.col("_c")).withColumn(weight, F.col("_w")).drop("_c", "_w"))


def logistic_regression(c: float = 1.0, n_weight: float = 1.0, max_iter: int = 100,
                        weight: str | None = None, label: str = "label") -> LogisticRegression:
    """L2 logistic regression with ``regParam = 1 / (C n)``, n the total training weight,
    and no standardization: the scaling of a C-parameterised solver."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                            regParam=1.0 / (c * max(n_weight, 1.0)), elasticNetParam=0.0,
                            standardization=False, family="binomial")
    if weight:
        lr = lr.setWeightCol(weight)
    return lr


def linear_svm(max_iter: int = 100, reg: float = 0.0) -> LinearSVC:
    return LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)


def with_slice_experts(df: DataFrame, slices: list[str], width: int = 2 * FEATURES) -> DataFrame:
    """``features`` with, per slice, an indicator and a copy of the terms that count only
    inside the slice: a linear expert per slice on top of the base model.  They are hashed
    like the terms, under names that hold the slice's."""
    def inside(name: str) -> Column:
        own = F.transform(F.concat(F.array(F.lit("")), "_tokens"), lambda t: F.concat(F.lit(f"{name}:"), t))
        return F.when(F.col(name).cast("int") == 1, own).otherwise(F.array().cast("array<string>"))

    terms = df.withColumn("_all_terms", F.concat("_tokens", *map(inside, slices))).drop("features")
    return HashingTF(inputCol="_all_terms", outputCol="features", numFeatures=width).transform(terms).drop("_all_terms")


def without_summary(model: Model, spark: SparkSession) -> Model:
    """``model`` without its training summary, by a round trip through the shared folder.
    A summary holds the session it was made in, and after any use of ``Observation`` a
    session can no longer be sent to the tasks that score rows."""
    path = run_folder(spark, "models")
    model.write().save(path)
    return type(model).load(path)


def fitted(estimator: Estimator, train: DataFrame) -> Model:
    """The model of ``estimator``, fit to score rows in any session."""
    return without_summary(estimator.fit(train), train.sparkSession)


def accuracy_of(pred: DataFrame, gold: str = "label", p: str = "prediction") -> Column:
    return F.try_divide(F.count_if(F.col(gold) == F.col(p)), F.count(F.lit(1))).cast("double")
