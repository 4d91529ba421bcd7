"""Classification metrics, confusion matrices and histograms as aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classification_metrics(df: DataFrame, gold: str, pred: str) -> DataFrame:
    """One row: ``n, tp, fp, fn, tn, accuracy, precision, recall, f1`` with class 1
    positive; a ratio with a zero denominator is NULL."""
    g, p = F.col(gold), F.col(pred)
    a = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((g == 1) & (p == 1)).alias("tp"),
        F.count_if((g != 1) & (p == 1)).alias("fp"),
        F.count_if((g == 1) & (p != 1)).alias("fn"),
        F.count_if((g != 1) & (p != 1)).alias("tn"),
    )
    return a.select(
        "n", "tp", "fp", "fn", "tn",
        F.try_divide(F.col("tp") + F.col("tn"), F.col("n")).cast("double").alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
    ).withColumn("f1", f1_of(F.col("precision"), F.col("recall")))


def f1_of(precision: Column, recall: Column) -> Column:
    """Harmonic mean; NULL when either is NULL or both are 0."""
    return F.try_divide(2 * precision * recall, precision + recall).cast("double")


def confusion_matrix(df: DataFrame, gold: Column, pred: Column, by: list[str] | None = None,
                     classes=(0, 1)) -> DataFrame:
    """``[by...], gold, pred, n`` with every (gold, pred) cell per ``by`` group, zero-filled."""
    by = by or []
    counts = df.groupBy(*by, gold.alias("gold"), pred.alias("pred")).agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*[F.struct(F.lit(a).alias("gold"), F.lit(b).alias("pred")) for a in classes for b in classes])
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = groups.select(*by, F.explode(cells).alias("_c")).select(*by, "_c.gold", "_c.pred")
    keys = by + ["gold", "pred"]
    return grid.join(counts, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def equal_width_bins(df: DataFrame, value: str, n_bins: int = 10) -> DataFrame:
    """Adds ``bin`` and ``lo_edge`` over the observed range of ``value``.

    Bin b covers [lo + b*w, lo + (b+1)*w) with w = (hi - lo) / n_bins; the last
    bin also holds hi; every value is in bin 0 when hi = lo.  lo and hi come
    from a scalar subquery, so rows are never gathered in one place.
    """
    rng = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    w = (hi - lo) / F.lit(float(n_bins))
    b = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col(value) - lo) / w).cast("int"), F.lit(n_bins - 1)))
    return df.withColumn("bin", b), lo, w


def bin_grid(keys: DataFrame, n_bins: int) -> DataFrame:
    """Every row of ``keys`` with each bin 0..n_bins-1."""
    return keys.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))


def explicit_bins(df: DataFrame, value: str, edges: list[float]) -> DataFrame:
    """Adds ``bin``: b for edges[b] <= value < edges[b+1]; the last bin also holds the
    last edge; values outside the edges get NULL."""
    b = F.lit(None).cast("int")
    for i in range(len(edges) - 2, -1, -1):
        lo, hi = edges[i], edges[i + 1]
        inside = (F.col(value) >= lo) & ((F.col(value) < hi) | ((F.col(value) == hi) & F.lit(i == len(edges) - 2)))
        b = F.when(inside, F.lit(i)).otherwise(b)
    return df.withColumn("bin", b)
