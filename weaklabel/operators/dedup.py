"""De-duplication of re-scraped rows with quarantine of conflicting repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def agreeing_rows(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``key`` into one row per key whose repeats are all equal, and a
    quarantine of keys whose rows differ in any column.

    One shuffle by ``key``: the smallest and largest whole row per key are
    aggregated (map-side first), and a key is clean exactly when they are equal.
    The map-side step collapses copies before the shuffle, so a key whose copies
    are a large share of the table sends one partial row per partition, not all
    its copies, to one task.
    Returns ``(clean, quarantine)``; quarantine has ``key, n_rows, n_variants_hint, reason``.
    """
    others = [c for c in df.columns if c != key]
    rec = F.struct(*[F.col(c) for c in others])
    g = df.groupBy(key).agg(
        F.min(rec).alias("_lo"), F.max(rec).alias("_hi"), F.count(F.lit(1)).alias("n_rows")
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = g.where(same).select(key, *[F.col("_lo")[c].alias(c) for c in others])
    quarantine = g.where(~same).select(
        key, "n_rows", F.lit("rows with this key differ").alias("reason")
    )
    return clean, quarantine


def label_agreeing(df: DataFrame, key: str, label: str) -> DataFrame:
    """One row per key whose rows all agree on ``label`` (NULL counts as a value)."""
    lab = F.coalesce(F.col(label).cast("bigint"), F.lit(-(2**62)))
    g = df.groupBy(key).agg(F.min(lab).alias("_lo"), F.max(lab).alias("_hi"))
    return g.where(F.col("_lo") == F.col("_hi")).select(
        key, F.when(F.col("_lo") != -(2**62), F.col("_lo").cast("int")).alias(label)
    )
