"""Splits, exact-size samples and group hold-outs from keyed hashes.

Every draw is a function of the row key and a seed, so results do not depend
on partitioning, and re-running gives the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weaklabel.functions.hashing import h, prefixed_uniform
from weaklabel.operators.features import dense_index

# Cumulative upper bounds of the comment splits: train, dev, valid, test.
COMMENT_SPLITS = [("train", 0.64), ("dev", 0.76), ("valid", 0.88), ("test", 1.0)]


def split_by_hash(key: Column, prefix: str = "split:", bounds=COMMENT_SPLITS) -> Column:
    """Split name from a uniform draw of MD5(prefix + key) against cumulative bounds."""
    u = prefixed_uniform(prefix, key)
    out = F.lit(bounds[-1][0])
    for name, hi in reversed(bounds[:-1]):
        out = F.when(u < hi, F.lit(name)).otherwise(out)
    return out


def assign_splits(df: DataFrame, key: str, label: str = "label", hide_train_gold: bool = True) -> DataFrame:
    """Adds ``split``; gold is set to NULL on train when ``hide_train_gold``."""
    out = df.withColumn("split", split_by_hash(F.col(key)))
    if hide_train_gold:
        out = out.withColumn(label, F.when(F.col("split") == "train", F.lit(None).cast("int")).otherwise(F.col(label)))
    return out


# Draws are found by counting rows in so many ranges of their hash.
BUCKETS = 1 << 16


def drawn(keys: DataFrame, key: str, n: int, *draw) -> Column:
    """A condition that holds for exactly ``min(n, count)`` rows of ``keys``, whose ``key`` must be unique:
    those with the smallest hashes of ``draw`` and the key.

    Rows are counted by range of the hash, which takes one small row for each range.  Only the range in
    which the n-th row falls is then ordered, up to that row.  So the condition is a comparison with one
    hash and key, for every n and every number of rows."""
    hashed = keys.select(h(*draw, F.col(key)).alias("h"), F.col(key).alias("k"))
    width = (1 << 32) // BUCKETS
    counts = hashed.groupBy(F.floor(F.col("h") / width).cast("int").alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    left = n
    for bucket, size in sorted(map(tuple, counts)):
        if size >= left:
            break
        left -= size
    else:
        return F.lit(True)
    if left <= 0:
        return F.lit(False)
    last = hashed.where(F.floor(F.col("h") / width) == bucket).orderBy("h", "k").limit(left).agg(F.max(F.struct("h", "k")).alias("m")).first().m
    own = h(*draw, F.col(key))
    upto = F.coalesce(F.col(key) <= F.lit(last.k).cast(keys.schema[key].dataType), F.col(key).isNull())  # null comes first
    return (own < last.h) | (own == last.h) & upto


def sample_n(df: DataFrame, key: str, n: int, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, count)`` rows drawn without replacement; each row is equally
    likely and the same seed gives the same rows.  ``key`` identifies rows."""
    return df.where(drawn(df, key, n, "sample", seed))


def holdout_groups(keys: DataFrame, key: str, n: int = 1000, seed: int = 123,
                   held: str = "valid", rest: str = "train") -> DataFrame:
    """``key, split``: exactly ``min(n, count)`` distinct keys go to ``held`` at random."""
    distinct = keys.select(key).distinct()
    return distinct.select(key, F.when(drawn(distinct, key, n, "holdout", seed), held).otherwise(rest).alias("split"))


def split_fraction(df: DataFrame, key: str, test_share: float = 0.1, seed: int = 0) -> DataFrame:
    """Adds ``split``: exactly ceil(test_share * count) distinct keys, chosen at random by keyed
    hash, are ``test``; the rest ``train``."""
    distinct = df.select(key).distinct()
    chosen = drawn(distinct, key, math.ceil(test_share * distinct.count()), "fraction", seed)
    return df.withColumn("split", F.when(chosen, "test").otherwise("train"))


def split_by_range(df: DataFrame, key: str, test: tuple[int, int], train: tuple[int, int]) -> DataFrame:
    """Adds ``row_no`` (1-based, in ``key`` order) and ``split`` for rows whose position
    falls in the inclusive ``test`` or ``train`` range; other rows are dropped."""
    numbered = df.join(dense_index(df, key, "_r"), key).withColumn("row_no", (F.col("_r") + 1).cast("bigint")).drop("_r")
    split = (F.when(F.col("row_no").between(*test), F.lit("test"))
             .when(F.col("row_no").between(*train), F.lit("train")))
    return numbered.withColumn("split", split).where(F.col("split").isNotNull())


def drop_abstained(df: DataFrame, pred: str = "pred") -> DataFrame:
    """Rows whose hard prediction is not an abstention (-1), ties included in those."""
    return df.where(F.col(pred) >= 0)


def head_rows(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``: a preview whose size is the point."""
    return df.orderBy(*order).limit(n)


def union_sources(*frames: DataFrame) -> DataFrame:
    """All rows of all frames, matched by column name; repeats are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
