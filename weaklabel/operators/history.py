"""Item attributes and reading histories: attribute lookups with conflict
quarantine, attribute-to-items sets and per-row history overlap counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_valued(items: DataFrame, key: str, attr: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` over rows with non-NULL ``attr``: keys with exactly one
    distinct value, and keys listed with more than one (with their values)."""
    g = items.where(F.col(attr).isNotNull()).groupBy(key).agg(
        F.min(attr).alias("_lo"), F.max(attr).alias("_hi"))
    clean = g.where(F.col("_lo") == F.col("_hi")).select(key, F.col("_lo").alias(attr))
    conflicts = g.where(F.col("_lo") != F.col("_hi")).select(key)
    quarantine = items.join(conflicts, key, "left_semi").groupBy(key).agg(
        F.array_sort(F.collect_set(attr)).alias("values")).withColumn(
        "reason", F.lit(f"{key} listed with more than one {attr}"))
    return clean, quarantine


def group_to_sets(items: DataFrame, key: str, attr: str) -> DataFrame:
    """``attr, key`` sorted array: the items of each attribute value; NULL values dropped."""
    return items.where(F.col(attr).isNotNull()).groupBy(attr).agg(
        F.array_sort(F.collect_set(key)).alias(f"{key}s"))


def history_overlap(rows: DataFrame, row_key: list[str], item: str, history: str, items: DataFrame,
                    item_key: str, attr: str, out: str = "n_same") -> DataFrame:
    """``row_key..., attr, out``: the candidate item's attribute and the number of
    distinct history items with the same attribute (the candidate counts when in
    its own history); ``out`` is NULL when the attribute is unknown.

    The candidate's attribute is joined first, so the history is exploded only for
    rows with a known attribute; history items then equi-join on
    (item, attribute), which matches exactly the items sharing it.
    """
    look = items.select(F.col(item_key).alias(item), F.col(attr).alias(attr))
    cand = rows.select(*row_key, item, history).join(look, item, "left")
    hist = cand.where(F.col(attr).isNotNull()).select(
        *row_key, attr, F.explode(F.array_distinct(history)).alias("_h"))
    same = hist.join(items.select(F.col(item_key).alias("_h"), F.col(attr).alias(attr)), ["_h", attr])
    counts = same.groupBy(*row_key).agg(F.count(F.lit(1)).alias("_n"))
    return cand.join(counts, row_key, "left").select(
        *row_key, attr,
        F.when(F.col(attr).isNull(), F.lit(None)).otherwise(F.coalesce("_n", F.lit(0))).cast("int").alias(out))
