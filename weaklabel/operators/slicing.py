"""Slicing functions: named boolean conditions that mark monitored subsets of rows.

A slice is a Column over a text column (and, for the polarity slice, a
``polarity`` column).  Membership of all slices is one projection; NULL text
is in no slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weaklabel.functions.text import CHECK_OUT_RE, SHORT_LINK_RE, word_count


def _short_link(text: Column, polarity: Column) -> Column:
    return text.rlike(SHORT_LINK_RE)


def _subscribe(text: Column, polarity: Column) -> Column:
    return F.lower(text).contains("subscribe")


def _please(text: Column, polarity: Column) -> Column:
    t = F.lower(text)
    return t.contains("please") | t.contains("plz")


def _check_out(text: Column, polarity: Column) -> Column:
    return text.rlike(CHECK_OUT_RE)


def _short(text: Column, polarity: Column) -> Column:
    return word_count(text) < 5


def _polarity(text: Column, polarity: Column) -> Column:
    return polarity > 0.9


# The six monitored comment slices, in report order.
COMMENT_SLICES: dict[str, Callable[[Column, Column], Column]] = {
    "short_link": _short_link,
    "subscribe": _subscribe,
    "please": _please,
    "check_out": _check_out,
    "short": _short,
    "polarity": _polarity,
}
SLICE_NAMES = list(COMMENT_SLICES)


def slice_column(name: str, text: str = "text", polarity: str = "_polarity",
                 slices: dict[str, Callable[[Column, Column], Column]] | None = None) -> Column:
    """Membership of one named slice (from ``slices``, default the comment slices);
    false for NULL text."""
    cond = (slices or COMMENT_SLICES)[name](F.col(text), F.col(polarity))
    return F.when(F.col(text).isNull(), F.lit(False)).otherwise(F.coalesce(cond, F.lit(False)))


def needs_polarity(names: Sequence[str]) -> bool:
    return "polarity" in names


def apply_slices(df: DataFrame, names: Sequence[str] = SLICE_NAMES, text: str = "text",
                 polarity: str = "polarity",
                 slices: dict[str, Callable[[Column, Column], Column]] | None = None) -> DataFrame:
    """Adds one boolean column per slice name (the score column ``polarity`` is
    replaced by the slice of that name).  ``slices`` supplies custom slicing
    functions ``(text, polarity) -> Column``."""
    src = df.withColumnRenamed(polarity, "_polarity") if polarity in df.columns else df
    if "_polarity" not in src.columns:
        src = src.withColumn("_polarity", F.lit(None).cast("double"))
    out = src.select("*", *[slice_column(n, text, "_polarity", slices).alias(n) for n in names])
    return out.drop("_polarity") if "_polarity" in out.columns else out


def slice_membership_rows(df: DataFrame, keys: Sequence[str], names: Sequence[str] = SLICE_NAMES,
                          base: str | None = "base") -> DataFrame:
    """``keys, slice, in_slice`` (0/1) for every row of ``df`` (which carries the slice
    columns) and every slice; ``base`` adds a slice every row belongs to."""
    entries = [F.struct(F.lit(n).alias("slice"), F.col(n).cast("int").alias("in_slice")) for n in names]
    if base:
        entries = [F.struct(F.lit(base).alias("slice"), F.lit(1).alias("in_slice"))] + entries
    return df.select(*keys, F.inline(F.array(*entries)))
