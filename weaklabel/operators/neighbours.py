"""Nearest neighbours of texts by the sets of characters that they hold.

Texts with the same set are at the same distance from all others, so sets are compared, not
texts, and each stands for its texts with the smallest keys.  Most answers are close by:

* a set that enough texts share is its own answer;
* sets that differ by one character, or by one exchanged for another, are equal once one character is taken
  from the larger or from both.  They meet under what is left, where no more sets can meet than there
  are characters.  If that gives enough texts, and any other set must be farther away, the search ends;
* only sets that stand alone are compared with others, in blocks of bounded size.

Two sets are at least as far apart as their sizes demand.  So blocks follow the sizes of the sets, and a set
visits only those that can hold something as near as what it has found before.

The closer the data lie, the fewer sets are left for the last step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weaklabel.operators.similarity import ALPHABET, BLOCK_SETS, BLOCK_TASKS, presence
from weaklabel.session import checkpointed

# Sets compared with a block at once, few enough for a processor's cache, and groups in which the least distances are looked for.
ROWS, GROUPS = 8, 128


def char_set(text: Column) -> Column:
    """The distinct characters of a text in order, as a string."""
    return F.array_join(F.array_sort(F.array_distinct(F.split(text, ""))), "")


def _closest(rows: DataFrame, k: int, key: str, *others: Column) -> DataFrame:
    """``key, found``: the ``k`` nearest of each key's rows (``distance, id``), in order; and ``others``, from the same rows."""
    order = Window.partitionBy(key).orderBy("distance", "id")
    best = rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)
    return best.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("found"), *others)


def _one_apart(sets: DataFrame, k: int) -> DataFrame:
    """``first, distance, id`` for all pairs of sets that share all but one character of either.

    A set meets others once for each of its characters, so it goes there by the keys of its texts and its size only."""
    less = F.transform(F.split("chars", ""), lambda c: F.replace("chars", c, F.lit("")))
    left = sets.where("chars <> ''").select(F.explode(F.array_distinct(F.array_append(less, F.col("chars")))).alias("shared"), F.length("chars").alias("size"), "ids")
    # Most keys have one row, and none has many: gathering them before they move would only make them larger.
    together = left.repartition("shared").groupBy("shared").agg(F.collect_list(F.struct("size", "ids")).alias("_all")).where(F.size("_all") > 1)
    pairs = together.select("shared", F.explode("_all").alias("a"), "_all").where(F.size("a.ids") < k).select("shared", "a", F.explode("_all").alias("b"))
    n = F.length("shared")
    return pairs.where("a.ids[0] <> b.ids[0]").select(
        F.col("a.ids")[0].alias("first"), (1 - n / (F.col("a.size") + F.col("b.size") - n)).alias("distance"), F.explode("b.ids").alias("id"))


def _bits(sets: pd.Series) -> np.ndarray:
    """The sets' characters as bits of whole numbers, 64 to a row.  Counting bits needs no matrix product, whose
    threads get in each other's way when every core has a task."""
    packed = np.packbits(presence(sets).astype(bool), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64).T


def _enough(rank: np.ndarray, k: int) -> np.ndarray:
    """For each row a value that at least ``k`` of its entries, and few more, do not exceed: the ``k``-th of the least
    entries of many groups.  That reads a row once, which ordering it does not."""
    groups = rank.shape[1] // GROUPS
    if not groups or k > GROUPS:
        return rank.max(axis=1)
    least = rank[:, : groups * GROUPS].reshape(len(rank), groups, GROUPS).min(axis=1)
    return np.partition(least, k - 1, axis=1)[:, k - 1]


def _in_blocks(alone: DataFrame, sets: DataFrame, k: int, block_sets: int) -> DataFrame:
    """``own, distance, first``: for each set of ``alone``, the ``k`` nearest sets of those in its ``blocks``, if not farther than its ``limit``.

    Sets are named by their first text, so that only numbers leave a block.  Of sets at one distance, the first
    ``k`` hold the ``k`` smallest keys."""
    left = alone.select("chars", "first", "limit", F.explode("blocks").alias("j"))
    # The fullest block decides into how many parts its visitors are cut, so none gets more than planned.
    most, last = left.groupBy("j").count().agg(F.coalesce(F.max("count"), F.lit(1)), F.coalesce(F.max("j"), F.lit(0))).first()
    parts = -(-most // block_sets)
    left = left.withColumn("i", F.pmod(F.xxhash64("chars"), F.lit(parts)).cast("int"))
    right = sets.select("chars", "first", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("i"), F.col("block").alias("j"))
    left, right = (side.repartition(min(parts * (last + 1), BLOCK_TASKS), "i", "j") for side in (left, right))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        b = b.sort_values("first")
        theirs, size, out = _bits(b["chars"]), b["chars"].str.len().to_numpy(dtype=np.uint8), []
        whole = np.int32 if len(b) < 1 << 16 else np.int64
        for at in range(0, len(a) if len(b) else 0, ROWS):
            mine = a["chars"][at : at + ROWS]
            shared = sum(np.bitwise_count(own[:, None] & other) for own, other in zip(_bits(mine), theirs))
            either = mine.str.len().to_numpy(dtype=np.uint8)[:, None] + size - shared
            # Two different distances are more than a part in 2^13 apart, since no set has more characters than the alphabet.
            rank = np.divide(shared, np.maximum(either, 1), dtype=np.float32)
            rank = ((1 - rank) * np.float32(1 << 14)).astype(whole)
            rank *= whole(len(b))
            rank += np.arange(len(b), dtype=whole)
            row, col = np.divmod(np.flatnonzero(rank <= _enough(rank, k)[:, None]), len(b))
            distance = 1 - shared[row, col] / np.maximum(either[row, col], 1).astype(float)
            near = distance <= a["limit"].to_numpy()[at + row]
            out.append(pd.DataFrame({"own": a["first"].to_numpy()[at + row], "distance": distance, "first": b["first"].to_numpy()[col]})[near])
        return pd.concat(out) if out else pd.DataFrame({"own": [], "distance": [], "first": []})

    near = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(compare, "own bigint, distance double, first bigint")
    order = Window.partitionBy("own").orderBy("distance", "first")
    return near.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)


def _by_size(sets: DataFrame, block_sets: int) -> tuple[Column, Callable[[Column], Column]]:
    """The block of a set, where blocks follow the sizes of the sets; and, for a distance, all blocks that can hold sets
    within it."""
    held = {r["n"]: r["count"] for r in sets.groupBy(F.length("chars").alias("n")).count().collect()}
    smaller = F.array(*[F.lit(sum(held.get(m, 0) for m in range(n))) for n in range(len(ALPHABET) + 2)])
    size = F.length("chars")

    def block(place: Column) -> Column:
        return F.floor(place / block_sets).cast("int")

    def within(distance: Column) -> Column:
        # The smaller of two sets has at least this part of the larger one's size; the small number is for rounding.
        part = 1 - distance
        least = F.ceil(size * part - 1e-9).cast("int")
        most = F.least(F.floor(F.try_divide(size, part) + 1e-9), F.lit(len(ALPHABET))).cast("int")
        return F.sequence(block(smaller[least]), block(smaller[most + 1] - 1))

    return block(smaller[size] + F.pmod(F.xxhash64("chars"), smaller[size + 1] - smaller[size])), within


def _alone(alone: DataFrame, sets: DataFrame, k: int, block_sets: int) -> DataFrame:
    """``first, distance, id``: for each set of ``alone`` (``chars, first, limit``), the ``k`` nearest of all texts and some more.
    ``limit`` is a distance within which there are ``k`` texts, or 1.

    Sets without such a limit find one in their own block first."""
    block, within = _by_size(sets, block_sets)
    sets = sets.withColumn("block", block)
    open_ended = F.col("limit") == 1
    own = _in_blocks(alone.where(open_ended).withColumn("blocks", F.array(block)), sets, k, block_sets)
    limits = own.where(F.col("_r") == k).select(F.col("own").alias("first"), F.col("distance").alias("_found"))
    limited = checkpointed(alone.join(limits, "first", "left").withColumn("limit", F.coalesce("_found", "limit")))
    near = _in_blocks(limited.withColumn("blocks", within(F.col("limit"))), sets, k, block_sets)
    return near.join(sets.select("first", "ids"), "first").select(F.col("own").alias("first"), "distance", F.explode("ids").alias("id"))


def nearest_texts(texts: DataFrame, key: str, text: str, k: int = 5, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``key, rank, neighbour_id, distance``: the ``k`` other texts nearest to each, equal distances by smaller key.

    The distance is 1 - (characters both hold) / (characters either holds).  ``key`` is a unique whole number;
    texts hold characters of ``similarity.ALPHABET`` only."""
    rows = checkpointed(texts.select(F.col(key).cast("bigint").alias("id"), char_set(F.col(text)).alias("chars")))
    # One more than asked for: each text finds itself too.
    same = _closest(rows.withColumn("distance", F.lit(0.0)), k + 1, "chars")
    sets = checkpointed(same.select("chars", F.col("found.id").alias("ids"), F.col("found")[0]["id"].alias("first")))
    own = sets.select("first", F.lit(0.0).alias("distance"), F.explode("ids").alias("id"), "chars")
    # A set's own texts come first, and only they bring its characters.
    met = own.unionByName(_one_apart(sets, k + 1), allowMissingColumns=True)
    near = checkpointed(_closest(met, k + 1, "first", F.max("chars").alias("chars")))
    # Any set that was not met has at least two characters more or less.
    farthest = F.coalesce(F.get("found", F.lit(k))["distance"], F.lit(1.0))
    done = (farthest == 0) | (farthest < F.lit(2.0) / (F.length("chars") + 2))
    rest = _closest(_alone(near.where(~done).select("chars", "first", farthest.alias("limit")), sets, k + 1, block_sets), k + 1, "first")
    answers = near.where(done).select("chars", "found").unionByName(rest.join(near.select("first", "chars"), "first").select("chars", "found"))
    found = rows.join(answers, "chars").select(
        "id", F.posexplode(F.slice(F.filter("found", lambda f: f["id"] != F.col("id")), 1, k)).alias("rank", "n"))
    return found.select(F.col("id").alias(key), (F.col("rank") + 1).alias("rank"), F.col("n.id").alias("neighbour_id"), F.col("n.distance").alias("distance"))
