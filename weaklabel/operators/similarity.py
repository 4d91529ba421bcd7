"""Character-level text distances and a summed-distance classifier.

Texts are cleaned first, so every character lies in a fixed alphabet (ASCII
letters, digits, '/', apostrophe and space).  A text becomes its vector of
character counts over that alphabet.  Cosine distance is
1 - a.b / (|a||b|); Jaccard distance is 1 - |A n B| / |A u B| over the sets of
characters present.

The classifier sums the distances of a test row to all training rows of a class.  For the
cosine that sum follows from the class's summed unit vectors, so rows are never paired.  For
Jaccard, how many characters a test set shares with the training sets of one size, on average
and squared, follows from how often two characters occur together in them.  That puts both sums
between bounds that are close, which settles most test sets.  Only the others are compared with
the distinct training sets, in blocks of bounded size that are spread over the tasks.

The running tally needs every prefix of the training rows.  Their number is a parameter, so
their vectors are broadcast and test rows are scored in Arrow batches with NumPy.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weaklabel.session import checkpointed

# The characters cleaned text can hold: ASCII letters, digits, '/', apostrophe, space.
ALPHABET = string.ascii_letters + string.digits + "/' "
MEASURES = ["cosine", "jaccard"]
# Sums of distances that differ by less than this part of their size are equal.
TIE = 1e-9
# Character sets on either side of a block, on average, and tasks that share the blocks at most.
BLOCK_SETS = 4096
BLOCK_TASKS = 2000
# Place in the alphabet of each byte; all others share the place behind it.
PLACES = np.array([ALPHABET.find(chr(byte)) % (len(ALPHABET) + 1) for byte in range(256)])
# Characters counted at once.
PIECE = 1 << 20


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def char_counts(text: pa.Array) -> pa.Array:
    """``array<int>`` of occurrence counts of each alphabet character."""
    n, width = len(text), len(ALPHABET) + 1
    lengths = np.array(pc.binary_length(text).fill_null(0), dtype=np.int64)
    ends, data = np.concatenate([[0], np.cumsum(lengths)]), _bytes(text)
    counts = np.zeros(n * width, dtype=np.int64)
    for at in range(0, len(data), PIECE):
        inside = np.diff(np.clip(ends, at, at + PIECE))
        counts += np.bincount(np.repeat(np.arange(n) * width, inside) + PLACES[data[at : at + PIECE]], minlength=n * width)
    flat = counts.reshape(n, width)[:, :-1].astype(np.int32).ravel()
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (width - 1), flat)


def _bytes(text: pa.Array) -> np.ndarray:
    """All bytes of the texts, one after the other."""
    return np.frombuffer(b"".join(text.cast(pa.binary()).drop_null().to_pylist()), dtype=np.uint8)


def presence(sets: pd.Series) -> np.ndarray:
    """A row of zeros and ones for each string of distinct alphabet characters."""
    out = np.zeros((len(sets), len(ALPHABET)))
    data = np.frombuffer("".join(sets).encode(), dtype=np.uint8)
    out[np.repeat(np.arange(len(sets)), sets.str.len().to_numpy(dtype=int)), PLACES[data]] = 1
    return out


def distances(test: np.ndarray, train: np.ndarray) -> dict[str, np.ndarray]:
    """Cosine and Jaccard distance matrices (test rows x train rows) of count vectors."""
    t = test.astype(float)
    r = train.astype(float)
    dot = t @ r.T
    norms = np.outer(np.linalg.norm(t, axis=1), np.linalg.norm(r, axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = np.where(norms > 0, 1.0 - dot / norms, 1.0)
    return {"cosine": cos, "jaccard": jaccard_distances((t > 0).astype(float), (r > 0).astype(float))}


def jaccard_distances(test: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Jaccard distance matrix of sets given as rows of zeros and ones."""
    inter = test @ train.T
    union = test.sum(1)[:, None] + train.sum(1)[None, :] - inter
    return np.where(union > 0, 1.0 - inter / np.maximum(union, 1.0), 0.0)


def _as_matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, len(ALPHABET)))
    return np.stack([np.asarray(v, dtype=float) for v in series])


def group_distances(rows: DataFrame, group: str, gold: str = "gold", counts: str = "counts") -> DataFrame:
    """``group, n_spam, n_ham, spam_spam, ham_ham, spam_ham``: mean cosine distances over all pairs of
    different rows of a group, within gold 1, within gold 0 and between them; NULL without a pair.

    The cosines of all pairs add up to the product of the classes' summed unit vectors, so rows are
    never paired: each group needs one vector for each class."""
    size = len(ALPHABET)
    norm = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda s, c: s + c.cast("double") * c))
    parts = rows.select(group, gold, counts, norm.alias("_norm")).groupBy(group, gold).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_norm") > 0).alias("own"),
        F.array(*[F.sum(F.when(F.col("_norm") > 0, F.col(counts)[i] / F.col("_norm")).otherwise(0.0)) for i in range(size)]).alias("total"))
    spam, ham = (F.max(F.when(F.col(gold) == label, F.struct("n", "own", "total"))).alias(name) for label, name in ((1, "spam"), (0, "ham")))

    def shared(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(f"{a}.total", f"{b}.total", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    def within(c: str) -> Column:
        n = F.col(f"{c}.n")
        return F.when(n > 1, 1 - (shared(c, c) - F.col(f"{c}.own")) / (n * (n - 1)))

    n = [F.coalesce(F.col(f"{c}.n"), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in ("spam", "ham")]
    return parts.groupBy(group).agg(spam, ham).select(
        group, *n, within("spam").alias("spam_spam"), within("ham").alias("ham_ham"),
        (1 - shared("spam", "ham") / (F.col("spam.n") * F.col("ham.n"))).alias("spam_ham"))


def _cosine_sums(test: DataFrame, train: DataFrame, gold: str, counts: str) -> DataFrame:
    """``gold, n, spam, ham``: per test row its summed cosine distances to both classes."""
    norm = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda s, c: s + c.cast("double") * c))
    unit = F.transform(counts, lambda c: F.when(F.col("_norm") > 0, c / F.col("_norm")).otherwise(0.0))
    test, train = (rows.select(gold, counts, norm.alias("_norm")).select(gold, unit.alias("_unit")) for rows in (test, train))
    sums = {r[gold]: r for r in train.groupBy(gold).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("_unit")[i]) for i in range(len(ALPHABET))]).alias("total")).collect()}

    def distance(label: int) -> Column:
        if label not in sums:
            return F.lit(0.0)
        shared = F.zip_with("_unit", F.lit(sums[label].total), lambda a, b: a * b)
        return F.lit(float(sums[label].n)) - F.aggregate(shared, F.lit(0.0), lambda s, x: s + x)

    return test.select(gold, F.lit(1).cast("bigint").alias("n"), distance(1).alias("spam"), distance(0).alias("ham"))


def _shared_pairs(sets: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """By class and size of set: for every two characters, how many rows hold both.  A last character,
    which every set holds, gives the numbers of rows and of those with one character."""
    side = len(ALPHABET) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for b in batches:
            held = np.hstack([presence(b["chars"]), np.ones((len(b), 1))])
            size = b["chars"].str.len().to_numpy(dtype=int)
            for n in np.unique(size):
                own = held[size == n]
                for label in (0, 1):
                    rows = b[f"n{label}"].to_numpy(dtype=float)[size == n]
                    found[label, n] = found.get((label, n), 0) + own.T @ (own * rows[:, None])
        yield pd.DataFrame([(*key, pairs.tobytes()) for key, pairs in found.items()], columns=["label", "size", "pairs"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.head(1).assign(pairs=[sum(map(np.frombuffer, parts["pairs"])).tobytes()])

    schema = "label int, size int, pairs binary"
    found = sets.mapInPandas(count, schema).groupBy("label", "size").applyInPandas(add, schema).collect()
    return {(r.label, r["size"]): np.frombuffer(r.pairs).reshape(side, side) for r in found}


def _mean_bounds(mean: np.ndarray, square: np.ndarray, size: np.ndarray, other: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest mean Jaccard similarity of sets of ``size`` to sets of size ``other`` with which they
    share ``mean`` characters on average, and ``square`` squared.

    The similarity x / (size + other - x) and its first three derivatives grow with x, so its mean is least when x
    takes its smallest value and one more, and greatest when it takes its largest value and one more."""
    both = np.maximum(size + other, 1)
    low, high = np.maximum(size + other - len(ALPHABET), 0), np.minimum(size, other)
    mean, spread = np.clip(mean, low, high), np.maximum(square - mean**2, 0)

    def with_end(end: np.ndarray) -> np.ndarray:
        away = np.where(np.abs(mean - end) > 1e-9, mean - end, np.inf)
        share = spread / (spread + away**2)
        rest = np.clip(mean + spread / away, low, high)
        return share * end / (both - end) + (1 - share) * rest / (both - rest)

    empty = size + other == 0
    return np.where(empty, 1.0, with_end(low)), np.where(empty, 1.0, with_end(high))


def _bounded_sums(sets: DataFrame, pairs: dict[tuple[int, int], np.ndarray]) -> DataFrame:
    """``sets`` with the least and the greatest that their summed distances to both classes can be: ``low1, high1, low0, high0``."""
    shared = sets.sparkSession.sparkContext.broadcast(pairs)

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            held, size = presence(b["chars"]), b["chars"].str.len().to_numpy(dtype=int)
            sums = {f"{end}{label}": np.zeros(len(b)) for label in (0, 1) for end in ("low", "high")}
            for (label, other), together in shared.value.items():
                n = together[-1, -1]
                if n:
                    mean, square = held @ together[-1, :-1] / n, ((held @ together[:-1, :-1]) * held).sum(axis=1) / n
                    least, greatest = _mean_bounds(mean, square, size, other)
                    sums[f"low{label}"] += n * (1 - greatest)
                    sums[f"high{label}"] += n * (1 - least)
            yield b.assign(**sums)

    ends = ", ".join(f"{end}{label} double" for label in (1, 0) for end in ("low", "high"))
    return sets.mapInPandas(bound, f"chars string, n1 bigint, n0 bigint, {ends}")


def _jaccard_sums(test: DataFrame, train: DataFrame, gold: str, counts: str, block_sets: int, size: dict[int, int]) -> DataFrame:
    """``gold, n, spam, ham``: summed Jaccard distances to both classes, with the number of
    test rows that share a character set and gold.  Where bounds tell which of the two, divided by the class's
    ``size``, is smaller, the sums are the middle of their bounds."""
    chars = F.concat_ws("", *[F.when(F.col(counts)[i] > 0, F.lit(ch)) for i, ch in enumerate(ALPHABET)])
    ones, zeros = (F.count(F.when(F.col(gold) == label, 1)) for label in (1, 0))
    tests, trains = (checkpointed(rows.groupBy(chars.alias("chars")).agg(ones.alias("n1"), zeros.alias("n0"))) for rows in (test, train))
    bounded = checkpointed(_bounded_sums(tests, _shared_pairs(trains)))
    ends = {f"{end}{label}": F.col(f"{end}{label}") / float(size.get(label, 1)) for label in (0, 1) for end in ("low", "high")}
    gap = F.greatest(ends["low0"] - ends["high1"], ends["low1"] - ends["high0"])
    # Far more than rounding or a tie could make.
    settled = gap > 1e-6 * ends["high0"]
    middle = [((F.col(f"low{label}") + F.col(f"high{label}")) / 2).alias(name) for label, name in ((1, "spam"), (0, "ham"))]
    summed = bounded.where(settled).select("chars", "n1", "n0", *middle)
    compared = _compared_sums(bounded.where(~settled).select("chars"), trains, block_sets)
    summed = summed.unionByName(bounded.select("chars", "n1", "n0").join(compared, "chars"))
    golds = F.explode(F.array(*[F.struct(F.lit(label).alias(gold), F.col(f"n{label}").alias("n")) for label in (0, 1)]))
    return summed.select(golds.alias("_g"), "spam", "ham").select(f"_g.{gold}", "_g.n", "spam", "ham")


def _compared_sums(test: DataFrame, train: DataFrame, block_sets: int) -> DataFrame:
    """``chars, spam, ham``: summed Jaccard distances of each test set to both classes, from all pairs of sets."""
    parts = [max(1, -(-side.count() // block_sets)) for side in (test, train)]
    own = [F.pmod(F.xxhash64("chars"), F.lit(n)).cast("int") for n in parts]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in parts]
    left = test.select("chars", own[0].alias("i"), every[1].alias("j"))
    right = train.select("chars", "n1", "n0", every[0].alias("i"), own[1].alias("j"))
    # A block is few bytes but much work: a stated number of partitions keeps Spark from merging them.
    left, right = (side.repartition(min(parts[0] * parts[1], BLOCK_TASKS), "i", "j") for side in (left, right))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        mine, theirs, n = presence(a["chars"]), presence(b["chars"]), b[["n1", "n0"]].to_numpy(dtype=float).reshape(-1, 2)
        sums = [jaccard_distances(mine[k : k + 256], theirs) @ n for k in range(0, len(mine), 256)]
        spam, ham = np.concatenate([np.zeros((0, 2)), *sums]).T
        return pd.DataFrame({"chars": a["chars"], "spam": spam, "ham": ham})

    compared = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(compare, "chars string, spam double, ham double")
    return compared.groupBy("chars").agg(F.sum("spam").alias("spam"), F.sum("ham").alias("ham"))


def summed_distance_confusion(test: DataFrame, train: DataFrame, gold: str = "gold", counts: str = "counts",
                              combine: str = "sum", block_sets: int = BLOCK_SETS) -> DataFrame:
    """``measure, gold, pred, n``: test rows by prediction, which is 1 when the summed (or, with
    ``combine="mean"``, the mean) distance to all spam training rows is smaller than to all ham
    training rows, else 0.  Sums favour the smaller class; means do not."""
    if combine not in ("sum", "mean"):
        raise ValueError("combine must be 'sum' or 'mean'")
    size = {r[gold]: r["count"] for r in train.groupBy(gold).count().collect()} if combine == "mean" else {}
    spam, ham = (F.col(c) / float(size.get(label, 1)) for c, label in (("spam", 1), ("ham", 0)))
    pred = F.when((spam < ham) & (ham - spam >= TIE * ham), 1).otherwise(0)
    cosine = _cosine_sums(test, train, gold, counts).withColumn("measure", F.lit("cosine"))
    jaccard = _jaccard_sums(test, train, gold, counts, block_sets, size).withColumn("measure", F.lit("jaccard"))
    return cosine.unionByName(jaccard).groupBy("measure", gold, pred.alias("pred")).agg(F.sum("n").alias("n"))


def running_confusion(test: DataFrame, train_counts: np.ndarray, train_labels: np.ndarray,
                      gold: str = "gold", counts: str = "counts") -> DataFrame:
    """``measure, gold, pred, n``: for every test row and every prefix 1..k of the
    ordered training rows, the prediction from running distance sums, counted."""
    bc = test.sparkSession.sparkContext.broadcast((train_counts, train_labels))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r, y = bc.value
        for b in batches:
            d = distances(_as_matrix(b[counts]), r)
            g = b[gold].values.astype(int)
            for m in MEASURES:
                spam = np.cumsum(np.where(y[None, :] == 1, d[m], 0.0), axis=1)
                ham = np.cumsum(np.where(y[None, :] == 0, d[m], 0.0), axis=1)
                pred = (spam < ham).astype(int)
                rows = [(m, gv, pv, int(((g[:, None] == gv) & (pred == pv)).sum())) for gv in (0, 1) for pv in (0, 1)]
                yield pd.DataFrame(rows, columns=["measure", gold, "pred", "n"])

    schema = f"measure string, {gold} int, pred int, n bigint"
    part = test.select(gold, counts).mapInPandas(tally, schema)
    return part.groupBy("measure", gold, "pred").agg(F.sum("n").cast("bigint").alias("n"))
