"""Text quality from trusted good texts and unlabelled ones alone.

Bad texts are seldom labelled, and never all kinds of them.  So the classifier learns from good
texts and from a mixture: unlabelled web text, of which an unknown share is good.  That share
is estimated first.  The share of texts above a threshold is compared between the mixture and
the good texts; where only good texts are left, their ratio is the share of good ones.  The classifier
then minimises the non-negative unbiased risk: the risk of taking good texts for bad, and that of
taking bad texts for good, which is the mixture's less the good texts' part in it and never
counts below zero.

Texts are compared by their shape, not their words: letters count as letters of either case, so that
the classifier serves every language.  It sees the frequencies of three-character shapes and how often words repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weaklabel.llm.tables import corpus_table
from weaklabel.llm.textbytes import Hasher, slices, utf8

# The classifier is fitted on about so many good and so many unlabelled texts at most.
GOOD_TEXTS, MIXED_TEXTS = 3000, 6000
SHAPES = 1 << 10
# Gradient steps, their size, and the penalty on large weights.
STEPS, RATE, DECAY = 200, 0.05, 1e-4

# Shapes of bytes: A-Z, a-z and all beyond ASCII, digits, and every other character as it is.
_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = 65, 97, 97, 48
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_HASH = Hasher()
# Further features: the share of words equal to the one before and to one of the NEAR before, and whether there are words.
NEAR = 4
WIDTH = SHAPES + 3


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts that lie end to end, and the place of each text's first word."""
    inside = ~_SPACE[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(at))
    begins[at[full]], finishes[at[full + 1] - 1] = inside[at[full]], inside[at[full + 1] - 1]
    starts = np.flatnonzero(begins)
    return _HASH.between(_HASH.prefixes(data), starts, np.flatnonzero(finishes) + 1), np.searchsorted(starts, at)


def features(column: pa.Array) -> np.ndarray:
    """One row of ``WIDTH`` numbers per whole text; null and empty texts have zeros."""
    data, offsets = utf8(column)
    out = np.zeros((len(column), WIDTH), np.float32)
    for i, j in slices(offsets):
        own, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        shape = _SHAPE[own]
        code = (shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:]) * np.uint32(2654435761) >> np.uint32(32 - 10)
        words, first = _words(own, at)
        for k in range(j - i):
            if (size := at[k + 1] - at[k] - 2) > 0:
                out[i + k, :SHAPES] = np.sqrt(np.bincount(code[at[k] : at[k] + size], minlength=SHAPES) / size)
            if len(w := words[first[k] : first[k + 1]]):
                near = np.zeros(len(w), bool)
                for step in range(1, NEAR + 1):
                    near[step:] |= w[step:] == w[:-step]
                out[i + k, SHAPES:] = np.count_nonzero(w[1:] == w[:-1]) / len(w), near.mean(), 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(slope, steps: int = STEPS) -> np.ndarray:
    """Weights, the last of them the offset, after ``steps`` steps of Adam down ``slope(weights)``."""
    weights, mean, square = np.zeros((3, WIDTH + 1), np.float32)
    for t in range(1, steps + 1):
        g = slope(weights) + DECAY * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        weights = (weights - RATE * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)).astype(np.float32)
    return weights


def _margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _total(x: np.ndarray, each: np.ndarray) -> np.ndarray:
    return np.append(each.astype(np.float32) @ x, each.sum())


def good_share(good: np.ndarray, mixed: np.ndarray) -> float:
    """The estimated share of good texts in the mixture.

    A classifier tells one half of either set apart.  On the other halves, the share of the mixture above a
    threshold is at least the good texts' share above it times the share sought; the tightest threshold decides."""
    a, b = good[::2], mixed[::2]
    weights = _descend(lambda w: _total(a, (_sigmoid(_margins(a, w)) - 1) / len(a)) + _total(b, _sigmoid(_margins(b, w)) / len(b)), STEPS // 2)
    a, b = (np.sort(_margins(x[1::2], weights)) for x in (good, mixed))
    if not len(a) or not len(b):
        return 0.5
    above = [1 - np.searchsorted(x, a) / len(x) for x in (a, b)]
    least = above[0] - len(a) ** -0.5
    bound = np.where(least > 0, (above[1] + len(b) ** -0.5) / np.where(least > 0, least, 1), np.inf)
    k = int(np.argmin(bound))
    return float(np.clip(above[1][k] / above[0][k], 0.01, 0.99))


def fit(good: np.ndarray, mixed: np.ndarray, share: float) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk with logistic loss."""

    def slope(w: np.ndarray) -> np.ndarray:
        own, all_ = _margins(good, w), _margins(mixed, w)
        as_bad = np.logaddexp(0, all_).mean() - share * np.logaddexp(0, own).mean()
        bad = _total(mixed, _sigmoid(all_) / len(mixed)) - share * _total(good, _sigmoid(own) / len(good))
        # Below zero the risk of bad texts is overfitted: only that is undone.
        return -bad if as_bad < 0 else bad + share * _total(good, (_sigmoid(own) - 1) / len(good))

    return _descend(slope)


def _drawn(rows: DataFrame, item: str, wanted: int) -> DataFrame:
    """About ``wanted`` rows at most, drawn by the hash of their ids."""
    share = min(1.0, wanted / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(item), F.lit(1_000_000)) < int(share * 1_000_000))


def train(documents: DataFrame, trusted: DataFrame, text: str = "text", item: str = "doc_id") -> np.ndarray | None:
    """The classifier's weights, from the documents whose ids are in ``trusted`` and from a sample of all.

    None without any trusted text.  Which of the sampled documents are good is never looked at."""

    def describe(batches):
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            rows = [row.tobytes() for row in features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["item", "features"])

    def sample(rows: DataFrame) -> np.ndarray:
        found = rows.select(F.col(item).cast("string"), text).mapInArrow(describe, "item string, features binary").collect()
        return np.frombuffer(b"".join(sorted(bytes(r.features) for r in found)), np.float32).reshape(-1, WIDTH)

    ids = _drawn(trusted.select(item).distinct(), item, GOOD_TEXTS)
    good, mixed = sample(documents.join(ids, item, "left_semi")), sample(_drawn(documents, item, MIXED_TEXTS))
    if not len(good):
        return None
    draw = np.random.default_rng(0)
    good, mixed = draw.permutation(good), draw.permutation(mixed)
    return fit(good, mixed, good_share(good, mixed))


def with_quality(documents: DataFrame, weights: np.ndarray | None, text: str = "text", name: str = "score") -> DataFrame:
    """``documents`` with a score from 0 to 1, higher for better texts, from the whole text.

    Null and empty texts are scored as texts without any features; without a classifier every score
    is 0.5.  ``name`` must be free in ``documents``."""
    place = documents.columns.index(text)
    held = documents.sparkSession.sparkContext.broadcast(weights)

    def judge(batches):
        weights = held.value
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            scores = np.full(len(batch), 0.5) if weights is None else _sigmoid(_margins(features(batch.column(place)), weights).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    return documents.mapInArrow(judge, T.StructType([*documents.schema.fields, T.StructField(name, T.DoubleType())]))


def held_out(item: F.Column) -> F.Column:
    """Whether a document's label is kept from training: a third of all, by the checksum of their ids."""
    return F.coalesce(F.crc32(item.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from the documents labelled good that are not held out."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = corpus_table(spark, data_dir, "labels").where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
    weights = train(documents.where(~held_out(F.col("doc_id"))), trusted)
    return with_quality(documents, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
