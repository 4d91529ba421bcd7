"""Language identification in two steps: the family first, then the language within it.

Texts are compared by the frequencies of their hashed byte trigrams.  Linear support
vector machines, one for each pair of families and one for each pair of languages of a
family, are trained on labelled documents; the class with most votes wins.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weaklabel.llm.tables import corpus_table, written
from weaklabel.llm.textbytes import slices, utf8

# A model is fitted on about so many labelled documents of each language at most.
TRAINING_ROWS = 1500
BUCKETS = 1 << 12
UNKNOWN = "und"
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}

# Letters stay, A-Z in lower case; other ASCII bytes become spaces.
_CLASS = np.full(256, 32, np.uint32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(97, 123)
_CLASS[128:] = np.arange(128, 256)


def family_of(language: str) -> str:
    """A language outside the table is a family of its own, whatever its name."""
    return next((f for f, members in FAMILIES.items() if language in members), f"only {language}")


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that begins at each byte; the last two bytes begin none."""
    c = _CLASS[data]
    code = (c[:-2] << 16) | (c[1:-1] << 8) | c[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 12)


def _frequencies(column: pa.Array) -> np.ndarray:
    data, offsets = utf8(column)
    out = np.zeros((len(column), BUCKETS), np.float32)
    for i in range(len(column)):
        text = np.concatenate([[32], data[offsets[i] : offsets[i + 1]], [32]]).astype(np.uint8)
        if len(text) > 2:
            out[i] = np.bincount(_trigrams(text), minlength=BUCKETS) / (len(text) - 2)
    return out * np.float32(100)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", item: str = "doc_id",
          rows: int = TRAINING_ROWS) -> dict[str | None, tuple[list[str], dict[tuple[str, str], tuple[np.ndarray, float]]]]:
    """Fit the pairwise machines; the key None holds those between families.

    Of each language, the share of documents that gives about ``rows`` is drawn by the
    hash of their ids.  Rows without language are left out.
    """
    known = labelled.where(F.col(language).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, rows / n))])
    drawn = known.where(F.pmod(F.xxhash64(item), F.lit(1_000_000)) < share[F.col(language)] * 1_000_000).select(text, language)

    def features(batches):
        for batch in (b.slice(i, 200) for b in batches for i in range(0, len(b), 200)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(list(_frequencies(batch.column(0))), pa.list_(pa.float32()))], ["lang", "x"])

    data = written(drawn.mapInArrow(features, "lang string, x array<float>"), "language-features")
    data = data.select("lang", array_to_vector(F.col("x").cast("array<double>")).alias("features")).cache()
    families = defaultdict(list)
    for code in sorted(counts):
        families[family_of(code)].append(code)
    groups = {None: {f: tuple(members) for f, members in families.items()}} | {
        f: {m: (m,) for m in members} for f, members in families.items()}
    models = {}
    for name, classes in groups.items():
        models[name] = {}
        for a, b in combinations(sorted(classes), 2):
            pair = data.where(F.col("lang").isin(*classes[a], *classes[b])).withColumn(
                "label", F.col("lang").isin(*classes[b]).cast("double"))
            fit = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(pair)
            models[name][a, b] = fit.coefficients.toArray().astype(np.float32), float(fit.intercept)
    data.unpersist()
    return {name: (sorted(classes), models[name]) for name, classes in groups.items()}


def _decide(classes: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the place of the class with most won pairs, and how sure its pairs are."""
    won, sure = np.zeros((n, len(classes))), np.zeros((n, len(classes)))
    for (a, b), margin in margins.items():
        p = 1 / (1 + np.exp(-np.clip(2 * margin, -50, 50)))
        for name, own in ((a, 1 - p), (b, p)):
            won[:, classes.index(name)] += own > 0.5
            sure[:, classes.index(name)] += own / (len(classes) - 1)
    best = np.argmax(won + sure / 2, axis=1)
    return best, sure[np.arange(n), best] if len(classes) > 1 else np.ones(n)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(documents: DataFrame, models: dict, text: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``documents`` with the predicted language and a score from 0 to 1.

    The whole text is used.  A text that is null or has no letter gets ``und`` and score 0,
    as does every text where no language was learned.
    """
    place = documents.columns.index(text)
    held = documents.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        models = held.value
        pairs = [(name, pair, w, b) for name, (_, fits) in models.items() for pair, (w, b) in fits.items()]
        weights = np.stack([w for *_, w, _ in pairs], axis=1) if pairs else np.zeros((BUCKETS, 0), np.float32)
        for batch in batches:
            data, offsets = utf8(batch.column(place))
            n = len(batch)
            margins = np.zeros((n, len(pairs)))
            for i, j in slices(offsets, 1 << 20):
                # A space on either side of each text; trigrams across two texts are left out.
                at = np.repeat(offsets[i:j] - offsets[i], 2) + 0
                at[1::2] = offsets[i + 1 : j + 1] - offsets[i]
                padded = np.insert(data[offsets[i] : offsets[j]], at, 32)
                starts = offsets[i:j] - offsets[i] + 2 * np.arange(j - i)
                sizes = np.diff(offsets[i : j + 1])
                buckets = np.append(_trigrams(padded), [0, 0]) if len(padded) > 2 else np.zeros(len(padded), np.uint32)
                for k in range(len(pairs)):
                    sums = np.concatenate([[0], np.cumsum(weights[:, k][buckets], dtype=np.float64)])
                    margins[i:j, k] = 100 * (sums[starts + sizes] - sums[starts]) / np.maximum(sizes, 1) + pairs[k][3]
            column = {pair[:2]: margins[:, k] for k, pair in enumerate(pairs)}
            best, score = np.full(n, UNKNOWN, object), np.zeros(n)
            if models:
                families, fits = models[None]
                of, sure = _decide(families, {p: column[None, p] for p in fits}, n)
                for f, name in enumerate(families):
                    own = np.flatnonzero(of == f)
                    classes, fits = models[name]
                    within, surer = _decide(classes, {p: column[name, p][own] for p in fits}, len(own))
                    best[own], score[own] = np.array(classes, object)[within], sure[own] * surer
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score)], [*batch.schema.names, *names])

    schema = T.StructType([*documents.schema.fields, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    letters = has_letter(F.col(text))
    return documents.mapInArrow(predict, schema).withColumns({
        names[0]: F.when(letters, F.col(names[0])).otherwise(UNKNOWN), names[1]: F.when(letters, F.col(names[1])).otherwise(0.0)})


def held_out(item: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of their ids."""
    return F.coalesce(F.crc32(item.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the documents that are not held out."""
    documents = corpus_table(spark, data_dir, "documents")
    models = train(documents.where(~held_out(F.col("doc_id"))))
    return with_language(documents.select("doc_id", "text"), models).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
