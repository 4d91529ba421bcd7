"""Mixing the sources of a corpus to target weights.

The mix takes a share of all words.  Each source's part follows its weight, up to a number
of repeats of the source; what a full source cannot take goes to the others by weight.
A document is emitted as often as its source's rate says: the whole part of the rate for
certain, the rest as the probability of one more copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weaklabel.llm.tables import corpus_table, written

SHARE = 1.5
MAX_REPEATS = 2.0
# Given to the sources in code point order, a null source last, again and again.
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: str) -> Column:
    """Number of words that ASCII white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(documents: DataFrame, text: str = "text", source: str = "source", weights: tuple[float, ...] = WEIGHTS,
                   share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row (mixed_source, source_size, target) per source, null included.

    Every target is the smaller of ``max_repeats`` times the source's size and the source's
    weight times one common level.  The windows below see one row per source.
    """
    sizes = written(documents.groupBy(F.col(source).alias("mixed_source")).agg(F.sum(word_count(text)).alias("source_size")), "source-sizes")
    order = Window.orderBy(F.col("mixed_source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    full = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(max_repeats))
    # As the level rises, sources fill up in the order of limit / weight.  The mix grows ever
    # slower, so of the levels at which the straight line after each such point reaches the
    # wanted total, the highest is the true one.
    everything = Window.partitionBy()
    so_far = Window.orderBy(F.col("limit") / F.col("weight"), F.col("mixed_source").asc_nulls_last())
    wanted = F.sum("source_size").over(everything) * F.lit(share)
    left = F.sum("weight").over(everything) - F.sum("weight").over(so_far)
    level = F.greatest(wanted / F.sum("weight").over(everything),
                       F.when(left > 0, (wanted - F.sum("limit").over(so_far)) / left))
    filled = full.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.lit(share >= max_repeats) | (F.col("level") * F.col("weight") >= F.col("limit"))
    return filled.select("mixed_source", "source_size", F.when(target, F.col("limit")).otherwise(
        F.col("level") * F.col("weight")).alias("target"))


def copies(rate: Column, seed: int, *key: str) -> Column:
    """The whole part of ``rate``, and one more with the probability of the rest, drawn from a
    hash of the key columns, so that every run draws alike."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def with_copies(documents: DataFrame, name: str = "copies", text: str = "text", source: str = "source", item: str = "doc_id",
                seed: int = 17, **how) -> DataFrame:
    """``documents`` with its source's size and target and the number of copies the mix takes.

    Null sources are one source.  Texts without words take no part in the sizes and are
    drawn at their source's rate; a source without any words has rate 0.  Repeated rows
    draw alike.
    """
    targets = written(source_targets(documents, text, source, **how), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return documents.join(targets, documents[source].eqNullSafe(targets.mixed_source), "left").drop("mixed_source").withColumn(
        name, copies(rate, seed, item, text))


def mixed(documents: DataFrame, text: str = "text", source: str = "source", item: str = "doc_id", **how) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns."""
    own = {c: f"own_{i}" for i, c in enumerate(documents.columns)}  # no column can clash with those added
    taken = with_copies(documents.withColumnsRenamed(own), "copies", own[text], own[source], own[item], **how)
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(
        *[F.col(new).alias(old) for old, new in own.items()])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that the mix takes of it beside its source's size and target."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return with_copies(documents).withColumn("size", word_count("text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
