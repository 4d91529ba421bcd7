"""Bag-of-words features as DataFrame operators.

Terms are counted within their row, from its sorted terms.  So counting needs no
shuffle, and a task holds the terms of one row at a time, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weaklabel.functions.hashing import md5_int
from weaklabel.functions.text import feature_tokens

# Hashed token ids: 1 + hash mod this many buckets; 0 is the padding id.
TOKEN_ID_BUCKETS = 30000
# Length of the fixed token-id sequences.
SEQUENCE_LENGTH = 40


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space.  ``tokens`` should be a column
    reference: the lambda reads it once per element."""
    n = F.size(tokens)
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda i: F.concat(tokens[i - 1], F.lit(" "), tokens[i]))
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def term_counts(df: DataFrame, key: str, text: str, ngram_max: int = 2) -> DataFrame:
    """``key, term, tf``: counts of unigrams (and bigrams when ``ngram_max`` is 2).  ``key`` identifies rows."""
    tokenized = df.where(F.col(text).isNotNull()).select(key, feature_tokens(F.col(text)).alias("_toks"))
    toks, terms = F.col("_toks"), F.col("_terms")
    ordered = tokenized.select(key, F.sort_array(F.concat(toks, bigrams(toks)) if ngram_max >= 2 else toks).alias("_terms"))
    # Equal terms stand together, so a term occurs from its first place up to the next term's.
    # A row without terms is not filtered out: Spark would count its terms anew for that, for each of them.
    places = F.sequence(F.lit(0), F.greatest(F.size(terms), F.lit(1)) - 1)
    first = F.filter(places, lambda i: (i < F.size(terms)) & ((i == 0) | (F.get(terms, i) != F.get(terms, i - 1))))
    placed = ordered.select(key, "_terms", first.alias("_first"))
    counted = F.transform("_first", lambda i, n: F.struct(
        F.get(terms, i).alias("term"), (F.coalesce(F.get(F.col("_first"), n + 1), F.size(terms)) - i).alias("tf")))
    return placed.select(key, F.inline(counted))


def dense_index(values: DataFrame, col: str, out: str = "idx") -> DataFrame:
    """``col, out``: a gap-free 0-based index of the distinct values of ``col`` in
    ascending order, computed without gathering the values in one task.

    The distinct values are range-partitioned and sorted, tagged with
    ``monotonically_increasing_id`` (partition id in the upper bits, position in
    the partition in the lower 33) and checkpointed so the tags are fixed.  The
    per-partition counts (one row per partition) give each partition's offset.
    """
    spark = values.sparkSession
    from weaklabel.session import checkpoint_root

    checkpoint_root(spark)
    sorted_vals = (values.select(col).distinct().repartitionByRange(col).sortWithinPartitions(col)
                   .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_vals.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, run = [], 0
    for row in sorted(counts, key=lambda r: r["_p"]):
        offsets.append((int(row["_p"]), run))
        run += int(row["_n"])
    off = spark.createDataFrame(offsets or [(0, 0)], "_p bigint, _off bigint")
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (sorted_vals.withColumn("_p", part).join(F.broadcast(off), "_p")
            .select(col, (F.col("_off") + pos).cast("int").alias(out)))


def vectorize(rows: DataFrame, counts: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """``key, indices, counts``: per row of ``rows``, the ascending vocabulary indices
    of its terms (from ``counts``: ``key, term, tf``) and their counts, aligned.
    Terms outside ``vocab`` (``term, idx``) drop out; rows without any keep empty arrays."""
    hits = counts.join(vocab, "term")
    per = hits.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("idx", "tf"))).alias("_e"))
    return rows.select(key).join(per, key, "left").select(
        key,
        F.coalesce(F.col("_e.idx"), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("_e.tf"), F.array().cast("array<int>")).alias("counts"),
    )


def token_id(token: Column, buckets: int = TOKEN_ID_BUCKETS) -> Column:
    """1 + (first 8 hex digits of MD5 of the token) mod ``buckets``."""
    return (F.lit(1) + F.pmod(md5_int(token), F.lit(buckets))).cast("int")


def token_id_sequence(text: Column, length: int = SEQUENCE_LENGTH) -> Column:
    """Ids of the first ``length`` feature tokens, padded with 0 to ``length``."""
    ids = F.transform(F.slice(feature_tokens(text), 1, length), lambda t: token_id(t))
    return F.concat(ids, F.array_repeat(F.lit(0), F.lit(length) - F.size(ids)))
