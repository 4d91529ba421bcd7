"""Lexicon-driven text annotation as joins.

Tokens are exploded and equi-joined to the lexicon or name list (a small,
size-checked broadcast), then aggregated back per key.  When the input is
already hash-partitioned by the key (as after de-duplication), the explode,
broadcast join, aggregate and join back all run without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weaklabel.functions.text import ALNUM_RUN_RE, LEXICON_TOKEN_RE, regex_tokens

NAME_BOUNDARY = r"[\p{L}\p{N}]"
# Sentiment means are rounded to this many decimals, so that scores do not depend
# on the order in which partial sums were added (thresholds and bin edges then
# see the same value on every run and cluster size).
SCORE_DIGITS = 12


def sentiment_of(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """``keys, polarity, subjectivity``: the mean non-NULL lexicon value over the
    lower-cased tokens that have one, each occurrence counted.  Keys without any
    hit are absent; callers left-join and default to 0."""
    lex = lexicon.where(F.col("polarity").isNotNull() | F.col("subjectivity").isNotNull()).select(
        F.col("word").alias("_tok"), "polarity", "subjectivity"
    )
    toks = df.where(F.col(text).isNotNull()).select(
        *keys, F.explode(regex_tokens(F.lower(F.col(text)), LEXICON_TOKEN_RE)).alias("_tok")
    )
    hits = toks.join(lex, "_tok")
    return hits.groupBy(*keys).agg(
        F.round(F.avg("polarity"), SCORE_DIGITS).alias("polarity"),
        F.round(F.avg("subjectivity"), SCORE_DIGITS).alias("subjectivity"),
    )


def add_sentiment(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """Adds ``polarity`` and ``subjectivity`` (0 without lexicon hits, NULL for NULL text).
    ``keys`` must identify rows of ``df``."""
    s = sentiment_of(df, keys, text, lexicon)
    j = df.join(s, keys, "left")
    null_text = F.col(text).isNull()
    return j.withColumn(
        "polarity", F.when(null_text, F.lit(None)).otherwise(F.coalesce("polarity", F.lit(0.0)))
    ).withColumn(
        "subjectivity", F.when(null_text, F.lit(None)).otherwise(F.coalesce("subjectivity", F.lit(0.0)))
    )


def _name_keys(names: DataFrame) -> DataFrame:
    """Each name with its first letter/digit run, the equi-join key for candidates."""
    first = F.regexp_extract(F.col("name"), r"^[\p{L}\p{N}]+", 0)
    return names.select(F.col("name"), first.alias("_run")).where(F.col("_run") != "").distinct()


def name_candidates(df: DataFrame, keys: list[str], text: str, names: DataFrame) -> DataFrame:
    """``keys, name`` for names whose first word occurs as a whole letter/digit run of the text."""
    runs = df.where(F.col(text).isNotNull()).select(
        *keys, F.explode(F.array_distinct(regex_tokens(F.col(text), ALNUM_RUN_RE))).alias("_run")
    )
    return runs.join(_name_keys(names), "_run").select(*keys, "name")


def mention_pattern(name: F.Column) -> F.Column:
    """Regex for ``name`` as a whole: not preceded or followed by a letter or digit."""
    return F.concat(
        F.lit(f"(?<!{NAME_BOUNDARY})\\Q"), name, F.lit(f"\\E(?!{NAME_BOUNDARY})")
    )


def add_person_flag(df: DataFrame, keys: list[str], text: str, names: DataFrame, out: str = "has_person",
                    only_where=None) -> DataFrame:
    """Adds boolean ``out``: some listed name occurs case-sensitively and not inside a
    longer word.  ``only_where`` restricts the (costlier) search to rows that need it;
    other rows get false."""
    scope = df if only_where is None else df.where(only_where)
    cands = name_candidates(scope, keys, text, names)
    found = (
        cands.join(scope.select(*keys, text), keys)
        .where(F.regexp(F.col(text), mention_pattern(F.col("name"))))
        .groupBy(*keys).agg(F.lit(True).alias(out))
    )
    return df.join(found, keys, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def token_spans(df: DataFrame, keys: list[str], text: str, pattern: str) -> DataFrame:
    """``keys, idx, start, end, token``: every match of ``pattern`` in order, with
    0-based character offsets.

    Matches and the gaps between them come from the same left-to-right scan
    (``regexp_extract_all`` and ``split``), so match i starts after gaps 0..i and
    matches 0..i-1; a running sum per key gives the offsets.
    """
    toks = regex_tokens(F.col(text), pattern)
    gaps = F.split(F.col(text), pattern, -1)
    exploded = df.where(F.col(text).isNotNull()).select(
        *keys, F.posexplode(F.arrays_zip(F.slice(gaps, 1, F.size(toks)).alias("gap"), toks.alias("tok")))
    )
    w = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.length(F.col("col.gap")) + F.length(F.col("col.tok"))
    return exploded.select(
        *keys, F.col("pos").cast("int").alias("idx"), F.col("col.tok").alias("token"),
        F.sum(step).over(w).cast("int").alias("end"),
    ).withColumn("start", (F.col("end") - F.length("token")).cast("int")).select(
        *keys, "idx", "start", "end", "token"
    )


def mention_spans(df: DataFrame, keys: list[str], text: str, names: DataFrame) -> DataFrame:
    """``keys, start, end, name``: occurrences of listed names, case-sensitive and not
    inside a longer word.  Overlapping occurrences keep the longer, then the earlier.

    Candidate names come from an equi-join on the name's first letter/digit run;
    the occurrences of each candidate are found by one regex scan, and their
    offsets from the lengths of the gaps between them (every occurrence has the
    name's length).  Overlaps are resolved per row by a greedy pass over the
    spans sorted by length descending, then start.
    """
    cands = name_candidates(df, keys, text, names).distinct()
    pat = mention_pattern(F.col("name"))
    occ = cands.join(df.select(*keys, text), keys).select(
        *keys, "name", F.length("name").alias("_len"), F.split(F.col(text), pat, -1).alias("_gaps"))
    k = F.size("_gaps") - 1
    starts = F.transform(
        F.sequence(F.lit(0), F.greatest(k - 1, F.lit(0))),
        lambda i: F.aggregate(F.slice(F.col("_gaps"), 1, i + 1), F.lit(0), lambda a, g: a + F.length(g))
        + i * F.col("_len"))
    spans = occ.where(k >= 1).select(
        *keys, F.explode(F.transform(starts, lambda s: F.struct(
            (-F.col("_len")).alias("neg_len"), s.alias("start"), F.col("name").alias("name")))).alias("_s"))
    per = spans.groupBy(*keys).agg(F.array_sort(F.collect_list("_s")).alias("_c"))
    empty = F.array().cast("array<struct<neg_len:int,start:int,name:string>>")
    kept = F.aggregate(
        F.col("_c"), empty,
        lambda acc, s: F.when(
            F.exists(acc, lambda a: (a["start"] < s["start"] - s["neg_len"]) & (s["start"] < a["start"] - a["neg_len"])),
            acc).otherwise(F.concat(acc, F.array(s))))
    return per.select(*keys, F.explode(kept).alias("_k")).select(
        *keys, F.col("_k.start").cast("int").alias("start"),
        (F.col("_k.start") - F.col("_k.neg_len")).cast("int").alias("end"), F.col("_k.name").alias("name"))
