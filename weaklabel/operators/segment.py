"""Dictionary segmentation of unspaced (Han) text, as joins.

Each maximal run of Han characters is split left to right, taking at each
position the longest dictionary word that starts there, else one character.
Other maximal runs of non-whitespace characters stay whole.

Plan: the lines are hash-partitioned by their key once; every later step
(explode of substrings no longer than the longest word, join to the small
dictionary, longest match per offset, the left-to-right walk and re-assembly)
groups by a superset of that key and so runs without another shuffle.  The work
is linear in the length of a run.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weaklabel.functions.text import WS_CLASS

CHUNK_RE = r"\p{IsHan}+|[^" + WS_CLASS + r"\p{IsHan}]+"
LETTERS_ONLY_RE = r"^\p{L}+$"
# Runs that are Python objects at a time.
RUNS = 64


def chunks(lines: DataFrame, key: str, text: str) -> DataFrame:
    """``key, cidx, chunk, is_han``: maximal Han runs and other non-space runs, in order."""
    return lines.select(
        key, F.posexplode(F.regexp_extract_all(F.col(text), F.lit(CHUNK_RE), 0)).alias("cidx", "chunk")
    ).withColumn("is_han", F.col("chunk").rlike(r"^\p{IsHan}"))


def _longest_matches(han: DataFrame, key: str, dictionary: DataFrame) -> DataFrame:
    """``key, cidx, found``: offsets ``o`` at which dictionary words start, with the longest length ``l`` (>= 2) there."""
    words = dictionary.select(F.col("word").alias("_sub")).where(F.length("_sub") >= 2).distinct()
    max_len = words.agg(F.coalesce(F.max(F.length("_sub")), F.lit(2))).scalar()
    # The look-ahead gives, for every offset, the characters that a word could take there.
    ahead = F.concat(F.lit(r"(?=(\p{IsHan}{1,"), max_len.cast("string"), F.lit("}))"))
    offs = han.select(key, "cidx", F.posexplode(F.regexp_extract_all("chunk", ahead, F.lit(1))).alias("o", "_piece"))
    cands = offs.where(F.length("_piece") >= 2).select(
        key, "cidx", "o", "_piece", F.explode(F.sequence(F.lit(2), F.length("_piece"))).alias("l")).select(
        key, "cidx", "o", "l", F.substring(F.col("_piece"), F.lit(1), F.col("l")).alias("_sub"))
    hits = cands.join(words, "_sub")
    best = hits.groupBy(key, "cidx", "o").agg(F.max("l").alias("l"))
    return best.groupBy(key, "cidx").agg(F.collect_list(F.struct("o", "l")).alias("found"))


@F.arrow_udf(T.StringType())
def _walk(chunk: pa.Array, offsets: pa.Array, lengths: pa.Array) -> pa.Array:
    """Tokens of each run, joined by one space: from the left, the longest word at each offset, else one
    character.  Runs come and go as one string and two arrays of numbers, and few of them are Python objects at
    a time, since a batch of those takes many times its memory."""

    def tokens(text: str, at_offsets: list[int] | None, longest: list[int] | None) -> str:
        words = dict(zip(at_offsets or [], longest or []))
        out, at = [], 0
        while at < len(text):
            out.append(text[at : at + words.get(at, 1)])
            at += len(out[-1])
        return " ".join(out)

    pieces = ([column.slice(at, RUNS).to_pylist() for column in (chunk, offsets, lengths)] for at in range(0, len(chunk), RUNS))
    return pa.concat_arrays([pa.array([], pa.string()), *(pa.array([tokens(*row) for row in zip(*piece)], pa.string()) for piece in pieces)])


def segment(lines: DataFrame, key: str, text: str, dictionary: DataFrame) -> DataFrame:
    """``key, cidx, tidx, token``: tokens of every line in order (``(cidx, tidx)`` ascending)."""
    lines = lines.where(F.col(text).isNotNull()).select(key, text).repartition(key)
    ch = chunks(lines, key, text)
    han = ch.where("is_han")
    found = _longest_matches(han, key, dictionary)
    walked = han.join(found, [key, "cidx"], "left").select(key, "cidx", _walk("chunk", "found.o", "found.l").alias("toks"))
    han_toks = walked.select(key, "cidx", F.posexplode(F.split("toks", " ")).alias("tidx", "token"))
    other = ch.where(~F.col("is_han")).select(key, "cidx", F.lit(0).alias("tidx"), F.col("chunk").alias("token"))
    return han_toks.unionByName(other)


def segment_text(lines: DataFrame, key: str, text: str, dictionary: DataFrame) -> DataFrame:
    """``key, pos, token``: one row per token with its 0-based index in the line."""
    toks = segment(lines, key, text, dictionary)
    arr = toks.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("cidx", "tidx", "token"))).alias("_t"))
    return arr.select(key, F.posexplode(F.col("_t.token")).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int"))


def clean_word_list(words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct words after trimming white space; empty results dropped.  Case is kept."""
    trimmed = F.regexp_replace(F.col(col), rf"^[{WS_CLASS}]+|[{WS_CLASS}]+$", "")
    return words.select(trimmed.alias("word")).where(F.col("word") != "").distinct()


def filtered_tokens(lines: DataFrame, key: str, text: str, dictionary: DataFrame,
                    stop_words: DataFrame) -> DataFrame:
    """``key, cidx, tidx, token`` of tokens made only of letters and not stop words (case-sensitive)."""
    toks = segment(lines, key, text, dictionary).where(F.col("token").rlike(LETTERS_ONLY_RE))
    stops = clean_word_list(stop_words).select(F.col("word").alias("token"))
    return toks.join(stops, "token", "left_anti")


def joined_tokens(lines: DataFrame, key: str, text: str, dictionary: DataFrame,
                  stop_words: DataFrame) -> DataFrame:
    """``key, tokens``: kept tokens in order joined by one space; empty when none."""
    toks = filtered_tokens(lines, key, text, dictionary, stop_words)
    per = toks.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("cidx", "tidx", "token"))).alias("_t"))
    return lines.select(key).join(per, key, "left").select(
        key, F.coalesce(F.array_join(F.col("_t.token"), " "), F.lit("")).alias("tokens"))
