"""Synonym lookups from a thesaurus table (word, pos, sense_rank, lemma_rank, lemma)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lemma_text(lemma: Column) -> Column:
    """A lemma as text: multi-word lemmas use '_' between words."""
    return F.regexp_replace(lemma, "_", " ")


def synonym_sets(thesaurus: DataFrame) -> DataFrame:
    """``word, synonyms``: sorted distinct lower-cased lemmas over all senses and tags,
    without the word itself (compared lower-cased)."""
    lem = F.lower(lemma_text(F.col("lemma")))
    g = thesaurus.groupBy("word").agg(F.collect_set(lem).alias("_s"))
    return g.select("word", F.array_sort(F.array_remove(F.col("_s"), F.lower(F.col("word")))).alias("synonyms"))


def primary_synonyms(thesaurus: DataFrame) -> DataFrame:
    """``word, pos, synonym``: the lemma of smallest (sense_rank, lemma_rank, lemma) per
    (word, pos), kept only when it differs from the word ignoring case."""
    first = thesaurus.groupBy("word", "pos").agg(
        F.min(F.struct("sense_rank", "lemma_rank", "lemma"))["lemma"].alias("_l"))
    syn = lemma_text(F.col("_l"))
    return first.where(F.lower(syn) != F.lower(F.col("word"))).select("word", "pos", syn.alias("synonym"))
