"""Labeling rules and their application as one projection.

A rule is a name, a vote and a boolean condition over a few standard helper
columns.  A rule abstains (-1) unless its condition holds, and on NULL input.
Helper columns come from named preprocessors, each run once per application
no matter how many rules need it:

* ``_text``: the text column; ``_t``: its lower-cased form (``lower``)
* ``_n_words``: number of whitespace-separated words (``n_words``)
* ``polarity``, ``subjectivity``: lexicon sentiment (``sentiment``)
* ``has_person``: a listed person name occurs in a text of fewer than 20 words (``person``)

The label matrix is a ``votes array<int>`` column in rule order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weaklabel.functions.text import CHECK_OUT_RE, word_count
from weaklabel.operators.lexicon import add_person_flag, add_sentiment

ABSTAIN, HAM, SPAM = -1, 0, 1


@dataclass(frozen=True)
class LabelingRule:
    """A named vote rule: ``vote`` where ``condition()`` holds, else -1.

    A rule that can cast more than one vote gives ``votes``: (condition, vote)
    pairs tried in order; the first that holds decides."""

    name: str
    condition: Callable[[], Column] | None
    vote: int
    needs: tuple[str, ...] = ()
    votes: tuple[tuple[Callable[[], Column], int], ...] = ()

    def cases(self) -> list[tuple[Callable[[], Column], int]]:
        return list(self.votes) if self.votes else [(self.condition, self.vote)]

    def column(self) -> Column:
        out = F.lit(ABSTAIN)
        for cond, vote in reversed(self.cases()):
            out = F.when(cond(), F.lit(vote)).otherwise(out)
        return out


@dataclass
class Resources:
    """Side tables the preprocessors join to."""

    lexicon: DataFrame | None = None
    names: DataFrame | None = None
    extra: dict = field(default_factory=dict)


def _t() -> Column:
    return F.col("_t")


def contains_any(words: Sequence[str]) -> Callable[[], Column]:
    """Any word is a substring of the lower-cased text."""
    def cond() -> Column:
        c = _t().contains(words[0])
        for w in words[1:]:
            c = c | _t().contains(w)
        return c
    return cond


def check_out_cond() -> Column:
    return F.col("_text").rlike(CHECK_OUT_RE)


def short_cond(limit: int = 5) -> Callable[[], Column]:
    return lambda: F.col("_n_words") < limit


def polarity_above(th: float) -> Callable[[], Column]:
    return lambda: F.col("polarity") > th


def polarity_below(th: float) -> Callable[[], Column]:
    return lambda: F.col("polarity") < th


def subjectivity_at_least(th: float) -> Callable[[], Column]:
    return lambda: F.col("subjectivity") >= th


def subjectivity_above(th: float) -> Callable[[], Column]:
    return lambda: F.col("subjectivity") > th


def person_cond() -> Column:
    return (F.col("_n_words") < 20) & F.col("has_person")


def keyword_rule(name: str, words: Sequence[str], vote: int) -> LabelingRule:
    return LabelingRule(name, contains_any(list(words)), vote, ("lower",))


# The ten comment spam rules, in vote order.
SPAM_RULES: list[LabelingRule] = [
    keyword_rule("my", ["my"], SPAM),
    keyword_rule("subscribe", ["subscribe"], SPAM),
    keyword_rule("link", ["http"], SPAM),
    keyword_rule("please", ["please", "plz"], SPAM),
    keyword_rule("song", ["song"], HAM),
    LabelingRule("check_out", check_out_cond, SPAM),
    LabelingRule("short", short_cond(5), HAM, ("n_words",)),
    LabelingRule("person", person_cond, HAM, ("n_words", "person")),
    LabelingRule("polarity", polarity_above(0.9), HAM, ("sentiment",)),
    LabelingRule("subjectivity", subjectivity_at_least(0.5), HAM, ("sentiment",)),
]
SPAM_RULE_NAMES = [r.name for r in SPAM_RULES]

# The four quick-start rules.
QUICKSTART_RULES: list[LabelingRule] = [
    keyword_rule("keyword_my", ["my"], SPAM),
    LabelingRule("regex_check_out", check_out_cond, SPAM),
    LabelingRule("short_comment", short_cond(5), HAM, ("n_words",)),
    LabelingRule("lexicon_polarity", polarity_above(0.3), HAM, ("sentiment",)),
]

# Star phrases of reviews: a low phrase votes 0 before any high phrase is looked at.
LOW_STAR_PHRASES = ["one star", "1 star", "two star", "2 star", "3 star", "three star", "3.5 star", "2.5 star",
                    "1 out of 5", "2 out of 5", "3 out of 5"]
HIGH_STAR_PHRASES = ["5 stars", "five stars", "four stars", "4 stars", "4.5 stars"]
# Reviews whose candidate shares its author with more than this many history books.
SHARED_AUTHOR_MIN = 15

# The five book review rules, in vote order; ``n_same`` comes from the history overlap.
REVIEW_RULES: list[LabelingRule] = [
    LabelingRule("stars", None, SPAM, ("lower",),
                 votes=((contains_any(LOW_STAR_PHRASES), HAM), (contains_any(HIGH_STAR_PHRASES), SPAM))),
    LabelingRule("shared_author", lambda: F.col("n_same") > SHARED_AUTHOR_MIN, 1),
    LabelingRule("polarity_positive", polarity_above(0.3), 1, ("sentiment",)),
    LabelingRule("subjectivity_positive", subjectivity_above(0.75), 1, ("sentiment",)),
    LabelingRule("polarity_negative", polarity_below(0.0), 0, ("sentiment",)),
]
REVIEW_RULE_NAMES = [r.name for r in REVIEW_RULES]

PREPROCESSOR_ORDER = ["lower", "n_words", "sentiment", "person"]
# Preprocessors that read helper columns of others.
PREREQUISITES: dict[str, tuple[str, ...]] = {"person": ("n_words",)}

# A preprocessor adds helper columns: (df, keys, resources) -> df, reading ``_text``.
Preprocessor = Callable[[DataFrame, list[str], Resources], DataFrame]

PREPROCESSORS: dict[str, Preprocessor] = {
    "lower": lambda df, keys, res: df.withColumn("_t", F.lower(F.col("_text"))),
    "n_words": lambda df, keys, res: df.withColumn("_n_words", word_count(F.col("_text"))),
    "sentiment": lambda df, keys, res: add_sentiment(df, keys, "_text", res.lexicon),
    "person": lambda df, keys, res: add_person_flag(df, keys, "_text", res.names,
                                                    only_where=F.col("_n_words") < 20),
}


def register_preprocessor(name: str, fn: Preprocessor, after: Sequence[str] = ()) -> None:
    """Make ``name`` available to rules' ``needs``; it runs once per application, after
    the built-in preprocessors and those in ``after``, whose helper columns it may read,
    however many rules need it."""
    if missing := [a for a in after if a not in PREPROCESSORS]:
        raise ValueError(f"preprocessor {name} comes after unknown {missing}")
    PREPROCESSORS[name], PREREQUISITES[name] = fn, tuple(after)
    if name not in PREPROCESSOR_ORDER:
        PREPROCESSOR_ORDER.append(name)


def _run_preprocessor(name: str, df: DataFrame, keys: list[str], res: Resources) -> DataFrame:
    if name not in PREPROCESSORS:
        raise ValueError(f"unknown preprocessor {name}")
    return PREPROCESSORS[name](df, keys, res)


def python_rule(name: str, fn: Callable[[str], bool], vote: int, column: str = "_text") -> LabelingRule:
    """A rule from a plain Python predicate on one column.

    The predicate runs in Arrow batches (a vectorised pandas UDF), which is the
    slow path: prefer a Column condition when the rule can be written as one."""

    @pandas_udf("boolean")
    def holds(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else bool(fn(v)))

    return LabelingRule(name, lambda: holds(F.col(column)), vote)


def python_votes_rule(name: str, fn: Callable[..., int | None], votes: Sequence[int] = (SPAM, HAM),
                      columns: Sequence[str] = ("_text",), needs: tuple[str, ...] = (), **side_data) -> LabelingRule:
    """A rule from a plain Python function that casts one of several ``votes``.

    It gets the values of ``columns`` in order and ``side_data`` (small lookups, sent to
    every task) by name; None or any other result abstains.  Runs in Arrow batches."""

    @pandas_udf("int")
    def voted(*values: pd.Series) -> pd.Series:
        return pd.Series([fn(*row, **side_data) for row in zip(*values)], dtype="Int32")

    return LabelingRule(name, None, votes[0], needs, tuple((lambda v=v: voted(*[F.col(c) for c in columns]) == v, v) for v in votes))


def check_rules(rules: Sequence[LabelingRule], cardinality: int = 2) -> None:
    names = [r.name for r in rules]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate rule names: {names}")
    for r in rules:
        for _, vote in r.cases():
            if not -1 <= vote < cardinality:
                raise ValueError(f"rule {r.name} votes {vote}, outside -1..{cardinality - 1}")


def annotate(df: DataFrame, needs: set[str], keys: list[str], text: str, res: Resources) -> DataFrame:
    """Add the helper columns of the named preprocessors (and their prerequisites)."""
    while more := {p for n in needs for p in PREREQUISITES.get(n, ())} - needs:
        needs = needs | more
    out = df.withColumn("_text", F.col(text))
    for p in PREPROCESSOR_ORDER:
        if p in needs:
            out = _run_preprocessor(p, out, keys, res)
    return out


def apply_rules(df: DataFrame, rules: Sequence[LabelingRule], keys: list[str], text: str = "text",
                resources: Resources | None = None, keep_helpers: bool = False) -> DataFrame:
    """Adds ``votes``: one vote per rule, in rule order.  ``keys`` must identify rows."""
    check_rules(rules)
    res = resources or Resources()
    needs = {n for r in rules for n in r.needs}
    out = annotate(df, needs, keys, text, res)
    out = out.withColumn("votes", F.array(*[r.column() for r in rules]))
    if keep_helpers:
        return out
    return out.select(*[c for c in df.columns if c != "votes"], "votes")
