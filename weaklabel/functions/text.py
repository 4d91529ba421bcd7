"""Text patterns and projections shared by rules, slices and features.

Java regular expressions differ from Python's in ways that change results,
so each pattern below spells out its character classes:

* whitespace follows Python's ``str.split()``: Unicode separators (``\\p{Z}``),
  the ASCII controls ``\\t \\n \\v \\f \\r``, the information separators
  ``\\x1c``-``\\x1f`` and ``\\x85``;
* word characters are Unicode letters, digits and ``_`` (Java's ``\\w`` is
  ASCII-only);
* ``(?d)`` makes ``\\n`` the only line terminator, as in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as whitespace.
WS_CLASS = r"\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85"
# A word: a maximal run of non-whitespace.
WORD_RE = rf"[^{WS_CLASS}]+"
# Lexicon tokens: runs of letters, digits, '_' or apostrophe.
LEXICON_TOKEN_RE = r"[\p{L}\p{N}_']+"
# Word and punctuation tokens: lexicon-token runs or single other non-space characters.
TAG_TOKEN_RE = rf"[\p{{L}}\p{{N}}_']+|[^\p{{L}}\p{{N}}_'{WS_CLASS}]"
# Feature tokens: runs of two or more letters, digits or '_'.
FEATURE_TOKEN_RE = r"[\p{L}\p{N}_]{2,}"
# A run of letters or digits, used to find name candidates.
ALNUM_RUN_RE = r"[\p{L}\p{N}]+"
# A short link such as bit.ly: a word character followed by '.ly', case-sensitive.
SHORT_LINK_RE = r"[\p{L}\p{N}_]\.ly"
# 'check' then later 'out' on the same line, any case.
CHECK_OUT_RE = r"(?iud)check.*out"
# A link: from 'http', 'ftp' or 'www.' (any case) to the end of its non-whitespace run.
LINK_RE = rf"(?i)(?:http|ftp|www\.)[^{WS_CLASS}]*"


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words, as ``len(text.split())``; 0 for empty text."""
    return F.regexp_count(text, F.lit(WORD_RE))


def lower_text(text: Column) -> Column:
    return F.lower(text)


def regex_tokens(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def feature_tokens(text: Column) -> Column:
    """Lower-cased runs of two or more word characters."""
    return regex_tokens(F.lower(text), FEATURE_TOKEN_RE)


def remove_links(text: Column) -> Column:
    """Delete every link (http, ftp or www. and the non-space run after it)."""
    return F.regexp_replace(text, LINK_RE, "")


def same_text(text: Column) -> Column:
    """Text in lower case, trimmed, with each run of Unicode white space as one space: equal for
    texts that differ in nothing else.  NULL where nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), f"[{WS_CLASS}]+", " ")), F.lit(""))


def clean_text(text: Column) -> Column:
    """Links removed; all but ASCII letters, digits, '/', apostrophe and space become a
    space; trimmed; space runs collapsed.  Case is kept."""
    # Java looks up \p{Alnum}, which is ASCII only, in a table; three ranges in a negated class cost several times as much.
    kept = F.regexp_replace(remove_links(text), r"[^\p{Alnum}/' ]", " ")
    return F.regexp_replace(F.trim(kept), " {2,}", " ")
