"""URL filters: many pattern rules, of which each URL meets only a few.

A rule's pattern shows which literal tokens every matching URL must hold.  The rule is filed
under the one that fewest URLs have.  A URL's tokens fetch the rules filed under them, and only those
run their regular expressions.  Rules come as Python values or as a table.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.llm.tables import corpus_table, unused

# Rules sent to every task at once; a longer list is matched in several blocks.
BLOCK_RULES = 200_000
TOKEN = r"[a-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, the tokens it needs, and what it decides.
    Of several rules that fit, the one of the highest rank wins, then the last by name."""

    name: str | None
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def needed_tokens(pattern: str) -> tuple[str, ...]:
    """Tokens that every URL holds which ``pattern`` matches from its start on: runs of letters and digits
    that are written out, always stand there, and have other literal characters on both sides."""
    plain = re.sub(r"\\[A-Za-z0-9]|\\(.)|\[\^?\]?(?:\\.|[^\]\\])*\]", lambda m: "/" if m[1] else _ANY, pattern)
    while (group := re.sub(r"\((\?[:=!<]*)?([^()]*)\)([?*{]?)", lambda m: _ANY + m[3] if m[1] not in (None, "?:") or m[3] or "|" in m[2] else m[2], plain)) != plain:
        plain = group
    if "|" in plain:
        return ()
    plain = re.sub(r".(?:[?*]|\{[^}]*\})|(?<=.)\+|\.", _ANY, plain).replace("^", "")
    return tuple(dict.fromkeys(re.findall(rf"(?<![a-z0-9{_ANY}]){TOKEN}(?=[^a-z0-9{_ANY}])", plain.lower())))


# Stands for any characters while a pattern is searched for tokens.
_ANY = "\0"


def rules_of(table: DataFrame) -> tuple[UrlRule, ...]:
    """Rules from a table with ``name, pattern, verdict, rank``.  A pattern is a regular expression that is
    matched from the start of host and path on; rows without one are left out."""
    rows = table.where(F.col("pattern").isNotNull()).select("name", "pattern", "verdict", "rank").distinct().collect()
    return tuple(UrlRule(r.name, r.pattern, needed_tokens(r.pattern), r.verdict, r["rank"]) for r in sorted(rows, key=str))


def host_rule(verdict: str, host: str, path: str) -> UrlRule:
    """Fits a host and its subdomains where the path starts with ``path``; longer rules win."""
    whole = re.findall(TOKEN, host.lower()) + re.findall(rf"{TOKEN}(?=[^a-z0-9])", path.lower())
    return UrlRule(host + path, rf"(?:[^/]*\.)?{re.escape(host + path)}", tuple(whole), verdict, len(host + path))


def word_rule(verdict: str, word: str) -> UrlRule:
    """Fits hosts with ``word`` between other characters than letters and digits."""
    return UrlRule(None, rf"(?:[^/]*[^a-z0-9/])?{word}(?![a-z0-9])", (word,), verdict, 0)


SITE_RULES = (
    host_rule("allow", "org", "/"),
    host_rule("block", "example.org", "/es/"),
    host_rule("block", "example.org", "/en/1"),
    host_rule("allow", "com", "/fr/"),
    host_rule("block", "com", "/de/"),
)
# Words in host names of advertising, adult, gambling, pharmacy and link-farm sites.
BAD_HOST_WORDS = ("ads", "adult", "bets", "casino", "escort", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx")
RULES = SITE_RULES + tuple(word_rule("block", w) for w in BAD_HOST_WORDS)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address_tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(address, UPPER, LOWER), F.lit(TOKEN), F.lit(0)))


def filed_rules(address: Column, pages: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, list[UrlRule]]:
    """The rules by the token of theirs that occurs in fewest addresses; rules without any by an empty one."""
    wanted = pages.sparkSession.createDataFrame(
        [(t,) for t in sorted({t for r in rules for t in r.tokens})], "token string")
    seen = pages.select(F.explode(_address_tokens(address)).alias("token")).groupBy("token").count().join(F.broadcast(wanted), "token")
    count = {r.token: r["count"] for r in seen.collect()}
    filed = defaultdict(list)
    for rule in rules:
        filed[min(rule.tokens, key=lambda t: (count.get(t, 0), t), default="")].append(rule)
    return dict(filed)


def _best_rule(filed):
    """A function of addresses and their tokens that tries the rules filed under the tokens."""

    @F.pandas_udf("rank int, name string, verdict string")
    def best(addresses: pd.Series, tokens: pd.Series) -> pd.DataFrame:
        compiled, rows = {}, []
        for text, own in zip(addresses, tokens):
            fit = (-1, None, "allow")
            for rule in (r for t in ("", *own) for r in filed.value.get(t, ())):
                if rule not in compiled:
                    compiled[rule] = re.compile(rule.pattern)
                if (rule.rank, rule.name or "") > (fit[0], fit[1] or "") and compiled[rule].match(text):
                    fit = rule.rank, rule.name, rule.verdict
            rows.append(fit)
        return pd.DataFrame(rows, columns=["rank", "name", "verdict"])

    return best


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = RULES,
               names: tuple[str, str] = ("rule", "verdict")) -> DataFrame:
    """``pages`` with the name of the winning rule and its verdict.

    Where no rule fits, the verdict is allow and the rule null; rules without a name leave
    the name null.  A null URL, or one without ://, has empty host and path.
    """
    address = F.concat(host_of(F.col(url)), path_of(F.col(url)))
    fits = []
    for at in range(0, len(rules), BLOCK_RULES):
        held = pages.sparkSession.sparkContext.broadcast(filed_rules(address, pages, rules[at : at + BLOCK_RULES]))
        fits.append(_best_rule(held)(address, _address_tokens(address)))
    fit = unused(pages, "fit")
    return pages.withColumn(fit, F.greatest(*fits) if len(fits) > 1 else fits[0]).withColumns(
        {names[0]: F.col(fit)["name"], names[1]: F.col(fit)["verdict"]}).drop(fit)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, winning site rule and verdict."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule", "verdict")
