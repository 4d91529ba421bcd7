"""Diagnostics of a label matrix held as a ``votes array<int>`` column.

All statistics are global aggregates with a fixed number of output columns
(one per rule and class), so they run as one map-side partial aggregate plus a
tiny final merge: no shuffle of example rows and no self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weaklabel.functions.text import feature_tokens
from weaklabel.operators.features import bigrams

def vote_stats(df: DataFrame, votes: str = "votes", cardinality: int = 2) -> DataFrame:
    """Adds ``n_votes`` (non-abstaining votes) and ``n_distinct`` (distinct non-abstaining votes)."""
    cast = F.filter(F.col(votes), lambda v: v >= 0)
    return df.withColumn("n_votes", F.size(cast)).withColumn("n_distinct", F.size(F.array_distinct(cast)))


def lf_summary(df: DataFrame, rule_names: Sequence[str], votes: str = "votes", gold: str | None = None,
               cardinality: int = 2) -> DataFrame:
    """Per rule: ``rule, j, polarity, coverage, overlaps, conflicts`` and, with ``gold``,
    ``correct, incorrect, emp_acc`` over rows with non-NULL gold.

    polarity is the sorted array of distinct non-abstaining votes; coverage,
    overlaps and conflicts divide by all rows.  A rule overlaps on a row when it
    and another rule vote there, and conflicts when another rule casts a
    different non-abstaining vote.
    """
    s = vote_stats(df, votes, cardinality)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for j in range(len(rule_names)):
        v = F.col(votes)[j]
        voted = v >= 0
        aggs += [
            F.count_if(voted).alias(f"cov_{j}"),
            F.count_if(voted & (F.col("n_votes") >= 2)).alias(f"ovl_{j}"),
            F.count_if(voted & (F.col("n_distinct") >= 2)).alias(f"cfl_{j}"),
        ]
        aggs += [F.max((v == c).cast("int")).alias(f"pol_{j}_{c}") for c in range(cardinality)]
        if gold is not None:
            g = F.col(gold)
            aggs += [
                F.count_if(voted & g.isNotNull() & (v == g)).alias(f"ok_{j}"),
                F.count_if(voted & g.isNotNull() & (v != g)).alias(f"bad_{j}"),
            ]
    a = s.agg(*aggs)
    n = F.col("_n")
    rows = []
    for j, name in enumerate(rule_names):
        pol = F.filter(
            F.array(*[F.when(F.col(f"pol_{j}_{c}") == 1, F.lit(c)) for c in range(cardinality)]),
            lambda x: x.isNotNull(),
        )
        fields = [
            F.lit(name).alias("rule"), F.lit(j).alias("j"), pol.alias("polarity"),
            F.try_divide(F.col(f"cov_{j}"), n).alias("coverage"),
            F.try_divide(F.col(f"ovl_{j}"), n).alias("overlaps"),
            F.try_divide(F.col(f"cfl_{j}"), n).alias("conflicts"),
        ]
        if gold is not None:
            ok, bad = F.col(f"ok_{j}"), F.col(f"bad_{j}")
            fields += [ok.alias("correct"), bad.alias("incorrect"),
                       F.try_divide(ok, ok + bad).cast("double").alias("emp_acc")]
        rows.append(F.struct(*fields))
    return a.select(F.inline(F.array(*rows)))


def rule_vote(df: DataFrame, rule_names: Sequence[str], rule: str, votes: str = "votes") -> F.Column:
    """The vote column of one named rule."""
    return F.col(votes)[list(rule_names).index(rule)]


def label_buckets(df: DataFrame, a: F.Column, b: F.Column, a_name: str, b_name: str) -> DataFrame:
    """Row counts per pair of values (NULL kept as a value)."""
    return df.groupBy(a.alias(a_name), b.alias(b_name)).agg(F.count(F.lit(1)).alias("n"))


def pair_buckets(df: DataFrame, rule_names: Sequence[str], votes: str = "votes") -> DataFrame:
    """``rule_a, rule_b, a, b, n`` for every ordered pair of distinct rules and vote pair that occurs.

    Vote patterns are counted first (at most 3^m distinct, usually far fewer),
    so the pair expansion runs over patterns rather than example rows.
    """
    m = len(rule_names)
    pats = df.groupBy(F.col(votes).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    pairs = F.array(*[
        F.struct(F.lit(rule_names[i]).alias("rule_a"), F.lit(rule_names[k]).alias("rule_b"),
                 F.col("_v")[i].alias("a"), F.col("_v")[k].alias("b"))
        for i in range(m) for k in range(m) if i != k
    ])
    return (pats.select(F.explode(pairs).alias("p"), "_c")
            .groupBy("p.rule_a", "p.rule_b", "p.a", "p.b").agg(F.sum("_c").cast("bigint").alias("n")))


def vote_count_distribution(df: DataFrame, n_rules: int, votes: str = "votes") -> DataFrame:
    """Share of rows by number of non-abstaining votes, one row for each count 0..n_rules."""
    spark = df.sparkSession
    counts = vote_stats(df, votes).groupBy("n_votes").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(0, n_rules + 1).select(F.col("id").cast("int").alias("n_votes"))
    full = grid.join(counts, "n_votes", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy())
    return full.withColumn("share", F.try_divide(F.col("n"), total).cast("double"))


def removal_report(df: DataFrame, rule_names: Sequence[str], votes: str = "votes", gold: str = "label") -> DataFrame:
    """``left_out, n_labeled, n_gold, n_correct, accuracy, n_changed``: what the majority vote of all rules
    (``left_out`` is 'none') and of all but one says.

    ``n_changed`` counts rows whose class differs from that of the full vote.  The vote without a rule
    follows from the full count less the rule's own vote, so one pass over the vote patterns serves all."""
    def sign(v: F.Column) -> F.Column:
        return F.when(v == 1, 1).when(v == 0, -1).otherwise(0)

    def majority(lead: F.Column) -> F.Column:
        return F.when(lead > 0, 1).when(lead < 0, 0)

    pats = df.groupBy(F.col(votes).alias("_v"), F.col(gold).alias("_g")).agg(F.count(F.lit(1)).alias("_c"))
    pats = pats.withColumn("_lead", F.aggregate("_v", F.lit(0), lambda s, v: s + sign(v)))
    own = {"none": F.lit(0)} | {name: sign(F.col("_v")[j]) for j, name in enumerate(rule_names)}
    cases = F.array(*[F.struct(F.lit(name).alias("left_out"), majority(F.col("_lead") - vote).alias("_label")) for name, vote in own.items()])
    rows = pats.select("_g", "_c", majority(F.col("_lead")).alias("_full"), F.inline(cases))
    labelled, known = F.col("_label").isNotNull(), F.col("_g").isNotNull()
    sums = {"n_labeled": labelled, "n_gold": labelled & known, "n_correct": F.coalesce(F.col("_label") == F.col("_g"), F.lit(False)),
            "n_changed": ~F.col("_label").eqNullSafe(F.col("_full"))}
    counted = rows.groupBy("left_out").agg(*[F.sum(F.when(cond, F.col("_c"))).alias(name) for name, cond in sums.items()])
    grid = df.sparkSession.createDataFrame([(name,) for name in own], "left_out string")
    n = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in sums}
    return grid.join(counted, "left_out", "left").select(
        "left_out", *[n[c].alias(c) for c in ("n_labeled", "n_gold", "n_correct")],
        F.try_divide(n["n_correct"], n["n_gold"]).cast("double").alias("accuracy"), n["n_changed"].alias("n_changed"))


def term_report(df: DataFrame, text: str = "text", votes: str = "votes", gold: str = "label") -> DataFrame:
    """``term, n, n_spam, n_ham, n_new, vote, accuracy`` per token and pair of adjacent tokens.

    A row counts once for each of its terms: in ``n``, under its gold class, and in ``n_new`` if no rule votes on
    it.  ``vote`` is the class that more of the term's rows have, and ``accuracy`` the share of those with gold."""
    tokens = df.where(F.col(text).isNotNull()).select(
        feature_tokens(F.col(text)).alias("_toks"), F.col(gold).alias("_g"), (F.array_max(votes) < 0).alias("_new"))
    terms = tokens.select(F.explode(F.array_distinct(F.concat("_toks", bigrams(F.col("_toks"))))).alias("term"), "_g", "_new")
    spam, ham = F.col("n_spam"), F.col("n_ham")
    return terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_g") == 1).alias("n_spam"), F.count_if(F.col("_g") == 0).alias("n_ham"),
        F.count_if("_new").alias("n_new")).withColumns({
            "vote": F.when(spam > ham, 1).when(ham > spam, 0), "accuracy": F.try_divide(F.greatest(spam, ham), spam + ham).cast("double")})


def indicator_grid(spark: SparkSession, rule_names: Sequence[str], cardinality: int = 2) -> DataFrame:
    """All (rule, vote) indicator pairs: (m*k)^2 rows, derived from the rule list."""
    ind = [(r, c) for r in rule_names for c in range(cardinality)]
    rows = [(ra, va, rb, vb) for ra, va in ind for rb, vb in ind]
    return spark.createDataFrame(rows, "rule_a string, vote_a int, rule_b string, vote_b int")


def vote_moments(df: DataFrame, rule_names: Sequence[str], votes: str = "votes",
                 cardinality: int = 2) -> DataFrame:
    """Share of rows on which rule_a cast vote_a and rule_b cast vote_b, for all
    (m*k)^2 indicator pairs (same rule included, zero rates kept).

    Vote patterns are counted first (map-side combined; at most (k+1)^m
    patterns, bounded by the rule set and not by the data).  The active
    indicators of each pattern are paired (at most m^2 pairs) and the pattern
    counts summed per pair.
    """
    m = len(rule_names)
    pats = df.groupBy(F.col(votes).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    pats = pats.withColumn("_n", F.sum("_c").over(Window.partitionBy()))
    inds = F.filter(
        F.array(*[F.struct(F.lit(rule_names[j]).alias("r"), F.col("_v")[j].alias("v")) for j in range(m)]),
        lambda s: s["v"] >= 0,
    )
    a = pats.select("_c", "_n", F.explode(inds).alias("a"), inds.alias("_inds"))
    pairs = a.select("_c", "_n", "a", F.explode("_inds").alias("b"))
    rates = pairs.groupBy(
        F.col("a.r").alias("rule_a"), F.col("a.v").alias("vote_a"),
        F.col("b.r").alias("rule_b"), F.col("b.v").alias("vote_b"),
    ).agg((F.sum("_c") / F.first("_n")).alias("_rate"))
    grid = indicator_grid(df.sparkSession, rule_names, cardinality)
    keys = ["rule_a", "vote_a", "rule_b", "vote_b"]
    return grid.join(rates, keys, "left").select(
        *keys, F.coalesce("_rate", F.lit(0.0)).cast("double").alias("rate"))
