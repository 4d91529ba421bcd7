"""Reports on rules, terms, distances and leaks, against counts worked out row by row in Python."""

import math
import os
import random
from itertools import combinations, product

import numpy as np
from pyspark.sql import functions as F

from weaklabel.operators import analysis
from weaklabel.operators.neighbours import _by_size, _enough, nearest_texts
from weaklabel.operators.similarity import ALPHABET, char_counts, group_distances
from weaklabel.plans import books, features


def test_removal_report_votes_anew(spark):
    rows = [(list(v), g) for v, g in product(product((-1, 0, 1), repeat=3), (None, 0, 1)) if hash((v, g)) % 4]
    df = spark.createDataFrame(rows, "votes array<int>, label int")
    names = ["a", "b", "c"]

    def majority(votes):
        return (votes.count(1) > votes.count(0)) - (votes.count(1) < votes.count(0))

    want = set()
    for out in ["none", *names]:
        said = [(majority([x for n, x in zip(names, v) if n != out]), majority(v), g) for v, g in rows]
        labelled = [(c > 0, g) for c, _, g in said if c and g is not None]
        right = sum(c == g for c, g in labelled)
        want.add((out, sum(c != 0 for c, _, _ in said), len(labelled), right, right / len(labelled), sum(c != f for c, f, _ in said)))
    assert {tuple(r) for r in analysis.removal_report(df, names).collect()} == want
    empty = analysis.removal_report(df.limit(0), names).collect()
    assert sorted(tuple(r) for r in empty) == [(n, 0, 0, 0, None, 0) for n in ["a", "b", "c", "none"]]


def test_a_term_counts_once_per_comment(spark):
    rows = [("buy now, BUY NOW", [-1, -1], 1), ("now it is", [1, -1], 0), ("buy", [-1, -1], None), (None, [-1, -1], 1), ("a", [0, 0], 1)]
    got = {r.term: tuple(r)[1:] for r in analysis.term_report(spark.createDataFrame(rows, "text string, votes array<int>, label int")).collect()}
    assert got == {
        "buy": (2, 1, 0, 2, 1, 1.0), "now": (2, 1, 1, 1, None, 0.5), "buy now": (1, 1, 0, 1, 1, 1.0), "now buy": (1, 1, 0, 1, 1, 1.0),
        "it": (1, 0, 1, 0, 0, 1.0), "is": (1, 0, 1, 0, 0, 1.0), "now it": (1, 0, 1, 0, 0, 1.0), "it is": (1, 0, 1, 0, 0, 1.0)}


def test_mean_distances_equal_those_of_all_pairs(spark):
    rows = [("v", t, g) for t, g in [("aab", 1), ("aab", 1), ("bc", 1), ("ccc", 0), ("abc d", 0)]] + [("w", "x", 0), ("z", "it's 5/6", 1), ("z", "q", 0)]
    df = spark.createDataFrame(rows, "video string, text string, gold int").withColumn("counts", char_counts(F.col("text")))

    def cosine(a, b):
        count = lambda x, y: sum(x.count(c) * y.count(c) for c in set(x))
        return count(a, b) / math.sqrt(count(a, a) * count(b, b))

    for r in group_distances(df, "video").collect():
        own = [(t, g) for v, t, g in rows if v == r.video]
        for name, wanted in (("spam_spam", 2), ("ham_ham", 0), ("spam_ham", 1)):
            d = [1 - cosine(a, b) for (a, g), (b, h) in combinations(own, 2) if g + h == wanted]
            assert (r[name] is None) if not d else abs(r[name] - sum(d) / len(d)) < 1e-12
        assert (r.n_spam, r.n_ham) == (sum(g for _, g in own), sum(1 - g for _, g in own))


def test_nearest_texts_equal_comparing_all(spark):
    draw = random.Random(3)
    # Many texts lie close together, a few stand alone.
    texts = ["".join(draw.choices("abcdef", k=draw.randint(1, 7))) for _ in range(150)] + ["".join(draw.choices(ALPHABET, k=20)) for _ in range(40)] + ["z"]
    rows = list(enumerate(texts))
    found = {}
    for r in nearest_texts(spark.createDataFrame(rows, "k long, t string"), "k", "t", k=3, block_sets=16).collect():
        found.setdefault(r.k, []).append((r["rank"], r.distance, r.neighbour_id))
    for i, text in rows:
        others = sorted((1 - len({*text} & {*t}) / len({*text} | {*t}), j) for j, t in rows if j != i)[:3]
        assert sorted(found[i]) == [(rank, d, j) for rank, (d, j) in enumerate(others, 1)]


def test_sets_visit_only_blocks_that_can_hold_a_nearer_one(spark):
    draw = random.Random(5)
    chars = sorted({"".join(sorted(draw.sample(ALPHABET, draw.randint(1, 30)))) for _ in range(300)} | {ALPHABET})
    sets = spark.createDataFrame([(c,) for c in chars], "chars string")
    block, within = _by_size(sets, 20)
    rows = sets.select("chars", block.alias("block"), *[within(F.lit(d)).alias(f"to{i}") for i, d in enumerate((0.2, 0.75, 1.0))]).collect()
    assert {r.block for r in rows} == set(range(-(-len(chars) // 20)))
    for a in rows:
        assert set(a.to2) == {r.block for r in rows}
        for i, d in enumerate((0.2, 0.75)):
            near = {b.block for b in rows if 1 - min(len(a.chars), len(b.chars)) / max(len(a.chars), len(b.chars)) <= d}
            assert near <= set(a[f"to{i}"])
    assert sum(len(r.to0) for r in rows) < len(rows) * len(rows[0].to2) / 2


def test_held_out_splits_are_written_without_leaks(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    leaks = features.split_leak_job(spark, d, str(tmp_path))
    held = features.load_splits(spark, d).where("split <> 'train'")
    kept = spark.read.parquet(str(tmp_path / "held_out"))
    assert leaks.count() > 0 and kept.count() == held.count() - leaks.count()
    assert kept.join(leaks, "comment_id").count() == 0


def test_undecided_interactions_are_counted(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    labelled = books.book_weak_labels_job(spark, d, str(tmp_path)).count()
    left_out = spark.read.json(str(tmp_path / "left_out")).first().n_left_out
    assert labelled > 0 and labelled + left_out == books.distinct_interactions(spark, d).count()


def test_few_sets_are_kept_beside_the_nearest():
    rank = np.random.default_rng(1).permuted(np.tile(np.arange(4096), (50, 1)), axis=1)
    kept = (rank <= _enough(rank, 6)[:, None]).sum(axis=1)
    assert kept.min() >= 6 and kept.mean() < 12
