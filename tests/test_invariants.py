"""Invariants of the label diagnostics, hand-worked rule cases and plan properties."""

import os

from pyspark.sql import functions as F

from weaklabel.operators import models, sampling
from weaklabel.operators.labeling import REVIEW_RULES, SPAM_RULE_NAMES, apply_rules
from weaklabel.plans import distance, features, label_model, spam
from weaklabel.plans.comments import comment_votes


def _d(root, sf="sf0.01"):
    return os.path.join(root, sf)


def test_report_inequalities(spark, data_root):
    for r in spam.spam_lf_report(spark, _d(data_root)).collect():
        assert 0 <= r.conflicts <= r.overlaps <= r.coverage <= 1


def test_probabilities_sum_to_one(spark, data_root):
    d = _d(data_root)
    for r in spam.majority_proba(spark, d).collect():
        assert abs(sum(r.probs) - 1) < 1e-9
    for r in label_model.spam_label_model_job(spark, d).collect():
        assert abs(sum(r.probs) - 1) < 1e-9


def test_every_spam_rule_fires_and_abstains(spark, data_root):
    votes = [r.votes for r in comment_votes(spark, _d(data_root)).select("votes").collect()]
    for j, name in enumerate(SPAM_RULE_NAMES):
        cast = {v[j] for v in votes}
        assert -1 in cast and len(cast) >= 2, name


def test_splits_are_disjoint_and_gold_hidden_on_train(spark, data_root):
    rows = features.load_splits(spark, _d(data_root)).collect()
    assert len({r.comment_id for r in rows}) == len(rows)
    assert {r.split for r in rows} == {"train", "dev", "valid", "test"}
    assert all(r.label is None for r in rows if r.split == "train")


def test_sample_survives_repartitioning(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "k")
    a = sorted(r.k for r in sampling.sample_n(df, "k", 20, seed=3).collect())
    b = sorted(r.k for r in sampling.sample_n(df.repartition(7), "k", 20, seed=3).collect())
    assert a == b and len(a) == 20


def test_star_phrases_low_wins(spark):
    # Made-up reviews for the test.
    rows = [(1, "Easily 4.3 stars"), (2, "1.5 stars from me"), (3, "FIVE STARS"), (4, "no phrase"), (5, None),
            (6, "3 out of 5, but 5 stars for the cover")]
    df = spark.createDataFrame(rows, "id long, review_text string").withColumn("n_same", F.lit(None).cast("int"))
    from weaklabel.operators.labeling import Resources
    lex = spark.createDataFrame([("good", "ADJ", 0.7, 0.6)], "word string, pos string, polarity double, subjectivity double")
    got = {r.id: r.votes[0] for r in apply_rules(df, REVIEW_RULES, ["id"], "review_text", Resources(lexicon=lex)).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: -1, 5: -1, 6: 0}


def test_rule_plan_runs_no_python(spark, data_root):
    plan = spam.spam_vote_matrix(spark, _d(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_distance_plan_has_no_pair_join(spark, data_root):
    df = distance.comment_distance_classifier_job(spark, _d(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_one_hot_soft_labels_equal_hard_labels(spark):
    # Made-up texts and labels for the test.
    rows = [(i, t, y) for i, (t, y) in enumerate([("buy cheap now", 1), ("great song", 0), ("cheap pills buy", 1),
                                                   ("love this song", 0), ("buy now", 1), ("nice voice", 0)] * 5)]
    df = spark.createDataFrame(rows, "id long, text string, y int")
    hard = df.withColumn("label", F.col("y").cast("double"))
    soft = models.soft_label_rows(df.withColumn("probs", F.array((1 - F.col("y")).cast("double"),
                                                                 F.col("y").cast("double"))))
    tr_h, (tr_s,) = models.featurize(hard, [soft])
    m_h = models.fitted(models.logistic_regression(n_weight=tr_h.count()), tr_h)
    m_s = models.fitted(models.logistic_regression(n_weight=tr_s.agg(F.sum("weight")).first()[0], weight="weight"), tr_s)
    assert max(abs(a - b) for a, b in zip(m_h.coefficients.toArray(), m_s.coefficients.toArray())) < 1e-6
    assert abs(m_h.intercept - m_s.intercept) < 1e-6


def test_slice_experts_win_on_an_inverted_slice(spark):
    # Made-up texts for the test: outside the slice "buy" means spam, inside (texts with
    # "zz") the rule is inverted.
    rows = []
    for i in range(240):
        in_slice = i % 4 == 0
        has_buy = (i // 4) % 2 == 0
        text = ("buy " if has_buy else "hello ") + ("zz " if in_slice else "") + f"w{i % 7}"
        y = int(has_buy) if not in_slice else int(not has_buy)
        rows.append((i, text, y, in_slice))
    df = spark.createDataFrame(rows, "id long, text string, y int, s boolean").withColumn(
        "label", F.col("y").cast("double"))
    train, test = df.where(F.col("id") % 3 != 0), df.where(F.col("id") % 3 == 0)
    tr, (te,) = models.featurize(train, [test])
    base = models.fitted(models.logistic_regression(c=100.0, n_weight=tr.count()), tr).transform(te)
    tr_x, te_x = models.with_slice_experts(tr, ["s"]), models.with_slice_experts(te, ["s"])
    aware = models.fitted(models.logistic_regression(c=100.0, n_weight=tr_x.count()), tr_x).transform(te_x)

    def acc(pred):
        return pred.where("s").agg(models.accuracy_of(pred, "label")).first()[0]

    assert acc(aware) > acc(base)
    assert acc(aware) > 0.9


def test_head_rows_and_union_sources(spark):
    from weaklabel.operators.sampling import head_rows, union_sources

    a = spark.createDataFrame([(3, "c"), (1, "a")], "k int, v string")
    b = spark.createDataFrame([("a", 1), ("z", 9)], "v string, k int")
    u = union_sources(a, b)
    assert sorted(tuple(r) for r in u.collect()) == [(1, "a"), (1, "a"), (3, "c"), (9, "z")]
    assert [r.k for r in head_rows(u, [F.col("k"), F.col("v")], 3).collect()] == [1, 1, 3]


def test_draws_are_exact_for_every_size(spark, monkeypatch):
    df = spark.range(0, 3000).select((F.col("id") * 7).cast("string").alias("k")).union(spark.sql("SELECT cast(NULL AS string)"))
    before = set()
    for buckets, n in ((1 << 16, 0), (1 << 16, 1), (4, 700), (1 << 16, 1500), (4, 3000), (4, 3001), (1 << 16, 10**9)):
        monkeypatch.setattr(sampling, "BUCKETS", buckets)  # the number of ranges changes no draw
        rows = {r.k for r in sampling.sample_n(df, "k", n, seed=2).collect()}
        assert len(rows) == min(n, 3001) and before <= rows
        before = rows
    assert sampling.sample_n(df.limit(0), "k", 5).count() == 0
