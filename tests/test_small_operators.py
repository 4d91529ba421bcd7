"""Operators and models against values worked out in plain Python."""

import hashlib
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from weaklabel.operators.augment import SPAM_TFS, random_plan
from weaklabel.operators.metrics import confusion_matrix
from weaklabel.operators.voting import preds_to_probs
from weaklabel.plans import classifiers, label_model, mail
from weaklabel.plans.comments import comment_votes
from weaklabel.sources.files import read_word_list


def bernoulli_accuracy(train, test, terms):
    """Test accuracy of naive Bayes with add-one smoothing; a term counts from two occurrences on."""
    total = sum((terms[i] for i in train), Counter())
    vocabulary = {t for t, n in total.items() if n > 5}
    docs = Counter(train.values())
    present = defaultdict(Counter)
    for i, c in train.items():
        present[c].update(t for t, n in terms[i].items() if n >= 2 and t in vocabulary)
    p = {c: {t: (present[c][t] + 1) / (docs[c] + 2) for t in vocabulary} for c in (0, 1)}
    absent = {c: math.log(docs[c] / len(train)) + sum(math.log(1 - x) for x in p[c].values()) for c in (0, 1)}
    score = lambda i, c: absent[c] + sum(math.log(p[c][t] / (1 - p[c][t])) for t, n in terms[i].items() if n >= 2 and t in vocabulary)
    return sum((score(i, 1) >= score(i, 0)) == c for i, c in test.items()) / len(test)


def test_learning_curve(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    terms = defaultdict(Counter)
    for r in mail.line_terms(spark, d).collect():
        terms[r.doc][r.term] = r.tf
    lines = mail.mail_lines(spark, d).collect()
    train = sorted((r for r in lines if not r.is_test), key=lambda r: (hashlib.md5(f"curve:{r.line_id}".encode()).hexdigest()[:8], r.line_id))
    test = {r.line_id: r["class"] for r in lines if r.is_test}
    sizes = [150, 600, 10**6]
    curve = {r.train_size: (r.n_used, r.accuracy) for r in mail.mail_learning_curve_job(spark, d, sizes).collect()}
    for size in sizes:
        n, accuracy = curve[size]
        assert n == min(size, len(train))
        assert accuracy == pytest.approx(bernoulli_accuracy({r.line_id: r["class"] for r in train[:size]}, test, terms))


def test_mail_svm_tells_ham_from_spam(spark, data_root):
    row = classifiers.mail_svm_job(spark, os.path.join(data_root, "sf0.01")).first()
    assert row.n_test > 50 and row.n_terms > 100 and row.accuracy > 0.8


def test_label_models_are_scored_on_comments_with_gold(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = [(r.label, r.votes.count(1) - r.votes.count(0)) for r in comment_votes(spark, d).collect() if r.label is not None]
    covered = [(gold, lead > 0) for gold, lead in rows if lead]
    scores = {r.model: r for r in label_model.score_label_models(spark, d).collect()}
    majority = scores["majority"]
    assert (majority.n, majority.n_covered) == (len(rows), len(covered)) and scores["label_model"].n == len(rows)
    assert majority.accuracy == pytest.approx(sum(g == p for g, p in covered) / len(covered))


def test_confusion_matrix_has_every_cell(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 1, 0), ("a", 1, 1), ("b", 0, 0)], "g string, gold int, pred int")
    cells = {tuple(r) for r in confusion_matrix(df, F.col("gold"), F.col("pred"), by=["g"]).collect()}
    assert cells == {("a", 0, 0, 0), ("a", 0, 1, 0), ("a", 1, 0, 1), ("a", 1, 1, 2), ("b", 0, 0, 1), ("b", 0, 1, 0), ("b", 1, 0, 0), ("b", 1, 1, 0)}
    assert {tuple(r) for r in confusion_matrix(df, F.col("gold"), F.col("pred")).collect()} == {(0, 0, 1), (0, 1, 0), (1, 0, 1), (1, 1, 2)}


def test_hard_labels_as_probabilities(spark):
    df = spark.createDataFrame([(0,), (2,), (-1,)], "pred int").select("pred", preds_to_probs(F.col("pred"), 3).alias("p"))
    assert {r.pred: r.p for r in df.collect()} == {0: [1, 0, 0], 2: [0, 0, 1], -1: [0, 0, 0]}


def test_random_plan_draws_all_transformations_alike(spark):
    plan = random_plan(spark.range(2000), "id", n_copies=2, n_steps=2).collect()
    counts = Counter(r.tf for r in plan)
    assert len(plan) == 8000 and set(counts) == set(SPAM_TFS)
    assert all(abs(n - 1600) < 5 * math.sqrt(1600 * 0.8) for n in counts.values())


def test_word_lists_keep_lines_as_written(spark, tmp_path):
    (tmp_path / "words").write_text("the\n The \n\n的\nthe\n", encoding="utf-8")
    assert sorted(r.word for r in read_word_list(spark, str(tmp_path / "words")).collect()) == sorted(["the", " The ", "", "的", "the"])
